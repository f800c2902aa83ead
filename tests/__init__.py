"""Tests for the mirrorproof library."""
