"""Readers for cell tables and storage for job output tables."""
