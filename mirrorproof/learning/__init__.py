"""Models that help operators triage mismatches."""
