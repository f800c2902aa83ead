"""Verify a versioned wide-column table against its replicas with Apache Spark."""

from mirrorproof.jobs.reports import read_report, write_report
from mirrorproof.jobs.verification import verify_table
from mirrorproof.operators.families import Families
from mirrorproof.operators.ranges import KeyRanges
from mirrorproof.operators.scans import count_rows, scan
from mirrorproof.operators.scope import Scope
from mirrorproof.operators.verdicts import classify_rows, count_verdicts, explain_rows
from mirrorproof.sources.cells import Replicas, TableAddress, TableError
from mirrorproof.sources.saved import SavedTable

__all__ = [
    "Families",
    "KeyRanges",
    "Replicas",
    "SavedTable",
    "Scope",
    "TableAddress",
    "TableError",
    "classify_rows",
    "count_rows",
    "count_verdicts",
    "explain_rows",
    "read_report",
    "scan",
    "verify_table",
    "write_report",
]
