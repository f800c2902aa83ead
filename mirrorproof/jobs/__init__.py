"""Batch jobs that run operators and save the results.

A job writes only under its output folder and never modifies its inputs. Results are plain
Parquet tables that are overwritten on each run, so jobs are always safe to rerun.
"""
