"""Data model of a versioned wide-column table.

A table is a DataFrame of *cells*: ``row_key, family, qualifier, ts, value``. A *column* is a
family and qualifier within one row, a *version* is a column at one timestamp, and a row's *image*
is the latest cell of each of its columns, sorted by column. All comparisons are bytewise.
"""

ROW_KEY_FIELDS = ("row_key",)
COLUMN_NAME_FIELDS = ("family", "qualifier")
COLUMN = (*ROW_KEY_FIELDS, *COLUMN_NAME_FIELDS)
VERSION_KEY_FIELDS = (*COLUMN, "ts")
CELL = (*VERSION_KEY_FIELDS, "value")

VERDICTS = ("GOOD", "BAD", "UPDATED")
COUNTERS = ("good_rows", "bad_rows", "updated_rows")
PERCENTILES = (50, 90, 99)

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
