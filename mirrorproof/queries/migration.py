"""Migration dates and thresholds used by the queries. All times are UTC."""

from datetime import datetime

from mirrorproof.model import DAY_MS, HOUR_MS, MINUTE_MS
from mirrorproof.operators.scope import KeySpan, Scope

FIRST_WRITE_MS = 1_740_787_200_000  # 2025-03-01
EXPORT_MS = 1_743_206_400_000  # 2025-03-29

# The peer's log runs from a week before the export to two days after it.
LOG_START_MS = EXPORT_MS - 7 * DAY_MS
LOG_END_MS = EXPORT_MS + 2 * DAY_MS

LAST_FULL_RUN_MS = EXPORT_MS - 2 * DAY_MS
LAST_MIDNIGHTS_MS = range(LOG_START_MS + DAY_MS, EXPORT_MS + 1, DAY_MS)
RECHECKS_MS = range(EXPORT_MS + 6 * HOUR_MS, LOG_END_MS + 1, 6 * HOUR_MS)

AUDIT_SCOPE = Scope.of(LOG_START_MS - 7 * DAY_MS, LOG_START_MS, ["info", "money"])

# The live check excludes the last hour before the export and allows a day for in-flight writes.
LIVE_WINDOW_END_MS = EXPORT_MS - HOUR_MS
IN_FLIGHT_UNTIL_MS = EXPORT_MS + DAY_MS

# One recopied key span, followed by three spans that cover the whole table.
RECHECKED_SPANS = (
    KeySpan("b200", "b480"),
    KeySpan("", "7c1e:queue:dispatch"),
    KeySpan("7c1e:queue:dispatch", "user:"),
    KeySpan("user:", ""),
)

SLOW_DELIVERY_MS = MINUTE_MS
TEST_REVIEWS_FROM = datetime(2025, 4, 7)
