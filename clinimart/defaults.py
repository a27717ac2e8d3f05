"""Default business date and timestamps for the predefined queries.

Reports take the time as an argument instead of reading the clock, so reruns are deterministic.
"""

from datetime import datetime

SNAPSHOT_DT = "20260413"
NOW = datetime(2026, 4, 13, 20)
NIGHTLY_RUN_TIME = datetime(2026, 4, 14, 2)
