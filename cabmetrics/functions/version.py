"""Load versions.

Every row of one load carries one version: the load clock as whole epoch seconds, shifted by
5 hours 30 minutes (the India Standard Time offset), so that a later load always wins a
replacing merge. The value is fixed on the Spark driver once per load, so retried tasks and
re-executed stages stamp the same number.
"""

from __future__ import annotations

from datetime import datetime, timezone
from zoneinfo import ZoneInfo

# Shift applied to the load clock: 5 h 30 min in seconds, the offset of Asia/Kolkata.
IST_OFFSET_SECONDS = 19800
VERSION_ZONE = "Asia/Kolkata"


def version_stamp(now: datetime | None = None, tz: str = VERSION_ZONE) -> int:
    """The version of a load run at instant ``now`` (default: the current time).

    The clock's whole epoch seconds plus the offset of ``tz`` at that instant (19800 for
    Asia/Kolkata). A naive ``now`` is read as UTC.
    """
    if now is None:
        now = datetime.now(timezone.utc)
    elif now.tzinfo is None:
        now = now.replace(tzinfo=timezone.utc)
    offset = now.astimezone(ZoneInfo(tz)).utcoffset()
    shift = int(offset.total_seconds()) if offset is not None else 0
    return int(now.timestamp() // 1) + shift
