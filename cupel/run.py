"""The logical run timestamp recorded by a load."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timezone


@dataclass(frozen=True)
class Run:
    """One execution of a job. Loads never read the system clock, which allows backfills and reruns."""

    time: datetime

    @classmethod
    def now(cls) -> Run:
        return cls(datetime.now(timezone.utc))

    @classmethod
    def at(cls, timestamp: str | date) -> Run:
        """Create a run from an ISO string, date or datetime. The time defaults to midnight and the time zone to UTC."""
        time = datetime.fromisoformat(
            timestamp if isinstance(timestamp, str) else timestamp.isoformat()
        )
        return cls(
            time.astimezone(timezone.utc)
            if time.tzinfo
            else time.replace(tzinfo=timezone.utc)
        )

    @property
    def day(self) -> date:
        return self.time.date()

    @property
    def job_id(self) -> int:
        """The run date as an integer in yyyyMMdd format."""
        return int(self.time.strftime("%Y%m%d"))
