"""Logical run times. Jobs never read the system clock, so every run is reproducible."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

REPLAY_PREFIX = "replay:"


def as_utc(moment: date | datetime) -> datetime:
    """Convert to a timezone-aware UTC datetime. Dates map to midnight, and naive datetimes are assumed to be UTC."""
    if not isinstance(moment, datetime):
        return datetime(moment.year, moment.month, moment.day, tzinfo=UTC)
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


@dataclass(frozen=True, order=True)
class Run:
    """A single pipeline run.

    `time` is the timestamp recorded on the run's output, and its UTC date is the cutoff for deposit legs.
    A `replayed` run reads only the rows loaded before that time.
    """

    time: datetime
    replayed: bool = False

    def __post_init__(self) -> None:
        object.__setattr__(self, "time", as_utc(self.time))

    def __str__(self) -> str:
        return f"{REPLAY_PREFIX if self.replayed else ''}{self.time.isoformat()}"

    @classmethod
    def parse(cls, text: str) -> Run:
        """Parse an ISO date or datetime. A `replay:` prefix marks a replayed run."""
        return cls(
            datetime.fromisoformat(text.removeprefix(REPLAY_PREFIX)),
            text.startswith(REPLAY_PREFIX),
        )

    @property
    def day(self) -> date:
        return self.time.date()

    @property
    def previous_month_end(self) -> date:
        return self.day.replace(day=1) - timedelta(days=1)

    @property
    def sequence(self) -> int:
        """The run time as a sequence number, which tables store to detect runs that were already applied."""
        return int(f"{self.time:%Y%m%d%H%M%S%f}")


# Job defaults: a single run in the last month of ledger data, or a schedule of three monthly runs.
DEFAULT_RUN = Run(datetime(2024, 6, 28))
DEFAULT_SCHEDULE = tuple(
    Run(datetime(2024, month, 28), replayed=True) for month in (4, 5, 6)
)
