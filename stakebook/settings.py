"""Parameters shared by all jobs in a run."""

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Settings:
    """Run date and calendar configuration.

    Jobs use `run_date` as the current date instead of reading the system clock, so runs are reproducible.
    """

    run_date: date = date(2024, 12, 31)
    calendar_start: date = date(2020, 1, 1)
    calendar_end: date = date(2035, 12, 31)
    fiscal_start_month: int = 1
    include_holidays: bool = True

    def __post_init__(self) -> None:
        if self.calendar_start > self.calendar_end:
            raise ValueError(
                f"the calendar starts on {self.calendar_start}, after its end {self.calendar_end}"
            )
        if not 1 <= self.fiscal_start_month <= 12:
            raise ValueError(
                f"fiscal_start_month must be from 1 to 12, not {self.fiscal_start_month}"
            )


DEFAULT_SETTINGS = Settings()
