"""Report settings.

The report runs for one business date ``as_of`` (called T below). All window bounds are
derived from it once, on the driver, and enter the plans as literals, so Catalyst can
fold them and push them into the Parquet scans.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Profile:
    """The two published forms of the report.

    ``merged`` de-duplicates and sums the stacked families into one row per key;
    ``stacked`` keeps every family row and counts distinct subscription keys.
    """

    name: str
    current_label: str
    prior_label: str


# Period labels of the two report forms.
MERGED = Profile("merged", "Current Year", "Last Year")
STACKED = Profile("stacked", "C", "L")


@dataclass(frozen=True)
class ReportConfig:
    """Frozen settings of one report run.

    Attributes:
        as_of: business date of the run; "today". Everything before it is reported.
        history_years: the current window starts on 1 January this many years before
            the year of ``as_of``.
        prior_years: the prior-year source window starts on 1 January this many years
            before the year of ``as_of``.
        lag_days: the prior-year source window ends this many days before ``as_of``.
        trial_cutoff: trial starts on or after this date count as a free-trial offer.
        trial_platform: platform whose trial starts count as a free-trial offer.
        per_record_platform: platform whose terminations count per record; all other
            platforms count a contract once, by its latest record.
        annual_pattern: SQL LIKE pattern of annual plans; ``_`` is a wildcard.
        leap_day: where 29 February lands when moved one year forward,
            ``"feb28"`` or ``"mar1"``.
        dedupe_rows: remove whole-row duplicates from the merged stack, so equal
            termination counts of the two platform groups report once.
        starts_year_offset: year offset of the stacked form's start window, relative
            to the latest start date in the data.
        stacked_years: look-back years of the stacked form's windows.
        business_tz: time zone that defines the business date.
    """

    as_of: dt.date = dt.date(2022, 6, 15)
    history_years: int = 3
    prior_years: int = 2
    lag_days: int = 180
    trial_cutoff: dt.date = dt.date(2021, 2, 8)
    trial_platform: str = "recurly"
    per_record_platform: str = "braintree"
    annual_pattern: str = "%_annual"
    leap_day: str = "feb28"
    dedupe_rows: bool = True
    starts_year_offset: int = -2
    stacked_years: int = 2
    business_tz: str = "Australia/Brisbane"

    def __post_init__(self) -> None:
        if self.leap_day not in ("feb28", "mar1"):
            raise ValueError(f"leap_day must be 'feb28' or 'mar1', not {self.leap_day!r}")
        if self.lag_days < 0 or self.history_years < 0 or self.prior_years < 0:
            raise ValueError("look-back settings must not be negative")

    def replace(self, **changes) -> "ReportConfig":
        return dataclasses.replace(self, **changes)

    # Derived bounds, all plain Python dates.
    @property
    def last_date(self) -> dt.date:
        """The last reported day: yesterday."""
        return self.as_of - dt.timedelta(days=1)

    @property
    def current_start(self) -> dt.date:
        """First day of the current window (1 January, ``history_years`` back)."""
        return dt.date(self.as_of.year - self.history_years, 1, 1)

    @property
    def prior_start(self) -> dt.date:
        """First day of the prior-year source window."""
        return dt.date(self.as_of.year - self.prior_years, 1, 1)

    @property
    def prior_cutoff(self) -> dt.date:
        """Last day (or exclusive end, for terminations) of the prior-year window."""
        return self.as_of - dt.timedelta(days=self.lag_days)

    @property
    def stacked_start(self) -> dt.date:
        """First day of the stacked form's traffic, signup and termination windows."""
        return dt.date(self.as_of.year - self.stacked_years, 1, 1)

    @property
    def as_of_key(self) -> int:
        """``as_of`` as a ``yyyyMMdd`` integer date key."""
        return self.as_of.year * 10000 + self.as_of.month * 100 + self.as_of.day
