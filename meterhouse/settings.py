"""Business parameters. Changing any of them affects the metrics that the warehouse publishes."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, timedelta

from meterhouse.functions.bands import Bands
from meterhouse.functions.clock import DateRange
from meterhouse.sources.lookups import BOROUGHS
from meterhouse.sources.seeds import Borough, Holiday, packaged_bands, packaged_holidays


@dataclass(frozen=True)
class Settings:
    """Business-defined reporting periods, thresholds and reference data.

    Attributes:
        window: pickup date range covered by the finance and demand reports.
        calendar: date range covered by the date dimension.
        as_of: reference date for calculating tenure and vehicle age.
        min_plausible_seconds: shorter trips are flagged.
        max_plausible_mph: faster trips are flagged.
        ranking_floor_hours: scorecards flag drivers and vehicles with fewer online hours.
        bands: analyst-defined dayparts and distance, duration and fare bands.
        holidays: dates treated as non-working days for demand, in addition to weekends.
        boroughs: accepted borough values for zones.
    """

    window: DateRange = DateRange(date(2024, 1, 1), date(2024, 7, 1))
    calendar: DateRange = DateRange(date(2023, 12, 1), date(2025, 1, 1))
    as_of: date = date(2024, 7, 1)
    min_plausible_seconds: int = 30
    max_plausible_mph: float = 80.0
    ranking_floor_hours: float = 40.0
    bands: Bands = field(default_factory=packaged_bands)
    holidays: tuple[Holiday, ...] = field(default_factory=packaged_holidays)
    boroughs: tuple[Borough, ...] = tuple(map(Borough, BOROUGHS))

    def years_without_holidays(self) -> list[int]:
        """Return the years in the reporting window that have no holidays configured."""
        years = range(
            self.window.start.year, (self.window.end - timedelta(days=1)).year + 1
        )
        return sorted(
            set(years) - {holiday.holiday_date.year for holiday in self.holidays}
        )


DEFAULTS = Settings()
