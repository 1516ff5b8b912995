"""Bucket values into bands with column expressions to avoid a range join."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import get, lit

from meterhouse.functions import ColumnOrName, as_column


class Band(NamedTuple):
    """A value range from ``lower_edge`` (inclusive) to ``upper_edge`` (exclusive)."""

    band_order: int
    band_name: str
    lower_edge: float
    upper_edge: float


class Daypart(NamedTuple):
    """The daypart assigned to an hour of the day. Peak hours are independent of daypart boundaries."""

    hour_of_day: int
    daypart_code: str
    daypart_name: str
    is_peak: bool


class Bands(NamedTuple):
    """The four band lists that analysts maintain."""

    daypart: tuple[Daypart, ...]
    distance: tuple[Band, ...]
    duration: tuple[Band, ...]
    fare: tuple[Band, ...]

    def daypart_code(self, hour: ColumnOrName) -> Column:
        """Look up the daypart code for an hour of the day."""
        return get(lit([part.daypart_code for part in sorted(self.daypart)]), hour)

    def is_peak(self, hour: ColumnOrName) -> Column:
        """Check whether an hour of the day is a peak hour."""
        return as_column(hour).isin(
            [part.hour_of_day for part in self.daypart if part.is_peak]
        )


def band_order(value: ColumnOrName, bands: Sequence[Band]) -> Column:
    """Return the ``band_order`` of the band containing the value, or null if none does. Bands must not overlap."""
    edges = sorted(
        {edge for band in bands for edge in (band.lower_edge, band.upper_edge)}
    )
    order_by_lower_edge = {band.lower_edge: band.band_order for band in bands}
    bucket_index = sum((as_column(value) >= edge).cast("int") for edge in edges)
    return get(lit([None, *map(order_by_lower_edge.get, edges)]), bucket_index)
