"""Seeds: small CSV lookup tables maintained by analysts.

The package includes the 2024 holidays and four band seeds in ``bands/``: dayparts by hour, distance
in miles, duration in minutes and fare in dollars. Teams can override these by passing their own seeds.
"""

from __future__ import annotations

import csv
from collections.abc import Mapping
from datetime import date
from importlib import resources
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from meterhouse.functions.bands import Band, Bands, Daypart
from meterhouse.sources.files import Files
from meterhouse.sources.scratch import create_scratch_dir

_BAND_SCHEMA = "band_order int, band_name string, lower_edge double, upper_edge double"
SEED_SCHEMAS = {
    "daypart": "hour_of_day int, daypart_code string, daypart_name string, is_peak boolean",
    "distance": _BAND_SCHEMA,
    "duration": _BAND_SCHEMA,
    "fare": _BAND_SCHEMA,
}

# Each band becomes a branch of a conditional expression, so longer seeds are rejected.
MAX_BANDS = 200


class Holiday(NamedTuple):
    """A public holiday, or a city event with a comparable effect on demand."""

    holiday_date: date
    holiday_name: str
    holiday_class: str


class Borough(NamedTuple):
    """A borough that zones can reference, with attributes that no source system supplies."""

    borough_name: str
    borough_code: str | None = None
    is_core_market: bool | None = None


def parse_holidays(text: str) -> tuple[Holiday, ...]:
    """Parse holidays from CSV text whose header matches the ``Holiday`` fields."""
    return tuple(
        Holiday(date.fromisoformat(day), name, kind)
        for day, name, kind in _parse_csv_rows(text, Holiday._fields)
    )


def parse_boroughs(text: str) -> tuple[Borough, ...]:
    """Parse boroughs from CSV text whose header matches the ``Borough`` fields."""
    flags = {"true": True, "false": False, "": None}
    return tuple(
        Borough(name, code or None, flags[core.lower()])
        for name, code, core in _parse_csv_rows(text, Borough._fields)
    )


def packaged_holidays() -> tuple[Holiday, ...]:
    """Load the holidays that ship with the package."""
    return parse_holidays(
        (resources.files(__package__) / "holidays.csv").read_text(encoding="utf-8")
    )


def _parse_csv_rows(text: str, header: tuple[str, ...]) -> list[list[str]]:
    actual_header, *rows = filter(None, csv.reader(text.splitlines()))
    if tuple(actual_header) != header:
        raise ValueError(f"expected the header {','.join(header)}")
    if len({row[0] for row in rows}) < len(rows):
        raise ValueError(f"a {header[0]} is listed twice")
    return rows


def _read_packaged_seed(seed: str) -> str:
    return (resources.files(__package__) / "bands" / f"{seed}.csv").read_text(
        encoding="utf-8"
    )


def packaged_bands() -> Bands:
    """Load the bands that ship with the package."""
    seed_rows = {
        seed: list(csv.reader(_read_packaged_seed(seed).splitlines()[1:]))
        for seed in SEED_SCHEMAS
    }
    dayparts = tuple(
        Daypart(int(hour), code, name, peak == "true")
        for hour, code, name, peak in seed_rows.pop("daypart")
    )
    ranges = {
        seed: tuple(
            Band(int(order), name, float(lower), float(upper))
            for order, name, lower, upper in rows
        )
        for seed, rows in seed_rows.items()
    }
    return Bands(dayparts, **ranges)


def read_seeds(
    spark: SparkSession, seeds_dir: str | None = None
) -> dict[str, DataFrame]:
    """Read each ``<seed>.csv`` with its declared schema, failing on a mismatched header or malformed value."""
    if seeds_dir is None:
        seeds_dir = create_scratch_dir(spark, "seeds")
        for seed in SEED_SCHEMAS:
            Files(spark).create_text(
                f"{seeds_dir}/{seed}.csv", _read_packaged_seed(seed)
            )
    return {
        seed: spark.read.csv(
            f"{seeds_dir}/{seed}.csv",
            schema,
            header=True,
            enforceSchema=False,
            mode="FAILFAST",
        )
        for seed, schema in SEED_SCHEMAS.items()
    }


def validate_bands(seeds: Mapping[str, DataFrame]) -> Bands:
    """Validate the seeds and convert them to ``Bands``. Bands must be unique and must not overlap."""
    seed_rows = {seed: df.take(MAX_BANDS + 1) for seed, df in seeds.items()}
    for seed, rows in seed_rows.items():
        if not 0 < len(rows) <= MAX_BANDS or any(None in tuple(row) for row in rows):
            raise ValueError(f"seed {seed} must have 1 to {MAX_BANDS} complete rows")
        if len({row[0] for row in rows}) < len(rows):
            raise ValueError(f"seed {seed} lists a band twice")

    dayparts = tuple(sorted(Daypart(*row) for row in seed_rows.pop("daypart")))
    if [daypart.hour_of_day for daypart in dayparts] != list(range(24)):
        raise ValueError("seed daypart must list the hours 0 to 23")
    for seed, rows in seed_rows.items():
        sorted_bands = sorted(rows, key=lambda band: band.lower_edge)
        if any(band.upper_edge <= band.lower_edge for band in rows):
            raise ValueError(f"seed {seed} has an empty band")
        if any(
            lower.upper_edge > upper.lower_edge
            for lower, upper in pairwise(sorted_bands)
        ):
            raise ValueError(f"seed {seed} has overlapping bands")
    return Bands(
        dayparts,
        **{
            seed: tuple(sorted(Band(*row) for row in rows))
            for seed, rows in seed_rows.items()
        },
    )
