"""Data quality rules, each defined as a query that returns its violations."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, xxhash64

from meterhouse.operators.stacking import union_all

log = logging.getLogger(__name__)


class ValidationError(RuntimeError):
    """Raised when a table fails a fatal data quality rule."""


@dataclass(frozen=True)
class Rule:
    """A named data quality check that tolerates up to ``allowed`` violations.

    Each row returned by the query is one violation, unless ``counted_by`` names a column holding the count.
    """

    name: str
    violations: Callable[[DataFrame], DataFrame]
    allowed: int = 0
    is_fatal: bool = True
    counted_by: str | None = None

    def as_report(self) -> Rule:
        """Return a non-fatal copy of this rule that logs violations without failing the job."""
        return replace(self, is_fatal=False)

    def on(self, transform: Callable[[DataFrame], DataFrame]) -> Rule:
        """Return a copy of this rule that applies ``transform`` to the input before checking it."""
        return replace(self, violations=lambda df: self.violations(transform(df)))


class RuleResult(NamedTuple):
    """The violation count and allowed threshold for an evaluated rule."""

    rule: str
    violations: int
    allowed: int

    @property
    def passed(self) -> bool:
        """Whether the violation count is within the allowed threshold."""
        return self.violations <= self.allowed


def find_duplicate_keys(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Return each key that occurs more than once, with its ``row_count``."""
    return df.groupBy(*keys).agg(count("*").alias("row_count")).where("row_count > 1")


def _find_duplicate_candidates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows that may have duplicate keys, prefiltering a single string key by hash to reduce shuffle size."""
    if [data_type for _, data_type in df.select(*keys).dtypes] != ["string"]:
        return df
    key_hash = xxhash64(*keys)
    duplicate_hashes = find_duplicate_keys(df, key_hash.alias("_fingerprint"))
    return (
        df.limit(0)
        if duplicate_hashes.isEmpty()
        else df.join(duplicate_hashes, key_hash == col("_fingerprint"), "semi")
    )


def orphans(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Return each non-null value of ``column`` missing from the parent, with its ``row_count``.

    Values are aggregated before the join to avoid skew from hot keys.
    """
    key_counts = (
        child.where(col(column).isNotNull())
        .groupBy(column)
        .agg(count("*").alias("row_count"))
    )
    return key_counts.join(
        parent.select(col(parent_column).alias(column)).distinct(), column, "left_anti"
    )


def forbid(name: str, condition: Column | str, allowed: int = 0) -> Rule:
    """Build a rule that treats rows matching ``condition`` as violations."""
    return Rule(name, lambda df: df.where(condition), allowed)


def not_null(column: str) -> Rule:
    """Require the column to be non-null."""
    return forbid(f"not_null({column})", col(column).isNull())


def accepted_values(column: str, values: Iterable) -> Rule:
    """Require the column to be null or one of ``values``."""
    return forbid(f"accepted_values({column})", ~col(column).isin(list(values)))


def unique(*columns: str) -> Rule:
    """Require the combination of columns to be unique."""
    return Rule(
        f"unique({', '.join(columns)})",
        lambda df: find_duplicate_keys(
            _find_duplicate_candidates(df, columns), *columns
        ),
    )


def unique_values(column: str) -> Rule:
    """Require non-null values to be unique, counting every row with a duplicated value as a violation."""

    def find_violations(df: DataFrame) -> DataFrame:
        return find_duplicate_keys(df.dropna(subset=column), column)

    return Rule(f"unique_values({column})", find_violations, counted_by="row_count")


def primary_key(column: str) -> list[Rule]:
    """Require the column to be unique and non-null."""
    return [unique(column), not_null(column)]


def references(column: str, parent: DataFrame, parent_column: str) -> Rule:
    """Require referential integrity: every non-null value of the column must exist in the parent."""
    find_violations = partial(
        orphans, column=column, parent=parent, parent_column=parent_column
    )
    return Rule(f"references({column})", find_violations, counted_by="row_count")


def row_count(expected: int) -> Rule:
    """Require the table to have exactly ``expected`` rows."""
    return Rule(
        f"row_count({expected})",
        lambda df: df.groupBy().count().where(col("count") != expected),
    )


def evaluate(df: DataFrame, rules: Sequence[Rule]) -> list[RuleResult]:
    """Count violations for all rules in a single job, with each rule reading only the columns it needs."""
    if not rules:
        return []
    violations = union_all(
        rule.violations(df).selectExpr(
            f"{index} AS rule", f"{rule.counted_by or '1L'} AS violations"
        )
        for index, rule in enumerate(rules)
    )
    counts = dict(violations.groupBy("rule").sum("violations").collect())
    return [
        RuleResult(rule.name, counts.get(index, 0), rule.allowed)
        for index, rule in enumerate(rules)
    ]


def validate(name: str, df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Log each rule's result and return ``df``, or raise ``ValidationError`` if any fatal rule fails."""
    failures = []
    for rule, result in zip(rules, evaluate(df, rules)):
        message = f"{rule.name}: {result.violations} violations"
        log.log(
            logging.INFO if result.passed else logging.WARNING, "%s %s", name, message
        )
        if rule.is_fatal and not result.passed:
            failures.append(message)
    if failures:
        raise ValidationError(f"{name} failed {'; '.join(failures)}")
    return df
