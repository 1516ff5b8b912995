"""Build, test and persist a set of models, resuming after an interrupted run."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from meterhouse.operators.joins import broadcast_if_small
from meterhouse.quality import rules
from meterhouse.quality.rules import RuleResult, Rule, ValidationError
from meterhouse.sources.merged_table import MergedTable, get_partition_values
from meterhouse.sources.warehouse import Warehouse, apply_write_layout

log = logging.getLogger(__name__)

Item = TypeVar("Item")
Answer = TypeVar("Answer")

# Resolves a name to a source or an upstream model's table, blocking until that model is built.
TableResolver = Callable[[str], DataFrame]


@dataclass(frozen=True)
class Model:
    """A table definition: its transformation of upstream tables and the tests it must pass.

    Attributes:
        key: unique key columns; a single-column key must also be non-null.
        required: additional columns that must be non-null.
        accepted: the accepted values for each column.
        references: foreign keys, mapping each column to the ``model.column`` it references.
        assertions: additional rules, which may read other models.
        monthly_by: the date or timestamp column used to partition a large table by month.
        is_arranged: whether the rows are already clustered by day, so the write needs no shuffle.
        row_by_row_from: an upstream table with the same key whose rows map one-to-one to this model's.
            If no other input has changed, only that table's changed rows are reprocessed and merged.
        vetoes: names of the blocking rules, whose failure prevents the table from being published.
    """

    layer: str
    name: str
    make: Callable[[TableResolver], DataFrame]
    key: Sequence[str] = ()
    required: Sequence[str] = ()
    accepted: Mapping[str, Sequence] = field(default_factory=dict)
    references: Mapping[str, str] = field(default_factory=dict)
    assertions: Callable[[TableResolver], Sequence[Rule]] | None = None
    monthly_by: str | None = None
    is_arranged: bool = False
    row_by_row_from: str | None = None
    vetoes: Sequence[str] = ()

    @property
    def table(self) -> str:
        """The model's qualified table name in the warehouse."""
        return f"{self.layer}.{self.name}"

    def tests(self, resolve_table: TableResolver) -> list[Rule]:
        """Return all rules that the model declares."""
        not_null_columns = (
            [*self.key, *self.required] if len(self.key) == 1 else self.required
        )
        foreign_keys = {
            column: target.split(".") for column, target in self.references.items()
        }
        return [
            *([rules.unique(*self.key)] if self.key else []),
            *map(rules.not_null, not_null_columns),
            *(
                rules.accepted_values(column, values)
                for column, values in self.accepted.items()
            ),
            *(
                rules.references(column, resolve_table(parent), key)
                for column, (parent, key) in foreign_keys.items()
            ),
            *(self.assertions(resolve_table) if self.assertions else []),
        ]


@dataclass(frozen=True)
class Source:
    """A model input. ``version`` changes whenever the rows do; ``table`` is the backing table, if any."""

    rows: DataFrame
    version: str
    table: MergedTable | None = None

    @classmethod
    def of(cls, table: MergedTable) -> Source:
        """Create a source from the current version of a stored table."""
        return cls(table.read(), table.version, table)


@dataclass(frozen=True)
class BuildResult:
    """A model's build outcome: 'built' (full refresh), 'merged' (incremental), 'reused' (unchanged) or 'skipped'."""

    model: Model
    status: str
    stored: Source | None = None
    row_count: int | None = None
    outcomes: Sequence[RuleResult] = ()

    @property
    def rows(self) -> DataFrame | None:
        """The model's stored rows, or None if it was skipped."""
        return self.stored and self.stored.rows


class _UpstreamFailed(Exception):
    """Raised when an upstream model failed a test or was skipped."""


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Answer], items: Iterable[Item]
) -> list[Answer]:
    """Run independent Spark jobs concurrently, so that small ones don't leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def build_models(
    warehouse: Warehouse,
    models: Sequence[Model],
    fingerprint: str | None = None,
    skip_dependants: bool = False,
    sources: Mapping[str, Source] | None = None,
) -> list[BuildResult]:
    """Write and test each model as soon as its dependencies finish. ``models`` must be in dependency order.

    Each table is committed with metadata recording the build ``fingerprint`` and its input versions, and is
    reused while these are unchanged. Without a fingerprint, everything is rebuilt. Test failures are
    recorded; with ``skip_dependants``, models downstream of a failing model are also skipped.
    """

    def build_model(
        model: Model, upstream_futures: Mapping[str, Future[BuildResult]]
    ) -> BuildResult:
        def get_source(name: str) -> Source:
            if name not in upstream_futures:
                return (sources or {})[name]
            parent = upstream_futures[name].result()
            if parent.stored is None or (
                skip_dependants
                and not all(outcome.passed for outcome in parent.outcomes)
            ):
                raise _UpstreamFailed(name)
            return parent.stored

        table = warehouse.merged(model.table)
        try:
            status = _refresh_model(model, table, get_source, fingerprint)
        except _UpstreamFailed as cause:
            log.warning("%s skipped because of %s", model.table, cause)
            return BuildResult(model, "skipped")
        row_count = table.note["row_count"]
        outcomes = [RuleResult(*row) for row in table.note["outcomes"]]
        log.info("%s %s with %d rows", model.table, status, row_count)
        return BuildResult(model, status, Source.of(table), row_count, outcomes)

    futures: dict[str, Future[BuildResult]] = {}
    with ThreadPoolExecutor(len(models)) as pool:
        for model in models:
            futures[model.name] = pool.submit(
                inheritable_thread_target(warehouse.spark)(build_model),
                model,
                dict(futures),
            )
    return [future.result() for future in futures.values()]


def _refresh_model(
    model: Model,
    table: MergedTable,
    get_source: Callable[[str], Source],
    fingerprint: str | None,
) -> str:
    metadata = {"recipe": fingerprint, "made_from": {}, "tested_with": {}}
    previous_metadata = (
        table.note
        if fingerprint and table.note and table.note["recipe"] == fingerprint
        else None
    )

    def get_changed_inputs(input_kind: str) -> set[str]:
        return {
            name
            for name, version in previous_metadata[input_kind].items()
            if get_source(name).version != version
        }

    def read_and_track(input_kind: str, name: str) -> DataFrame:
        source = get_source(name)
        metadata[input_kind][name] = source.version
        return source.rows

    if (
        previous_metadata
        and not get_changed_inputs("made_from")
        and not get_changed_inputs("tested_with")
    ):
        return "reused"
    parent, changed_df = model.row_by_row_from, None
    if previous_metadata and parent and get_changed_inputs("made_from") <= {parent}:
        changed_df = get_source(parent).table.written_since(
            previous_metadata["made_from"][parent]
        )

    def resolve_input(name: str) -> DataFrame:
        input_df = read_and_track("made_from", name)
        return changed_df if name == parent and changed_df is not None else input_df

    model_df = model.make(resolve_input)
    tests = model.tests(partial(read_and_track, "tested_with"))

    def audit(staged_table: MergedTable) -> dict:
        # An extra rule that matches every row computes the row count in the same job as the tests.
        count_result, *outcomes = rules.evaluate(
            staged_table.read(), [Rule("every_row", lambda df: df), *tests]
        )
        if blocking_failures := [
            outcome.rule
            for outcome in outcomes
            if outcome.rule in model.vetoes and not outcome.passed
        ]:
            raise ValidationError(
                f"{model.table} failed {'; '.join(blocking_failures)}"
            )
        return metadata | {"row_count": count_result.violations, "outcomes": outcomes}

    clustered_df, partition_expr = apply_write_layout(model_df, model.monthly_by)
    if changed_df is None:
        table.replace(
            model_df if model.is_arranged else clustered_df, partition_expr, audit=audit
        )
        return "built"
    affected_partitions = (
        None
        if partition_expr is None
        else get_partition_values(model_df, partition_expr)
    )
    merge_target = table.excerpt(
        lambda: broadcast_if_small(changed_df.select(*model.key)), affected_partitions
    )
    merge_target.replace(
        model_df, model.key, partition_expr, audit=audit, keep_unmatched=True
    )
    return "merged"
