"""Document quality filters and host-level blocking.

Per-document rules miss spam that happens to pass them. Failures are therefore also aggregated by
host, and all documents from a host with a high failure rate are dropped. A raw failure rate could
block a small host for just two bad pages, so each rate is shrunk towards a beta prior fitted to all
hosts: the fewer documents a host has, the closer its estimate is to the prior mean.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    concat_ws,
    count_if,
    get,
    greatest,
    least,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    var_pop,
    when,
    xxhash64,
)

from meterhouse.llm.expressions import (
    document_join_key,
    index_range,
    let,
    text_or_empty,
    tokenize_words,
)
from meterhouse.operators.joins import salted_join
from meterhouse.sources.scratch import materialize

# Minimum and maximum prior weight, as a pseudo-count of documents.
_PRIOR_WEIGHTS = 2.0, 1000.0
_REPEAT_WINDOW = 3
_START_MASK = 2**31 - 1


@dataclass(frozen=True)
class QualityRules:
    """Document and host thresholds. Percentages are relative to a document's word or non-blank line count.

    Attributes:
        min_words: minimum word count, to filter out stubs (base rule).
        max_repeat_percent: limit on words in repeated three-word windows (base rule).
        max_symbol_percent: limit on the characters ``#*$%&|<>``.
        max_shouted_percent: limit on words with two consecutive uppercase letters.
        max_duplicate_line_percent: limit on lines that duplicate an earlier line.
        max_host_failure_rate: a host is blocked if its smoothed rate exceeds both this and the prior mean.
        min_host_documents: hosts with fewer documents are never blocked.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbol_percent: int = 30
    max_shouted_percent: int = 50
    max_duplicate_line_percent: int = 60
    max_host_failure_rate: float = 0.5
    min_host_documents: int = 10

    def base_failures(self) -> dict[str, Column]:
        """Return the failure conditions on the length and repetition metrics, keyed by rule name."""
        return {
            "too_short": col("n_words") < self.min_words,
            "repetitive": _exceeds_percent(
                "n_repeat_words", self.max_repeat_percent, "n_words"
            ),
        }

    def failures(self) -> dict[str, Column]:
        """Return all failure conditions, keyed by rule name."""
        return self.base_failures() | {
            "symbols": _exceeds_percent(
                "n_symbols", self.max_symbol_percent, "n_words"
            ),
            "shouting": _exceeds_percent(
                "n_shouted_words", self.max_shouted_percent, "n_words"
            ),
            "duplicate_lines": _exceeds_percent(
                "n_dup_lines", self.max_duplicate_line_percent, "n_lines"
            ),
        }


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior over host failure rates, defined by its ``mean`` and ``weight`` (a pseudo-count of documents)."""

    mean: float
    weight: float

    def shrink(self, n_failures: Column, n_documents: Column) -> Column:
        """Return a host's posterior mean failure rate, given its counts."""
        return self.mean + (n_failures / n_documents - self.mean) * n_documents / (
            n_documents + self.weight
        )


def evaluate_quality(
    documents: DataFrame, host: Column, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the quality metrics, failed rules and host block status for each input row.

    ``kept`` is true if a document passes every rule and its host is not blocked; ``base_failed`` is true if
    it fails a base rule. Values exactly at a threshold pass. A null text has no words, so it fails. A null
    host is never blocked and has a null rate. Ids may be null, and each duplicate row counts towards its
    host. Other columns are ignored; ``document`` is the join key back to the input.
    """
    metrics = materialize(
        compute_quality_metrics(documents, host), "quality-measurements"
    )
    failed_rules = [
        when(condition, name) for name, condition in rules.failures().items()
    ]
    rule_results = metrics.withColumns(
        {
            "base_failed": greatest(*rules.base_failures().values()),
            "failed_rules": array_compact(array(*failed_rules)),
        }
    )
    host_results = evaluate_hosts(rule_results, rules).select(
        "host", "host_failure_rate", "host_blocked"
    )
    return (
        salted_join(rule_results, host_results, ["host"], "doc_id", "left")
        .withColumn("host_blocked", coalesce("host_blocked", lit(False)))
        .withColumn("kept", (size("failed_rules") == 0) & ~col("host_blocked"))
    )


def filter_quality_documents(
    documents: DataFrame, host: Column, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving all input columns."""
    rejected_keys = (
        evaluate_quality(documents, host, rules).where(~col("kept")).select("document")
    )
    keyed_rows = documents.select(
        document_join_key().alias("document"), struct("*").alias("row")
    )
    return keyed_rows.join(rejected_keys, "document", "anti").select("row.*")


def evaluate_hosts(rule_results: DataFrame, rules: QualityRules) -> DataFrame:
    """Aggregate ``failed_rules`` into counts, a smoothed failure rate and a block status per non-null ``host``."""
    host_counts = materialize(
        rule_results.where(col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").alias("documents"),
            count_if(size("failed_rules") > 0).alias("failures"),
        ),
        "host-counts",
    )
    prior = fit_beta_prior(host_counts)
    smoothed_rate = prior.shrink(col("failures"), col("documents"))
    has_min_documents = col("documents") >= rules.min_host_documents
    is_blocked = has_min_documents & (
        smoothed_rate > max(rules.max_host_failure_rate, prior.mean)
    )
    return host_counts.withColumns(
        {"host_failure_rate": smoothed_rate, "host_blocked": is_blocked}
    )


def fit_beta_prior(host_counts: DataFrame) -> BetaPrior:
    """Fit the prior by the method of moments. Hosts are weighted equally so that the largest does not dominate.

    The observed variance combines true differences between hosts with sampling noise from small hosts.
    The noise is subtracted; a lower remaining variance gives a higher prior weight.
    """
    rate = col("failures") / col("documents")
    mean, variance, noise = host_counts.agg(
        avg(rate), var_pop(rate), avg(1 / col("documents"))
    ).first()
    min_weight, max_weight = _PRIOR_WEIGHTS
    if not variance or noise >= 1:
        return BetaPrior(mean or 0.0, max_weight)
    correlation = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
    return BetaPrior(
        mean,
        (
            min(max(1 / correlation - 1, min_weight), max_weight)
            if correlation > 0
            else max_weight
        ),
    )


def compute_quality_metrics(documents: DataFrame, host: Column) -> DataFrame:
    """Compute the metrics used by the quality rules from each row's full text."""
    text = col("text")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    metrics = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": octet_length(text)
        - octet_length(regexp_replace(text, "[#*$%&|<>]+", "")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeat_words(col("words"), col("window_keys")),
        "n_lines": size("lines"),
        "n_shouted_words": regexp_count(text, lit(r"\p{Lu}\p{Lu}\S*")),
    }
    return (
        documents.select(
            document_join_key().alias("document"),
            host.cast("string").alias("host"),
            text_or_empty(),
        )
        .withColumns({"words": tokenize_words(text), "lines": lines})
        .withColumn("window_keys", _sorted_window_keys(col("words")))
        .select(
            "document.doc_id",
            *(expr.cast("long").alias(name) for name, expr in metrics.items()),
            "host",
            "document",
        )
    )


def _window_at(words: Column, start: Column) -> list[Column]:
    return [
        words[start + offset if offset else start] for offset in range(_REPEAT_WINDOW)
    ]


def _sorted_window_keys(words: Column) -> Column:
    """Return sorted keys, one per word window, packing its hash in the high bits and its start in the low bits."""

    def pack_key(_: Column, start: Column) -> Column:
        return (
            xxhash64(*_window_at(words, start))
            .bitwiseAND(~_START_MASK)
            .bitwiseOR(start)
        )

    return sort_array(
        transform(index_range(size(words) - _REPEAT_WINDOW + 1), pack_key)
    )


def _count_repeat_words(words: Column, keys: Column) -> Column:
    """Count the words covered by windows that occur more than once. Only windows with equal hashes are compared."""

    def has_duplicate_hash(key: Column, i: Column) -> Column:
        prev_diff, next_diff = (
            get(keys, i + offset).bitwiseXOR(key).bitwiseAND(~_START_MASK)
            for offset in (-1, 1)
        )
        return (prev_diff == 0) | (next_diff == 0)

    def decode_window(key: Column) -> Column:
        start = key.bitwiseAND(_START_MASK).cast("int")
        return struct(
            concat_ws(" ", *_window_at(words, start)).alias("text"),
            start.alias("start"),
        )

    candidates = sort_array(
        transform(F.filter(keys, has_duplicate_hash), decode_window)
    )
    return let(let(candidates, _duplicate_window_starts), _count_covered_words)


def _duplicate_window_starts(windows: Column) -> Column:
    def is_duplicate(window: Column, i: Column) -> Column:
        return (window["text"] == get(windows, i - 1)["text"]) | (
            window["text"] == get(windows, i + 1)["text"]
        )

    return sort_array(F.filter(windows, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    word_counts = transform(
        starts, lambda start, i: least(lit(_REPEAT_WINDOW), get(starts, i + 1) - start)
    )
    return aggregate(word_counts, lit(0), lambda total, count: total + count)


def _exceeds_percent(count_col: str, percent: int, total_col: str) -> Column:
    return 100 * col(count_col) > percent * col(total_col)
