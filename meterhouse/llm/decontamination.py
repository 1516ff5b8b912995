"""Detect benchmark questions in a corpus, even when their numbers, names or units have been changed.

Questions and documents are both normalized to templates that replace those tokens with typed
placeholders. Sliding windows over the templates are joined by hash. Matches at the same offset form
one alignment between a question and a document, whose placeholder values are then compared: a
re-parameterised question substitutes each value consistently, while a coincidental match does not.

The corpus is never shuffled. Question window hashes are broadcast in bounded batches, with one corpus
scan per batch, and only windows with a matching hash are joined to the questions. Any questions
shorter than a window are matched in full the same way, in separate scans.
A stock phrase shared by many questions is too short to be a leak on its own, so it is compared only when
a document also matches another part of the question. This avoids a cross product of all documents and
questions that contain the phrase.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_min,
    arrays_zip,
    bool_and,
    bool_or,
    broadcast,
    col,
    collect_list,
    collect_set,
    concat,
    count_distinct,
    desc,
    explode,
    flatten,
    get,
    greatest,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from meterhouse.llm.expressions import (
    document_join_key,
    index_range,
    split_at_spaces,
    text_or_empty,
)
from meterhouse.operators.joins import broadcast_if_small, salted_join
from meterhouse.operators.stacking import union_all
from meterhouse.sources.scratch import materialize

# Words treated as units when they follow a number. Each may also end in "s" or "es".
UNITS = """
    percent dollar cent euro pound yen usd eur second sec minute min hour hr day week month year
    mm cm m km meter metre kilometer kilometre centimeter centimetre inch foot feet ft yard mile mph kph
    mg g kg gram kilogram ton tonne ounce oz lb ml l liter litre gallon cup degree
""".split()

# Spelled-out numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve fifteen twenty thirty forty fifty sixty
    hundred thousand million
""".split()

# English words that are capitalised only because they start a sentence, so are not masked as names.
SENTENCE_OPENERS = """
    After An And At But Each Find For He How If In It On She The Then There They This What When Where Which Who Why
""".split()

# Tokens are alphanumeric, so they cannot collide with these placeholders.
NUMBER = "<number>"
UNIT = "<unit>"
NAME = "<name>"

# Maximum window hashes per broadcast: 40 MB, or five million question tokens.
HASHES_PER_PASS = 5_000_000


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for leak detection.

    Attributes:
        window: tokens per window. A shorter question forms a single window and is matched verbatim.
        min_literals: windows with fewer non-placeholder tokens are too generic and must match verbatim.
        min_aligned_tokens: a question has leaked if a single alignment covers at least this many of its tokens.
        min_coverage: a question has also leaked if its alignments together cover at least this fraction of it.
        min_consistency: windows with substituted values count only if at least this fraction of their
            alignment's placeholders is filled consistently. Verbatim matches always count.
    """

    window: int = 8
    min_literals: int = 4
    min_aligned_tokens: int = 13
    min_coverage: float = 0.7
    min_consistency: float = 0.9

    def is_leak(self, aligned_tokens: Column, coverage: Column) -> Column:
        """Return whether the aligned token count or the coverage meets its threshold."""
        return (aligned_tokens >= self.min_aligned_tokens) | (
            coverage >= self.min_coverage
        )


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return one row per document and leaked question from ``benchmark`` (``item_id``, ``text``).

    Output columns are ``doc_id``, ``item_id``, ``coverage`` (the fraction of question tokens matched),
    ``is_reparameterised`` (no alignment retains all the original values), ``start_token`` (the position
    of the first alignment in the document) and ``document``, the join key back to the input.

    Matching ignores punctuation and also detects all-lowercase and all-uppercase copies. Null and empty
    texts never match on either side. Duplicate questions are reported under their minimum id.
    Ids may be null, and duplicate rows are reported once. Other columns are ignored.
    """
    group_keys = ("document", "item_id", "item_hash", "item_tokens")
    covered_token_count = size(array_distinct(flatten(collect_set("places"))))
    is_consistent = col("consistency") >= rules.min_consistency
    return (
        _aggregate_alignments(
            find_matching_windows(documents, benchmark, rules), group_keys
        )
        .withColumn(
            "places",
            when(is_consistent, col("places")).otherwise(col("verbatim_places")),
        )
        .withColumn("is_changed", is_consistent & col("is_changed"))
        .where(size("places") > 0)
        .groupBy(*group_keys)
        .agg(
            (covered_token_count / col("item_tokens")).alias("coverage"),
            F.max(size("places")).alias("longest"),
            bool_and("is_changed").alias("is_reparameterised"),
            F.min(col("displacement") + array_min("places")).alias("start_token"),
        )
        .where(rules.is_leak(col("longest"), col("coverage")))
        .select(
            "document.doc_id",
            "item_id",
            "coverage",
            "is_reparameterised",
            "start_token",
            "document",
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop the documents flagged by ``find_leaks``, preserving all input columns."""
    leaked_keys = materialize(
        find_leaks(documents, benchmark, rules).select("document"), "leaked-documents"
    )
    keyed_rows = documents.select(
        document_join_key().alias("document"), struct("*").alias("row")
    )
    return keyed_rows.join(broadcast_if_small(leaked_keys), "document", "anti").select(
        "row.*"
    )


def find_matching_windows(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return all matching window pairs for each document and question that share more than a stock phrase."""
    windows = materialize(
        _mark_stock_phrases(_build_question_windows(benchmark, rules), rules),
        "marked-windows",
    )
    candidates = _find_candidate_windows(documents, windows, rules)
    matches = salted_join(
        candidates, windows.where(~col("is_stock")), ["window_hash"], "place_hash"
    )
    stock_windows = windows.where("is_stock")
    if stock_windows.isEmpty():
        return matches
    matched_pairs = matches.select(
        "document", "item_hash", xxhash64("document").alias("document_hash")
    ).distinct()
    stock_lookup = salted_join(
        materialize(matched_pairs, "suspects"),
        stock_windows,
        ["item_hash"],
        "document_hash",
    )
    return matches.unionByName(
        candidates.join(stock_lookup.drop("document_hash"), ["document", "window_hash"])
    )


def _normalize_token_spacing(text: Column) -> Column:
    """Delimit alphanumeric tokens with spaces on both sides, preserving periods and commas inside numbers."""
    separator_pattern = r"[^a-zA-Z \p{L}\p{M}\p{N}](?<!\d[.,](?=\d))"
    return concat(lit(" "), regexp_replace(text, separator_pattern, " "), lit(" "))


def _mask_tokens(text: Column, mask_names: bool) -> Column:
    """Return lowercase tokens, masking numbers, units that follow numbers and, optionally, capitalised words."""
    if mask_names:
        non_name_pattern = "|".join(
            [*SENTENCE_OPENERS, *(word.capitalize() for word in NUMBER_WORDS)]
        )
        text = regexp_replace(
            text, rf" (?=\p{{Lu}}\p{{Ll}})(?!(?:{non_name_pattern}) )[^ ]+", f" {NAME}"
        )
    text = regexp_replace(
        lower(text),
        rf" (?:\d[\d.,]*|{_alternation_pattern(NUMBER_WORDS)})(?= )",
        f" {NUMBER}",
    )
    text = regexp_replace(
        text, rf"{NUMBER} +{_unit_pattern()}(?= )", f"{NUMBER} {UNIT}"
    )
    return split_at_spaces(text).alias("template")


def _unit_pattern() -> str:
    return f"{_alternation_pattern(UNITS)}(?:e?s)?"


def _alternation_pattern(words: list[str]) -> str:
    """Build a regex alternation of ``words``, grouped by first letter to reduce backtracking."""
    initials = sorted({word[0] for word in words})
    branches = (
        f"{initial}(?:{'|'.join(word[1:] for word in words if word[0] == initial)})"
        for initial in initials
    )
    return f"(?:{'|'.join(branches)})"


def _explode_windows(rows: DataFrame, rules: MatchRules) -> DataFrame:
    """Explode to one row per sliding window of ``template``, adding ``tokens`` and the window's ``start``."""
    starts = index_range(size("template") - rules.window + 1)
    return rows.withColumn("tokens", split_at_spaces(col("spaced"))).withColumn(
        "start", explode(starts)
    )


def _expand_leading_unit_variants(windows: DataFrame) -> DataFrame:
    """Emit masked and literal variants of a leading unit, since masking depends on a token outside the window."""
    start = col("start")
    word = lower(get("tokens", start))

    def replace_first(replacement: Column) -> Column:
        return transform(
            "template", lambda token, i: when(i == start, replacement).otherwise(token)
        )

    is_unit = word.rlike(f"^{_unit_pattern()}$") & (get("template", start) != NAME)
    templates = when(
        is_unit, array(replace_first(lit(UNIT)), replace_first(word))
    ).otherwise(array("template"))
    return windows.withColumn("template", explode(templates))


def _with_window_hash(windows: DataFrame, rules: MatchRules) -> DataFrame:
    """Add each window's hash and its original tokens."""
    start = col("start")
    masked_tokens = [get("template", start + offset) for offset in range(rules.window)]
    n_placeholders = sum(_is_slot(token).cast("int") for token in masked_tokens)
    window_tokens = F.slice("tokens", start + 1, rules.window)
    verbatim_hash = xxhash64(_to_lowercase_text(window_tokens))
    window_hash = when(
        n_placeholders > rules.window - rules.min_literals, verbatim_hash
    ).otherwise(xxhash64(*masked_tokens))
    return windows.withColumns(
        {"window_hash": window_hash, "own_tokens": window_tokens}
    )


def _explode_short_windows(texts: DataFrame, lengths: list[int]) -> DataFrame:
    """Explode to one row per n-gram for each n in ``lengths``, adding its ``start``, hash and tokens."""
    window_tokens = F.slice("tokens", col("start") + 1, col("length"))
    return (
        texts.withColumn("tokens", split_at_spaces(lower("spaced")))
        .withColumn("length", explode(lit(lengths)))
        .withColumn("start", explode(index_range(size("tokens") - col("length") + 1)))
        .withColumns(
            {"window_hash": xxhash64(window_tokens), "own_tokens": window_tokens}
        )
    )


def _find_candidate_windows(
    documents: DataFrame, question_windows: DataFrame, rules: MatchRules
) -> DataFrame:
    """Return the document windows whose hash appears in ``question_windows``."""
    texts = documents.select(
        document_join_key().alias("document"),
        _normalize_token_spacing(text_or_empty()).alias("spaced"),
    )
    templates = texts.select(
        "document", "spaced", _mask_tokens(col("spaced"), mask_names=True)
    )
    length = size("item_window")
    candidates = _filter_windows_by_hash(
        _with_window_hash(_explode_windows(templates, rules), rules),
        question_windows.where(length == rules.window),
    )
    short_windows = question_windows.where(length < rules.window)
    if lengths := sorted(
        row[0] for row in short_windows.select(length).distinct().collect()
    ):
        candidates = candidates.union(
            _filter_windows_by_hash(
                _explode_short_windows(texts, lengths), short_windows
            )
        )
    return materialize(candidates, "window-hits")


def _filter_windows_by_hash(
    windows: DataFrame, question_windows: DataFrame
) -> DataFrame:
    """Keep windows whose hash appears in ``question_windows``, using one broadcast join per batch of hashes."""
    hashes = question_windows.select("window_hash").distinct()
    n_batches = max(math.ceil(hashes.count() / HASHES_PER_PASS), 1)
    batches = (
        broadcast(hashes.where(pmod("window_hash", lit(n_batches)) == i))
        for i in range(n_batches)
    )
    candidates = union_all(windows.join(batch, "window_hash") for batch in batches)
    position_hash = xxhash64("document", "start").alias("place_hash")
    return candidates.select(
        "document", "start", "window_hash", "own_tokens", position_hash
    )


def _build_question_windows(benchmark: DataFrame, rules: MatchRules) -> DataFrame:
    """Build the windows of each distinct question, with and without name masking."""
    text = col("spaced")
    masked_tokens = F.slice("template", col("start") + 1, rules.window)
    questions = (
        benchmark.groupBy(_normalize_token_spacing(text_or_empty()).alias("spaced"))
        .agg(F.min("item_id").alias("item_id"))
        .withColumn(
            "template",
            explode(array(_mask_tokens(text, True), _mask_tokens(text, False))),
        )
    )
    tokens = split_at_spaces(lower(text))
    short_windows = questions.where(
        size("template").between(1, rules.window - 1)
    ).withColumns(
        {"start": lit(0), "window_hash": xxhash64(tokens), "own_tokens": tokens}
    )
    full_windows = _with_window_hash(
        _expand_leading_unit_variants(_explode_windows(questions, rules)), rules
    ).drop("tokens")
    windows = full_windows.unionByName(short_windows).select(
        "window_hash",
        "item_id",
        xxhash64(text).alias("item_hash"),
        size("template").alias("item_tokens"),
        col("start").alias("item_start"),
        arrays_zip(masked_tokens.alias("kind"), col("own_tokens").alias("value")).alias(
            "item_window"
        ),
    )
    return materialize(windows.distinct(), "benchmark-windows")


def _mark_stock_phrases(windows: DataFrame, rules: MatchRules) -> DataFrame:
    """Flag each question's most widely shared windows as ``is_stock`` while together they stay below the leak thresholds."""
    question_counts = windows.groupBy("window_hash").agg(
        count_distinct("item_hash").alias("sharers")
    )
    start = col("item_start")
    is_shared = col("sharers") > 1
    by_frequency = Window.partitionBy("item_hash").orderBy(
        desc("sharers"), start, "window_hash"
    )
    # Each start position has at most four windows, so a full frame of this size already meets the leak threshold.
    trailing_frame = by_frequency.rowsBetween(
        -4 * rules.min_aligned_tokens, Window.currentRow
    )
    positions = collect_list(
        when(is_shared, sequence(start, start + size("item_window") - 1))
    ).over(trailing_frame)
    covered_token_count = size(array_distinct(flatten(positions)))
    is_stock = is_shared & ~rules.is_leak(
        covered_token_count, covered_token_count / col("item_tokens")
    )
    return salted_join(
        windows, question_counts, ["window_hash"], "item_hash"
    ).withColumn("is_stock", is_stock)


def _aggregate_alignments(matches: DataFrame, group_keys: tuple[str, ...]) -> DataFrame:
    """Compute each alignment's covered question positions (``places``) and substitution consistency.

    A substitution is inconsistent if the same value has a different replacement elsewhere in the alignment,
    or if two names map to the same replacement. Different numbers may map to the same value.
    ``verbatim_places`` holds the positions covered by windows with no substitutions.
    """
    kind = col("token.kind")
    old_value = lower("token.value")
    new_value = lower(col("own_tokens")[col("shift")])
    position = col("item_start") + col("shift")
    pairs = col("pairs")
    name_pairs = F.filter(pairs, lambda pair: pair["kind"] == NAME)
    value_conflicts = size(pairs) - size(
        array_distinct(transform(pairs, lambda pair: pair.dropFields("now")))
    )
    name_collisions = size(name_pairs) - size(array_distinct(name_pairs["now"]))
    is_verbatim = _to_lowercase_text(col("item_window.value")) == _to_lowercase_text(
        col("own_tokens")
    )
    return (
        matches.withColumn("is_verbatim", is_verbatim)
        .select("*", posexplode("item_window").alias("shift", "token"))
        .where(_is_slot(kind) | (old_value == new_value))
        .groupBy(*group_keys, (col("start") - col("item_start")).alias("displacement"))
        .agg(
            sort_array(collect_set(position)).alias("places"),
            collect_set(when(col("is_verbatim"), position)).alias("verbatim_places"),
            size(collect_set(when(_is_slot(kind), position))).alias("slots"),
            collect_set(
                when(
                    _is_slot(kind),
                    struct(kind, old_value.alias("was"), new_value.alias("now")),
                )
            ).alias("pairs"),
            bool_or(old_value != new_value).alias("is_changed"),
        )
        .withColumn(
            "consistency",
            1 - (value_conflicts + name_collisions) / greatest("slots", lit(1)),
        )
    )


def _to_lowercase_text(tokens: Column) -> Column:
    return lower(array_join(tokens, " "))


def _is_slot(token: Column) -> Column:
    return token.startswith("<")
