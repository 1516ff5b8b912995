"""Helpers for building small test corpora. All words and documents are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from meterhouse.sources.inline import create_inline_table

_LOWER_CASE = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

# Tokenization edge cases: no-break spaces and U+001F aren't separators, and É isn't lowercased.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "  Leading and trailing\t",
    "a b c\x1fd e\u0085f \x00 g h",
    "École ÉCOLE école İstanbul ΟΔΟΣ 東京 🙂🙂 é",
    "#*$%&|<> 12345 --- !!!",
    "x" * 50_000,
)


def words_of(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace, as the reference tokenizer for tests."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    """Split text into words, lowercasing ASCII letters only."""
    return words_of((text or "").translate(_LOWER_CASE))


class TextGenerator:
    """Generates deterministic synthetic text from a random seed."""

    def __init__(
        self, seed: int = 0, syllables: str = "ka lo mi ne su ta ri po ve du ba zo"
    ) -> None:
        self.random = random.Random(seed)
        self._syllables = syllables.split()

    def words(self, count: int) -> list[str]:
        return [
            "".join(self.random.choices(self._syllables, k=self.random.randint(2, 5)))
            for _ in range(count)
        ]

    def text(self, word_count: int) -> str:
        return " ".join(self.words(word_count))

    def lines(self, count: int) -> list[str]:
        return [self.text(8) for _ in range(count)]

    def edited(self, text: str, edit_count: int) -> str:
        """Apply up to ``edit_count`` random word substitutions, insertions or deletions."""
        words = text.split()
        for _ in range(edit_count):
            index = self.random.randrange(len(words))
            words[index : index + self.random.randint(0, 1)] = self.words(
                self.random.randint(0, 1)
            )
        return " ".join(words)


def table(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Create a three-partition DataFrame with ``doc_id``, ``text`` and any columns in ``extra_schema``."""
    return create_inline_table(
        spark, rows, ", ".join(filter(None, ["doc_id long, text string", extra_schema]))
    ).repartition(3)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, enumerate(texts))


def collect_by_id(df: DataFrame) -> dict[int | None, dict]:
    """Collect rows into a dict keyed by ``doc_id``, asserting that the IDs are unique."""
    rows = df.toArrow().to_pylist()
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
