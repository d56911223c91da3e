"""Helpers and edge-case rows for small test corpora. All test texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import sort_rows

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    "key",
    "version",
    "row",
    "bucket",
    "size",
    "count",
    "score",
    "start",
    "kept",
    "a.b",
)
PASSAGE = " ".join(f"p{i}" for i in range(30))

type Row = tuple[int | None, str | None]


def random_text(seed: int, n_words: int, vocabulary: int = 5_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def mutate_text(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


EDGE_CASE_ROWS: list[Row] = [
    (-9, None),
    (-8, None),
    (-7, ""),
    (-6, " \t\n\v\f\r "),
    (-5, "One"),
    (-4, "  oNE\n"),
    (-3, "É é x   茶 \U0001f600 a\0 a\0\0 \x1c \x85"),
    (-2, "x" * 40_000 + " " + "x" * 39_999 + "y"),
    (-1, random_text(-1, 30_000)),
    (2**40, PASSAGE),
    (2**40, PASSAGE),
    (2**40, random_text(-2, 40)),
    (None, PASSAGE.replace(" ", "\n")),
    (None, random_text(-3, 40)),
    (None, None),
]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    missing_columns = [name for name in CLASHING_COLUMNS if name not in df.columns]
    return df.select("*", *[F.lit("extra").alias(name) for name in missing_columns])


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang]) rows, adding columns to test name clashes."""
    padded_rows = [(*row, None)[:3] for row in rows]
    return with_clashing_columns(
        spark.createDataFrame(padded_rows, "doc_id long, text string, lang string")
    )


def assert_rows(actual_df: DataFrame, expected: Iterable[tuple], *columns: str) -> None:
    table = (actual_df.select(*columns) if columns else actual_df).toArrow()
    assert sort_rows(tuple(row.values()) for row in table.to_pylist()) == sort_rows(
        expected
    )
