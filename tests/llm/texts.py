"""Helpers for small test corpora. All texts in these tests, even license notices, are synthetic."""

from collections.abc import Iterable
from random import Random

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.rows import create_df

SYLLABLES = "ka lo mi ren tu sha vel do pri nu gar es ol thi ba qué".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two  WORDS\n",
    "12 34 ... !?",
    "naïve Éclair 中文 😀 é İ \x00 \x1c\x85",
    "it's <|endoftext|> they'll ~ 'd'",
    "x" * 5_000,
]

# Intermediate column names used by the operators. Input columns with these names must be preserved.
CLASHING_COLUMNS = "row doc version lines covered chains first bucket size piece lot position a.b".split()


def words(seed: object, count: int, syllables: list[str] = SYLLABLES) -> list[str]:
    """Generate ``count`` random words. Different seeds produce no common word sequences."""
    rng = Random(str(seed))
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def generate_prose(seed: object, count: int, syllables: list[str] = SYLLABLES) -> str:
    """Return the output of ``words`` as a single space-separated line."""
    return " ".join(words(seed, count, syllables))


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` tuples."""
    return create_df(spark, "doc_id long, text string", rows)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``CLASHING_COLUMNS``, with its own name as a literal value."""
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_COLUMNS))


def assert_clashing_columns_preserved(rows: list) -> None:
    """Assert that ``rows`` is non-empty and retains the values from ``with_clashing_columns``."""
    assert rows and all(row[name] == name for row in rows for name in CLASHING_COLUMNS)


def load_sample_documents(data_dir: str) -> dict[int, dict]:
    """Read the ``documents`` table without Spark and return its rows keyed by ``doc_id``."""
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row for row in rows}


def levenshtein(source, target) -> int:
    """Compute the edit distance by evaluating the full dynamic programming matrix."""
    prev_row = list(range(len(target) + 1))
    for i, source_item in enumerate(source, 1):
        row = [i]
        for j, target_item in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_item != target_item),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
        prev_row = row
    return prev_row[-1]


def vectorised_levenshtein(source: str, target: str) -> int:
    """Compute the same distance as ``levenshtein``, vectorising each matrix row with NumPy."""
    target_codes = np.array(list(map(ord, target)))
    positions = np.arange(len(target) + 1)
    prev_row = positions
    for i, char in enumerate(source, 1):
        row = np.append(
            i, np.minimum(prev_row[:-1] + (target_codes != ord(char)), prev_row[1:] + 1)
        )
        prev_row = np.minimum.accumulate(row - positions) + positions
    return int(prev_row[-1])
