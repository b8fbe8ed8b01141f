"""Line-level deduplication over sliding windows, using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    arrays_zip,
    bitwise_not,
    btrim,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    greatest,
    lit,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from filmledger.llm.corpus import DOC_KEY, Corpus
from filmledger.llm.repeats import find_duplicate_occurrences
from filmledger.sources.scratch import Workspace

# Two hashes form a 128-bit key. A single 64-bit hash would start colliding at about 2^32 windows.
_HASH_COLUMNS = ["high", "low"]


def remove_repeated_lines(
    docs: DataFrame,
    window_lines: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every line covered by a duplicate window of consecutive lines.

    Lines are split on ``\\n`` and compared exactly. Windows overlap, and a window is a duplicate if
    the same lines appear earlier in its document or in a document with a lower id. Whitespace-only
    windows are treated as formatting and ignored.

    Every row is returned with its deduplicated text, its original line count in ``n_lines`` and the
    number removed in ``removed_lines``. A null text stays null and has no lines; a text shorter
    than a window is unchanged; one that loses all lines becomes empty. Null ids sort last. Rows
    with the same id and text are treated as one document and get the same result.
    """
    if window_lines < 1:
        raise ValueError("a window needs at least one line")
    corpus = Corpus(docs, id_column, text_column)
    with Workspace(docs.sparkSession) as workspace:
        windows = workspace.store(_hash_windows(corpus.texts(), window_lines))
        duplicate_windows = find_duplicate_occurrences(windows, ["digest"], workspace)
        duplicate_lines = workspace.keep(
            _covered_lines(duplicate_windows, window_lines)
        )

    joined = corpus.keyed().join(duplicate_lines, DOC_KEY, "left")
    with_lines = joined.withColumn("lines", split(corpus.text, "\n"))
    is_unchanged = col("covered").isNull()
    output_columns = {
        text_column: when(is_unchanged, corpus.text).otherwise(
            _text_without_duplicate_lines()
        ),
        "n_lines": coalesce(array_size("lines"), lit(0)).cast("long"),
        "removed_lines": coalesce(array_size("covered"), lit(0)).cast("long"),
    }
    return corpus.unpack(with_lines, output_columns)


def _hash_windows(texts: DataFrame, window_lines: int) -> DataFrame:
    """Return one row per non-blank window, with its document key, start position and hash."""
    line_hashes = transform(split("text", "\n"), _line_hash)
    num_windows = greatest(size("lines") - window_lines + 1, lit(0))
    names = [f"line_{shift}" for shift in range(window_lines)]
    shifted = [
        F.slice("lines", shift, num_windows).alias(name)
        for shift, name in enumerate(names, 1)
    ]
    hashes = [col("window")[name] for name in names]
    digest_parts = [xxhash64(lit(part), *hashes).alias(part) for part in _HASH_COLUMNS]
    return (
        texts.select(*DOC_KEY, line_hashes.alias("lines"))
        .select(*DOC_KEY, posexplode(arrays_zip(*shifted)).alias("position", "window"))
        .filter(greatest(lit(-1), *hashes) >= 0)
        .select(*DOC_KEY, "position", struct(*digest_parts).alias("digest"))
    )


def _line_hash(line: Column) -> Column:
    """Hash a line. The result is negative if and only if the line is blank."""
    digest = shiftrightunsigned(xxhash64(line), 1)
    is_blank = btrim(line, lit(" \t\r")) == ""
    return when(is_blank, bitwise_not(digest)).otherwise(digest)


def _covered_lines(windows: DataFrame, window_lines: int) -> DataFrame:
    """Collect the distinct line positions covered by each document's windows."""
    positions = sequence("position", col("position") + window_lines - 1)
    return (
        windows.select(*DOC_KEY, explode(positions).alias("line"))
        .groupBy(*DOC_KEY)
        .agg(collect_set("line").alias("covered"))
    )


def _text_without_duplicate_lines() -> Column:
    retained_positions = array_except(sequence(lit(0), size("lines") - 1), "covered")
    return array_join(
        transform(retained_positions, lambda line: get("lines", line)), "\n"
    )
