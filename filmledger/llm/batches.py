"""Helpers for running vectorised Arrow UDFs on a text column with bounded batch sizes."""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    explode,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import from_arrow_type

from filmledger.llm.arrays import chunk_slices
from filmledger.sources.workers import ship_library

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = 4 << 20
# Intermediate arrays use tens of bytes of memory per byte of input text.
_CHUNK_BYTES = 1 << 20


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to workers and lower the Arrow batch size unless it is already configured.

    Spark's 64 MB default suits narrow rows, and several copies of each batch are held off-heap.
    """
    ship_library(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, _TRANSFER_BYTES)


def valid_text(text: Column | str) -> Column:
    """Return the text as valid UTF-8, with nulls replaced by empty strings."""
    return coalesce(make_valid_utf8(text), lit(""))


def map_texts(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    result_type: pa.DataType,
    text: Column | str,
    *extra_columns: Column | str,
    portion_bytes: int = _CHUNK_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to the text and any extra columns, in chunks of whole rows."""
    prepare_workers(spark)

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        chunks = chunk_slices(pc.binary_length(columns[0]).to_numpy(), portion_bytes)
        results = (func(*(column[chunk] for column in columns)) for chunk in chunks)
        combined = pa.concat_arrays([result.cast(result_type) for result in results])
        # Python workers are reused and would otherwise retain their peak memory indefinitely.
        pa.default_memory_pool().release_unused()
        return combined

    return arrow_udf(apply_in_chunks, from_arrow_type(result_type))(
        valid_text(text), *extra_columns
    )


def evaluate_once(value: Column) -> Column:
    """Wrap the expression in a generator so Spark cannot inline it into later filters or columns."""
    return explode(array(value))
