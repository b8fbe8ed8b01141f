"""Profiling of raw records, run before cleaning can mask data-quality issues."""

import logging
from enum import Enum, auto
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    count,
    count_if,
    desc,
    exists,
    inline,
    lit,
    size,
    struct,
    trim,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from filmledger.cleaning.films import flatten
from filmledger.functions.dates import is_full_date
from filmledger.functions.text import is_placeholder
from filmledger.operators.top import top_n_per_group
from filmledger.schemas import MAX_RATING, RECORD_ORDER

log = logging.getLogger(__name__)

# Maps each flattened column to its field name in the profile.
_PROFILED_FIELDS = {
    "belongs_to_collection": "collection_name",
    "genres": "genres",
    "spoken_languages": "spoken_languages",
    "production_countries": "production_countries",
    "production_companies": "production_companies",
}


class _AnomalyType(Enum):
    NULL = auto()
    EMPTY = auto()
    ODD = auto()


def get_top_value_counts(records: DataFrame, limit: int = 20) -> DataFrame:
    """Return the most frequent values of the five flattened fields, including null, in one scan."""
    field_structs = []
    for column, field in _PROFILED_FIELDS.items():
        if column in records.columns:
            field_structs.append(struct(lit(field), col(column).alias("value")))
        else:
            log.warning(
                "%s is not profiled, because the records lack %s", field, column
            )
    unpivoted = inline(
        array(*field_structs).cast("array<struct<field:string,value:string>>")
    )
    counts = (
        flatten(records)
        .select(unpivoted)
        .groupBy("field", "value")
        .agg(count("*").alias("row_count"))
    )
    order = [desc("row_count"), asc_nulls_first("value")]
    top_values = top_n_per_group(counts, ["field"], order, limit)
    return top_values.select("field", "position", "value", "row_count")


def log_top_value_counts(records: DataFrame) -> None:
    """Log the most frequent values and their counts, one line per field."""
    top_values = sorted(get_top_value_counts(records).collect())
    for field, rows in groupby(top_values, key=lambda row: row.field):
        counts = ", ".join(f"{row.value!r} ({row.row_count})" for row in rows)
        log.info("commonest %s: %s", field, counts)


def count_anomalies(records: DataFrame) -> DataFrame:
    """Count null, empty and implausible values per film field. Only the first match is counted."""
    fields = [field for field in records.schema if field.name not in RECORD_ORDER]
    summaries = (
        struct(
            lit(field.name).alias("field"),
            count("*").alias("total_rows"),
            *(
                count_if(col(field.name) == anomaly.value).alias(
                    f"{anomaly.name.lower()}_rows"
                )
                for anomaly in _AnomalyType
            ),
        )
        for field in fields
    )
    anomalies = records.select(
        *(_classify_anomaly(field).alias(field.name) for field in fields)
    )
    return anomalies.agg(array(*summaries).alias("summaries")).select(
        inline("summaries")
    )


def _classify_anomaly(field: StructField) -> Column:
    value = col(field.name)
    data_type = field.dataType
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, StructType
    ):
        value = value["name"]
    return (
        when(value.isNull(), _AnomalyType.NULL.value)
        .when(_is_empty(value, field), _AnomalyType.EMPTY.value)
        .when(_is_implausible(value, field), _AnomalyType.ODD.value)
    )


def _is_empty(value: Column, field: StructField) -> Column:
    match field.dataType:
        case NumericType():
            return value == 0
        case StringType():
            return trim(value) == ""
        case ArrayType():
            return size(value) == 0
    return lit(False)


def _is_implausible(value: Column, field: StructField) -> Column:
    match field.name, field.dataType:
        case "vote_average", _:
            return ~value.between(0, MAX_RATING)
        case "release_date", _:
            return ~is_full_date(value)
        case "overview" | "tagline", _:
            return is_placeholder(value)
        case _, NumericType():
            return value < 0
        case _, StructType():
            return value["name"].isNull()
        case _, ArrayType():
            return exists(value, lambda name: name.isNull())
    return lit(False)
