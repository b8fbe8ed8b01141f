"""Helpers for building small test inputs. All films, people and responses are synthetic."""

import json
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filmledger.sources.inputs import InputTable

START_TIME = datetime(2025, 3, 3)


def at(seconds: float = 0, days: int = 0) -> datetime:
    """Return the timestamp at the given offset from ``START_TIME`` (a Monday at 00:00)."""
    return START_TIME + timedelta(days=days, seconds=seconds)


def named(*names: str | None) -> list[dict]:
    """Build a list of genre, company or credit structs with only ``name`` set."""
    return [{"name": name} for name in names]


def film(film_id: int, **columns) -> dict:
    """Build a catalog row. Unspecified columns are null, except for title and release date."""
    return {
        "id": film_id,
        "title": f"Film {film_id}",
        "release_date": date(2001, 2, 3),
        **columns,
    }


def make_film_details(film_id: int | None, **fields) -> dict:
    """Build film fields whose defaults pass cleaning, with ``fields`` applied as overrides."""
    return {
        "id": film_id,
        "title": f"Film {film_id}",
        "status": "Released",
        "release_date": "2001-02-03",
        "original_language": "en",
        "genres": named("Drama"),
        "budget": 20_000_000,
        "revenue": 50_000_000,
        "runtime": 100,
        "vote_count": 50,
        "vote_average": 7.0,
        "popularity": 3.5,
        **fields,
    }


def record(record_id: int, film_id: int | None, **fields) -> dict:
    """Build a raw record. By default, ``fetched_at`` increases with ``record_id``."""
    return {
        "record_id": record_id,
        "fetched_at": at(record_id),
        **make_film_details(film_id, **fields),
    }


def body(film_id: int | None, **fields) -> str:
    """Build the JSON response body that the service returns for a film."""
    return json.dumps(make_film_details(film_id, **fields))


def make_request(request_id: int, movie_id: int, **columns) -> dict:
    """Build a request row, by default in batch 1 and requested at ``START_TIME``."""
    defaults = {
        "request_id": request_id,
        "batch_id": 1,
        "movie_id": movie_id,
        "requested_at": START_TIME,
    }
    return {**defaults, **columns}


def response(response_id: int, text: str | None, **columns) -> dict:
    """Build a successful first-attempt response. By default, ``fetched_at`` increases with the id."""
    fetched_at = columns.get("fetched_at", at(response_id))
    return {
        "response_id": response_id,
        "request_id": response_id,
        "batch_id": 1,
        "movie_id": response_id,
        "attempt": 1,
        "fetched_at": fetched_at,
        "landed_at": fetched_at,
        "http_status": 200,
        "body": text,
        **columns,
    }


def create_input_df(
    spark: SparkSession, table: InputTable, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame from ``rows`` using the input table's schema."""
    return spark.createDataFrame(_to_arrow_table(table.schema, rows), table.schema)


def create_df(spark: SparkSession, columns: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples, with ``columns`` as its DDL schema string."""
    schema = StructType.fromDDL(columns)
    row_dicts = (dict(zip(schema.fieldNames(), row)) for row in rows)
    return spark.createDataFrame(_to_arrow_table(schema, row_dicts), schema)


def append_rows(data_dir: Path | str, table: InputTable, rows: Iterable[dict]) -> None:
    """Append ``rows`` to a table in ``data_dir`` as a new Parquet file."""
    table_dir = Path(data_dir, f"{table.name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    # Spark ignores hidden files, so a running stream cannot read a partially written file.
    pq.write_table(_to_arrow_table(table.schema, rows), table_dir / ".arriving")
    (table_dir / ".arriving").rename(table_dir / f"{uuid4().hex}.parquet")


def read_table_rows(data_dir: str, table: InputTable) -> list[dict]:
    """Read all rows of a table in ``data_dir`` without using Spark."""
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    rows = map(tuple, df.select(*(columns or df.columns)).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def values(df: DataFrame, column: str) -> list:
    """Collect one column as a list, preserving row order."""
    return [row[column] for row in df.collect()]


def _to_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
