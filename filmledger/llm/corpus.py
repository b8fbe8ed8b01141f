"""A DataFrame wrapper that assigns document keys for operators that compare documents."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    min_by,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

DOC_KEY = ["doc", "version"]
"""The composite key that identifies a document and defines a total order over documents."""

_MAX_ID = 2**63 - 1


@dataclass(frozen=True)
class Corpus:
    """A DataFrame of documents with an integer id column, a text column and any other columns.

    A document is identified by its id and text. Rows that match on both are duplicates; rows that
    share only the id are different documents. Documents are ordered by id, nulls last, and then by
    a hash of their text.
    """

    rows: DataFrame
    id_column: str = "doc_id"
    text_column: str = "text"

    def keyed(self) -> DataFrame:
        """Return each row's key, with its columns nested in a ``row`` struct to avoid name clashes."""
        return self.rows.select(*self._key, struct("*").alias("row"))

    def texts(self) -> DataFrame:
        """Return the key and ``text`` of each row."""
        return self.rows.select(*self._key, col(self.text_column).alias("text"))

    def distinct(self) -> DataFrame:
        """Deduplicate ``keyed`` by key, keeping the row whose other columns sort first as a string."""
        if self._has_unique_ids:
            return self.keyed()
        tie_breaker = col("row").withField(self.text_column, lit("")).cast("string")
        return (
            self.keyed().groupBy(*DOC_KEY).agg(min_by("row", tie_breaker).alias("row"))
        )

    def without_copies(self, derived_df: DataFrame) -> DataFrame:
        """Deduplicate rows that were each derived from a single input row's key and text."""
        return derived_df if self._has_unique_ids else derived_df.distinct()

    @property
    def text(self) -> Column:
        """The text field of the ``row`` struct."""
        return col("row")[self.text_column]

    def unpack(
        self, keyed_df: DataFrame, result_columns: dict[str, Column] | None = None
    ) -> DataFrame:
        """Flatten the ``row`` struct, then add ``result_columns``, replacing same-named columns."""
        return unpack_rows(keyed_df, self.rows.columns, result_columns or {})

    @cached_property
    def _has_unique_ids(self) -> bool:
        return self.rows.agg(count("*") == count_distinct(self.id_column)).first()[0]

    @property
    def _key(self) -> list[Column]:
        """The key columns. Unique ids get a constant version, so no hash is computed or shuffled."""
        doc_id = col(self.id_column).cast("long")
        text = col(self.text_column)
        if self._has_unique_ids:
            return [doc_id.alias("doc"), lit(-1).cast("long").alias("version")]
        text_hash = shiftrightunsigned(xxhash64(text, text.isNull()), 1)
        version = when(doc_id.isNull(), text_hash).otherwise(bitwise_not(text_hash))
        return [coalesce(doc_id, lit(_MAX_ID)).alias("doc"), version.alias("version")]


def id_from_key(doc: Column, version: Column) -> Column:
    """Recover the id from a key. The version's sign distinguishes a null id from ``_MAX_ID``."""
    return when(version < 0, doc)


def unpack_rows(
    packed_df: DataFrame, field_names: list[str], result_columns: dict[str, Column]
) -> DataFrame:
    """Select the given ``row`` fields, then add ``result_columns``, replacing same-named columns."""
    columns = {name.lower(): col("row")[name].alias(name) for name in field_names}
    columns |= {
        name.lower(): column.alias(name) for name, column in result_columns.items()
    }
    return packed_df.select(*columns.values())
