"""Batch evaluation of all saved searches.

Terms match as substrings, so there is no natural join key. However, a film that contains a term
also contains its first few bytes. Each search is therefore indexed by the prefix n-gram of one of
its terms and joined to the films' n-grams, and the full predicate runs only on those candidates.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    elt,
    explode,
    inline,
    lit,
    octet_length,
    sequence,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)

from filmledger.operators.skew import salted_join
from filmledger.operators.top import top_n_per_group
from filmledger.search.films import contains_term
from filmledger.sources.scratch import keeps_only_its_result, materialize

MAX_BROADCAST_BYTES = 16 * 1024 * 1024

# Maps each search term to the film column it filters, most selective term first.
_TERM_COLUMNS = {
    "actor": "cast_names",
    "director": "director",
    "genre_a": "genres",
    "genre_b": "genres",
}
_SEARCHED_COLUMNS = tuple(dict.fromkeys(_TERM_COLUMNS.values()))
# A search is indexed by the longest n-gram that fits in its term; 0 covers searches with no term.
_NGRAM_BYTE_LENGTHS = (8, 4, 2, 1, 0)


@keeps_only_its_result
def first_results(
    searches: DataFrame,
    films: DataFrame,
    length: int = 20,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return the top ``length`` films per search, with the total match count in ``matches``.

    Films are sorted by ascending runtime if ``sort_by`` is ``runtime``, else by descending rating.
    """
    film_columns = ["id", "title", "vote_average", "runtime"]
    matches = _matches(searches, films, broadcast_bytes)
    materialized_matches = materialize(
        matches.select("search_id", "sort_by", *film_columns)
    )
    by_runtime = col("sort_by").eqNullSafe("runtime")
    order = [
        when(by_runtime, col("runtime")).asc_nulls_first(),
        when(~by_runtime, col("vote_average")).desc_nulls_last(),
        "id",
    ]
    top_films = top_n_per_group(materialized_matches, ["search_id"], order, length)
    counts = materialized_matches.groupBy("search_id").agg(count("*").alias("matches"))
    return top_films.join(counts, "search_id").select(
        "search_id", "position", *film_columns, "matches"
    )


def count_search_hits(
    searches: DataFrame, films: DataFrame, broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Count the films that match each search by substring and by whole name."""
    counts = (
        _matches(searches, films, broadcast_bytes)
        .groupBy("search_id")
        .agg(
            count("*").alias("substring_hits"),
            count_if(_matches_all_terms(whole_names=True)).alias("whole_name_hits"),
        )
    )
    return searches.select("search_id").join(counts, "search_id", "left").fillna(0)


def _matches(searches: DataFrame, films: DataFrame, broadcast_bytes: int) -> DataFrame:
    """Return one row per matching (search, film) pair, with the columns of both.

    The searches are broadcast if they fit in ``broadcast_bytes``, which avoids shuffling the films.
    """
    search_index = _index_searches(searches)
    row_bytes = octet_length(to_json(struct("*")))
    ngram_specs, index_bytes = search_index.agg(
        collect_set(struct("column", "length")), F.sum(row_bytes)
    ).first()

    texts = _extract_search_texts(films, sorted(ngram_specs))
    search_index = search_index.drop("column", "length")
    if (index_bytes or 0) <= broadcast_bytes:
        candidates = _explode_ngrams(texts).join(broadcast(search_index), "fragment")
    else:
        text_key = ["id", "column", "length"]
        ngrams = _explode_ngrams(texts).select(*text_key, "place", "fragment")
        candidates = salted_join(ngrams, search_index, ["fragment"]).join(
            texts, text_key
        )
    # Unlike "and", "when" guarantees evaluation order: only first occurrences get the full match.
    return candidates.filter(
        when(_is_first_occurrence(), _matches_all_terms(whole_names=False))
    )


def _index_searches(searches: DataFrame) -> DataFrame:
    """Index each search by the hashed prefix n-gram of its most selective term, the ``anchor``."""

    def build_anchor(term: Column, column: str) -> Column:
        return struct(
            term.alias("anchor"), lit(_SEARCHED_COLUMNS.index(column)).alias("column")
        )

    anchor_candidates = (
        when(col(term) != "", build_anchor(col(term), column))
        for term, column in _TERM_COLUMNS.items()
    )
    length = coalesce(
        *(when(octet_length("anchor") >= n, n) for n in _NGRAM_BYTE_LENGTHS)
    )
    return (
        searches.withColumn(
            "chosen", coalesce(*anchor_candidates, build_anchor(lit(""), "genres"))
        )
        .select(
            "search_id", "sort_by", struct(*_TERM_COLUMNS).alias("terms"), "chosen.*"
        )
        .withColumn("length", length)
        .withColumn("fragment", _hash_ngram(col("anchor").cast("binary"), lit(1)))
    )


def _extract_search_texts(
    films: DataFrame, ngram_specs: list[tuple[int, int]]
) -> DataFrame:
    """Return one row per film and indexed (``column``, ``length``) pair, with the column's text."""
    spec_array = array(
        *(struct(lit(column), lit(length)) for column, length in ngram_specs)
    )
    return (
        films.select(
            "*", inline(spec_array.cast("array<struct<column:int,length:int>>"))
        )
        .withColumn(
            "text", coalesce(elt(col("column") + 1, *_SEARCHED_COLUMNS), lit(""))
        )
        .withColumn("bytes", col("text").cast("binary"))
        .filter(col("length") <= F.length("bytes"))
    )


def _explode_ngrams(texts: DataFrame) -> DataFrame:
    """Explode each text into hashed n-grams (``fragment``) and their byte positions (``place``)."""
    length = col("length")
    last_position = when(length == 0, 1).otherwise(F.length("bytes") - length + 1)
    positions = texts.withColumn("place", explode(sequence(lit(1), last_position)))
    return positions.withColumn("fragment", _hash_ngram(col("bytes"), col("place")))


def _hash_ngram(text_bytes: Column, position: Column) -> Column:
    return xxhash64("column", substring(text_bytes, position, col("length")))


def _is_first_occurrence() -> Column:
    """Check whether the anchor first occurs at this position; true once per film containing it."""
    anchor, position = col("anchor"), col("place")
    # Check this position first to avoid scanning a long text for every false-positive n-gram.
    matches_at_position = substring(
        "bytes", position, octet_length(anchor)
    ) == anchor.cast("binary")
    preceding_text = call_function("substring_index", col("text"), anchor, lit(1))
    return when(matches_at_position, octet_length(preceding_text) + 1 == position)


def _matches_all_terms(whole_names: bool) -> Column:
    conditions = (
        col("terms")[term].isNull()
        | contains_term(column, col("terms")[term], whole_names)
        for term, column in _TERM_COLUMNS.items()
    )
    return reduce(and_, conditions)
