"""Explicit schemas for every table that the library reads.

Schemas are declared rather than inferred: a column that is entirely null in one batch must keep
its type, or later batches could not be stored in the same table.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_BOOLEAN = BooleanType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_STRING = StringType()
_TIMESTAMP = TimestampNTZType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _array_of_structs(**fields: DataType) -> ArrayType:
    return ArrayType(_struct(**fields))


# Person fields that the API returns in every cast and crew credit.
_PERSON_FIELDS = dict(
    adult=_BOOLEAN,
    gender=_INT,
    id=_LONG,
    known_for_department=_STRING,
    name=_STRING,
    original_name=_STRING,
    popularity=_DOUBLE,
    profile_path=_STRING,
)
_CAST = _array_of_structs(
    **_PERSON_FIELDS, cast_id=_INT, character=_STRING, credit_id=_STRING, order=_INT
)
_CREW = _array_of_structs(
    **_PERSON_FIELDS, credit_id=_STRING, department=_STRING, job=_STRING
)

# Film fields that the API returns, excluding credits.
_DETAIL_FIELDS = dict(
    adult=_BOOLEAN,
    backdrop_path=_STRING,
    belongs_to_collection=_struct(
        id=_LONG, name=_STRING, poster_path=_STRING, backdrop_path=_STRING
    ),
    budget=_LONG,
    genres=_array_of_structs(id=_LONG, name=_STRING),
    homepage=_STRING,
    id=_LONG,
    imdb_id=_STRING,
    origin_country=ArrayType(_STRING),
    original_language=_STRING,
    original_title=_STRING,
    overview=_STRING,
    popularity=_DOUBLE,
    poster_path=_STRING,
    production_companies=_array_of_structs(
        id=_LONG, logo_path=_STRING, name=_STRING, origin_country=_STRING
    ),
    production_countries=_array_of_structs(iso_3166_1=_STRING, name=_STRING),
    release_date=_STRING,
    revenue=_LONG,
    runtime=_LONG,
    spoken_languages=_array_of_structs(
        english_name=_STRING, iso_639_1=_STRING, name=_STRING
    ),
    status=_STRING,
    tagline=_STRING,
    title=_STRING,
    video=_BOOLEAN,
    vote_average=_DOUBLE,
    vote_count=_LONG,
)

FILM_DOCUMENT = _struct(**_DETAIL_FIELDS, credits=_struct(cast=_CAST, crew=_CREW))
"""A film document as returned by the API."""

FILM = _struct(**_DETAIL_FIELDS, cast_raw=_CAST, crew_raw=_CREW)
"""The 28 film fields: a document with its cast and crew arrays moved to top-level columns."""

RAW_RECORD = StructType([*_struct(record_id=_LONG, fetched_at=_TIMESTAMP), *FILM])
"""A raw film record, with one row per film per fetch."""

RECORD_ORDER = ("fetched_at", "record_id")
"""Columns that order a film's records; the record with the greatest values is the latest."""

MAX_RATING = 10
"""Upper bound of the rating scale, which starts at 0."""

CATALOG = _struct(
    id=_LONG,
    title=_STRING,
    tagline=_STRING,
    release_date=DateType(),
    genres=_STRING,
    belongs_to_collection=_STRING,
    original_language=_STRING,
    budget_musd=_DOUBLE,
    revenue_musd=_DOUBLE,
    production_companies=_STRING,
    production_countries=_STRING,
    vote_count=_LONG,
    vote_average=_DOUBLE,
    popularity=_DOUBLE,
    runtime=_LONG,
    overview=_STRING,
    spoken_languages=_STRING,
    poster_path=_STRING,
    cast_names=_STRING,
    cast_size=_INT,
    director=_STRING,
    crew_size=_INT,
)
"""The cleaned table: one flat row per released film, with lists stored as ``|``-delimited names."""

REQUEST = _struct(
    request_id=_LONG, batch_id=_LONG, movie_id=_LONG, requested_at=_TIMESTAMP
)
"""One requested film ID in a fetch batch."""

RESPONSE = _struct(
    response_id=_LONG,
    request_id=_LONG,
    batch_id=_LONG,
    movie_id=_LONG,
    attempt=_INT,
    fetched_at=_TIMESTAMP,
    landed_at=_TIMESTAMP,
    http_status=_INT,
    error_kind=_STRING,
    elapsed_ms=_INT,
    body=_STRING,
)
"""The result of one API call. Rows with the same ``response_id`` are duplicates."""

SAVED_SEARCH = _struct(
    search_id=_LONG,
    genre_a=_STRING,
    genre_b=_STRING,
    actor=_STRING,
    director=_STRING,
    sort_by=_STRING,
)
"""The terms of a user's saved search; a null term applies no filter."""

REPLY = _struct(
    reply_id=_LONG,
    movie_id=_LONG,
    attempt=_INT,
    delay_ms=_INT,
    http_status=_INT,
    body=_STRING,
)
"""The simulated API response for a given film and attempt number."""
