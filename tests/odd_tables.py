"""Small edge-case input tables with ties, nulls, duplicates and skewed keys.

All data is synthetic, including the truncated and malformed response bodies.
"""

import json
from datetime import date
from pathlib import Path
from random import Random

from filmledger.sources import inputs
from tests.rows import at, append_rows, named, make_request, response

_GENRES = [
    "Action",
    "Live Action",
    "Science Fiction",
    "Drama",
    " Drama",
    "drama",
    "",
    " ",
    None,
]
_STARS = ["Dorvan Kelmith", "Dorvan Kelmithson", "Ilvane Torquess", " Ilvane Torquess "]
_DIRECTORS = ["Quillon Brazmere", "Quillon Brazmere ", "Renée Oak", "Renée Oak", " "]
_NAMES = [*_STARS, *_DIRECTORS, "\U0001f3ac", "Ａ", "50%", "", None, *"ABCDEFGHIJKL"]
_FRANCHISES = [
    "Saga",
    "Saga",
    "Saga",
    "Saga ",
    "saga",
    "Tales",
    " ",
    "\t",
    "",
    None,
    None,
]
_TEXTS = ["A tale.", " N/A ", "none", "NONE", "", "\t", 'Two\nlines, "quoted"', None]
_DATE_STRINGS = [
    "1999-12-31",
    "2010-05",
    "1987",
    "2023-02-29",
    "2020-01-02T03:04",
    "",
    None,
]
_DATES = [
    date(1999, 12, 31),
    date(2000, 1, 1),
    date(2000, 1, 1),
    date(2117, 6, 1),
    None,
]
_AMOUNTS_MUSD = [
    12.35,
    40.0,
    40.0,
    10.0,
    9.99,
    100.0,
    150.0,
    2923.71,
    0.01,
    0.0,
    -3.5,
    None,
]
_DOLLAR_AMOUNTS = [12_345_000, 40_000_000, 2_923_706_026, 4_999, 5_000, -5_000, 0, None]
_RATINGS = [10.0, 10.0, 7.125, 6.3, 0.5, 0.0, 11.5, None]
_MALFORMED_BODIES = [
    '{"id": 1, "title": "Cut',
    '{"id": 1} and more',
    "<html>",
    "[]",
    "null",
    "",
    None,
]
_HTTP_STATUSES = [200] * 8 + [204, 301, 401, 404, 429, 429, 500, 503, None]
_SKEWED_FILM_ID = 2**40


def generate_edge_case_tables(seed: int = 0) -> dict[inputs.InputTable, list[dict]]:
    """Generate the rows of every input table, in no particular order."""
    rng = Random(seed)
    requests = [_random_request(rng, i) for i in range(150)]
    responses = [row for request in requests for row in _random_responses(rng, request)]
    records = [_random_record(rng, i) for i in range(240)]
    return {
        inputs.REQUESTS: requests[5:],
        inputs.RESPONSES: _add_duplicates(rng, responses),
        inputs.RAW_MOVIES: _add_duplicates(rng, records),
        inputs.CATALOG: [
            _random_film(rng, i) for i in rng.sample(range(-10, 150), 160)
        ],
        inputs.SAVED_SEARCHES: [_random_search(rng, i) for i in range(120)],
        inputs.REPLIES: [_random_reply(rng, i) for i in range(400)],
        inputs.ARCHIVE: [_random_film(rng, i) for i in range(60)],
    }


def write_tables(
    data_dir: Path, tables: dict[inputs.InputTable, list[dict]], files: int = 3
) -> str:
    """Write each table as multiple Parquet files and return the data directory."""
    for table, rows in tables.items():
        for file_index in range(files):
            append_rows(data_dir, table, rows[file_index::files])
    return str(data_dir)


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    return rng.sample(rows, len(rows))


def _random_film_id(rng: Random) -> int:
    return _SKEWED_FILM_ID if rng.random() < 1 / 3 else rng.randrange(-2, 70)


def _random_list(rng: Random, choices: list, max_items: int) -> list | None:
    return (
        None
        if rng.random() < 0.1
        else rng.choices(choices, k=rng.randint(0, max_items))
    )


def _random_pipe_delimited(rng: Random, names: list, max_items: int) -> str | None:
    sampled_names = _random_list(
        rng, [name for name in names if name is not None], max_items
    )
    return None if sampled_names is None else "|".join(sampled_names)


def _random_audience_metrics(rng: Random) -> dict:
    return {
        "vote_count": rng.choice([30_000, 100, 100, 99, 10, 9, 0, None]),
        "vote_average": rng.choice(_RATINGS),
        "popularity": rng.choice([80.5, 80.5, round(rng.uniform(0, 70), 3), 0.0, None]),
        "runtime": rng.choice([90, 90, 181, 0, -5, None]),
        "original_language": rng.choice(["en", "en", "EN", "", None]),
        "overview": rng.choice(_TEXTS),
        "tagline": rng.choice(_TEXTS),
    }


def _random_credit(rng: Random) -> dict | None:
    person_id = rng.choice([7, None, *rng.choices(range(150), k=6)])
    job = rng.choice(["Director", "Director", "director", "Art Director", None])
    credit = {
        "id": person_id,
        "name": rng.choice(_NAMES),
        "job": job,
        "character": "Self",
    }
    return None if rng.random() < 0.1 else credit


def _random_film_fields(rng: Random) -> dict:
    credits = [_random_credit(rng) for _ in range(8)]
    fields = {
        "id": None if rng.random() < 0.05 else _random_film_id(rng),
        "imdb_id": rng.choice(["junk", f"x{rng.randrange(40)}", " ", None, None]),
        "title": rng.choice(["Dawn", " DAWN", "Été", "été", "", None]),
        "status": rng.choice([*["Released"] * 6, "released", "Canceled", None]),
        "release_date": rng.choice(_DATE_STRINGS),
        "budget": rng.choice(_DOLLAR_AMOUNTS),
        "revenue": rng.choice(_DOLLAR_AMOUNTS),
        "belongs_to_collection": rng.choice([*named(*_FRANCHISES), None]),
        "genres": _random_list(rng, [*named(*_GENRES), None], 4),
        "origin_country": _random_list(rng, ["US", None], 2),
        "production_companies": _random_list(rng, named("North", "A|B", None), 2),
        "spoken_languages": _random_list(
            rng, [{"english_name": "Welsh"}, {"name": "Cymraeg"}], 2
        ),
        "cast_raw": _random_list(rng, credits, 4),
        "crew_raw": _random_list(rng, credits, 2),
        **_random_audience_metrics(rng),
    }
    is_sparse = rng.random() < 0.15
    return {
        name: value
        for name, value in fields.items()
        if not is_sparse or rng.random() < 0.6
    }


def _random_record(rng: Random, record_id: int) -> dict:
    fetched_at = at(rng.randrange(2), days=rng.choice([-45, -44, 0, 6, 7, 28, 29]))
    return {
        "record_id": record_id,
        "fetched_at": fetched_at,
        **_random_film_fields(rng),
    }


def _random_request(rng: Random, request_id: int) -> dict:
    batch_id = rng.choice([0, 0, 0, 1, 2])
    requested_at = at(rng.randrange(-12, 5), days=batch_id)
    return make_request(
        request_id, _random_film_id(rng), batch_id=batch_id, requested_at=requested_at
    )


def _random_responses(rng: Random, request: dict) -> list[dict]:
    responses = []
    fetched_at = request["requested_at"]
    for attempt in range(1, rng.randint(1, 4)):
        fetched_at += at(rng.choice([0, 1, 5, 10])) - at()
        columns = {
            **request,
            "attempt": attempt,
            "fetched_at": fetched_at,
            "landed_at": fetched_at + (at(rng.choice([1, 600, 601, 200_000])) - at()),
            "http_status": rng.choice(_HTTP_STATUSES),
            "elapsed_ms": rng.choice([12, 950, None]),
        }
        responses.append(
            response(
                request["request_id"] * 10 - attempt,
                _random_response_body(rng),
                **columns,
            )
        )
    return responses


def _random_reply(rng: Random, index: int) -> dict:
    return {
        "reply_id": -index,
        "movie_id": _random_film_id(rng),
        "attempt": rng.choice([1, 1, 2, 3, 4]),
        "delay_ms": rng.choice([12, 950, 10_000, 10_001, None]),
        "http_status": rng.choice(_HTTP_STATUSES),
        "body": _random_response_body(rng),
    }


def _random_response_body(rng: Random) -> str | None:
    if rng.random() < 0.2:
        return rng.choice(_MALFORMED_BODIES)
    fields = _random_film_fields(rng)
    credits = {"cast": fields.pop("cast_raw", []), "crew": fields.pop("crew_raw", [])}
    schema_drift = rng.choice(
        [{}, {}, {}, {"credits": None}, {"budget": "n/a"}, {'new "key"': [True]}]
    )
    return json.dumps(
        {**fields, "credits": credits, **schema_drift}, indent=rng.choice([None, 1])
    )


def _random_film(rng: Random, film_id: int) -> dict:
    return {
        "id": film_id,
        "title": rng.choice([f"Film {film_id}", "Dawn", " "]),
        "release_date": rng.choice([*_DATES, date(rng.randint(1960, 2020), 7, 4)]),
        "genres": _random_pipe_delimited(rng, _GENRES, 5),
        "belongs_to_collection": rng.choice(_FRANCHISES),
        "budget_musd": rng.choice(_AMOUNTS_MUSD),
        "revenue_musd": rng.choice([*_AMOUNTS_MUSD, round(rng.uniform(0, 300), 2)]),
        "production_companies": _random_pipe_delimited(
            rng, ["North", "North ", "", *"UVWXYZ"], 4
        ),
        "cast_names": _random_pipe_delimited(
            rng, _STARS * 2 + _NAMES, rng.choice([5, 5, 40])
        ),
        "cast_size": rng.choice([0, 1, 2, 3, None]),
        "director": _random_pipe_delimited(rng, [*_DIRECTORS, ""], 2),
        **_random_audience_metrics(rng),
    }


def _random_search(rng: Random, search_id: int) -> dict:
    def random_term(choices: list) -> str | None:
        return rng.choice([*choices, "|", ".*", "e"]) if rng.random() < 0.4 else None

    return {
        "search_id": search_id,
        "genre_a": random_term([*_GENRES, "Action|Drama"]),
        "genre_b": random_term(_GENRES),
        "actor": random_term([*_STARS * 4, *_NAMES, "Kelm"]),
        "director": random_term(_DIRECTORS),
        "sort_by": rng.choice(["rating", "runtime", "Runtime", None]),
    }
