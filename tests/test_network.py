"""Test graph queries against brute force, and entity resolution against ground-truth ids."""

import string
from collections import Counter, defaultdict
from datetime import date
from random import Random

import pytest

from filmledger.cleaning.films import clean
from filmledger.network import circles, identities, queries
from filmledger.operators.skew import HOT_KEY_ROWS_CONF
from filmledger.sources.inputs import ARCHIVE, CATALOG, RAW_MOVIES
from tests import brute_force
from tests.rows import film, create_input_df, read_table_rows, to_sorted_tuples

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def read_latest_films(input_dir):
    records = read_table_rows(input_dir, RAW_MOVIES)
    records.sort(key=lambda record: (record["fetched_at"], record["record_id"]))
    return {record["id"]: record for record in records if record["id"] is not None}


def entries(record, *credit_columns):
    return [
        entry for column in credit_columns for entry in record[column] or [] if entry
    ]


def credited(input_dir, *credit_columns):
    return {
        (entry["id"], film_id)
        for film_id, record in read_latest_films(input_dir).items()
        for entry in entries(record, *credit_columns)
        if entry["id"] is not None
    }


def test_collaboration_components(spark, odd_dir):
    credits = credited(odd_dir, "cast_raw", "crew_raw")
    assert to_sorted_tuples(queries.collaboration_components(spark, odd_dir)) == sorted(
        (
            person,
            min(component),
            len(component),
            len({film_id for member, film_id in credits if member in component}),
        )
        for person, component in brute_force.find_connected_components(credits).items()
    )


def test_person_influence_rank(spark, odd_dir):
    credits = credited(odd_dir, "cast_raw", "crew_raw")
    film_counts = Counter(person for person, _ in credits)
    assert to_sorted_tuples(queries.person_influence_rank(spark, odd_dir)) == [
        (person, film_counts[person], pytest.approx(score, rel=1e-12))
        for person, score in sorted(brute_force.influence(credits, 20, 0.85).items())
    ]


def test_degrees_of_separation(spark, odd_dir):
    cast_credits = credited(odd_dir, "cast_raw")
    film_counts = Counter(actor for actor, _ in cast_credits)
    distances = brute_force.distances(
        cast_credits, min(film_counts, key=lambda actor: (-film_counts[actor], actor))
    )
    assert max(distances.values()) > 1 and len(distances) < len(film_counts)
    assert to_sorted_tuples(queries.degrees_of_separation(spark, odd_dir)) == [
        (actor, film_counts[actor], distances.get(actor))
        for actor in sorted(film_counts)
    ]


def test_duplicate_film_clusters(spark, odd_dir):
    films_by_id = read_latest_films(odd_dir)
    edges = []
    for film_id, record in films_by_id.items():
        title = (record["title"] or "").strip(" ").translate(ASCII_LOWERCASE_MAP)
        for match_key in ((record["imdb_id"],), (title, record["release_date"])):
            if all(value and value.strip(" ") for value in match_key):
                edges.append((film_id, match_key))
    assert to_sorted_tuples(queries.duplicate_film_clusters(spark, odd_dir)) == [
        (film_id, films_by_id[film_id]["title"], min(cluster), len(cluster))
        for film_id, cluster in sorted(
            brute_force.find_connected_components(edges).items()
        )
        if len(cluster) > 1
    ]


def test_merges_name_variants_and_splits_same_era_namesakes_by_collaborators(spark):
    casts = [
        "Renée Oak",
        "Renée Oak",
        " RENÉE  OAK|Rene\u0301e Oak| |",
        "Renee Oak|Guest",
    ]
    casts += ["Kim Vale|Ann|Bo|Guest", "Kim Vale|Bo|Cy|Guest", "Kim Vale|Cy|Ann|Guest"]
    casts += [
        "Kim Vale|Di|Ed",
        "Kim Vale|Ed|Fay",
        "Kim Vale|Fay|Di",
        "Kim Vale|Di",
        "Kim Vale",
    ]
    rows = [
        film(
            n,
            cast_names=cast,
            original_language="en",
            release_date=date(1990, 1 + n, 1),
        )
        for n, cast in enumerate(casts)
    ]
    rows[0]["director"] = "renée oak"
    for n in range(20, 24):
        rows.append(
            film(
                n,
                cast_names=f"Star|Foil {n % 2}",
                belongs_to_collection=f"Saga {n % 2}",
            )
        )
    films_df = create_input_df(spark, CATALOG, rows)
    resolved_df = identities.resolve_people(films_df)
    totals_df = identities.compute_career_totals(films_df, resolved_df).filter(
        "person_name RLIKE 'Oak|Kim|Guest|Star'"
    )
    assert to_sorted_tuples(
        totals_df, "person_name", "namesake", "films", "directed"
    ) == [
        ("Guest", 1, 4, 0),
        ("Kim Vale", 1, 3, 0),
        ("Kim Vale", 2, 5, 0),
        ("Renee Oak", 1, 1, 0),
        ("Renée Oak", 1, 3, 1),
        ("Star", 1, 4, 0),
    ]
    assert to_sorted_tuples(resolved_df.filter("doubtful"), "id") == [
        (11,),
        (20,),
        (21,),
        (22,),
        (23,),
    ]


def test_namesake_detection_has_high_precision_and_recall_on_synthetic_groups(spark):
    rng = Random(8)
    rows = []
    groups_by_name = defaultdict(set)
    for film_id in range(1_200):
        group, cast = film_id // 12, []
        for member in rng.sample(range(10), 5):
            cast.append(
                f"Common {group // 2}" if member == 0 else f"Player {group}-{member}"
            )
            groups_by_name[cast[-1]].add(group)
        guests = [f"Player {rng.randrange(100)}-1", f"Star {rng.randrange(3)}"]
        rows.append(
            film(
                film_id, cast_names="|".join([*cast, *rng.sample(guests, film_id % 2)])
            )
        )
    resolved_rows = identities.resolve_people(
        create_input_df(spark, CATALOG, rows)
    ).collect()
    split_names = {row.person_name for row in resolved_rows if row.namesake > 1}
    true_namesakes = {
        name for name, groups in groups_by_name.items() if len(groups) > 1
    }
    assert len(split_names & true_namesakes) >= 0.9 * len(true_namesakes)
    assert len(split_names - true_namesakes) <= len(split_names) / 5
    confident_matches = {
        (row.person_name, row.namesake, row.id // 12)
        for row in resolved_rows
        if not row.doubtful
    }
    assert sum(
        name in split_names & true_namesakes for name, _, _ in confident_matches
    ) == 2 * len(split_names & true_namesakes)


def test_entity_resolution_improves_on_raw_names_without_false_splits(spark, data_root):
    input_dir = f"{data_root}/sf0.1"
    true_ids = {
        (film_id, entry["name"]): entry["id"]
        for film_id, record in read_latest_films(input_dir).items()
        for entry in entries(record, "cast_raw", "crew_raw")
        if entry["id"] is not None
    }
    resolved_rows = identities.resolve_people(
        clean(RAW_MOVIES.read(spark, input_dir))
    ).collect()
    labelled_rows = [row for row in resolved_rows if (row.id, row.credited) in true_ids]

    def cluster_credits(key_fn):
        credits_by_person = defaultdict(set)
        for row in labelled_rows:
            credits_by_person[key_fn(row)].add(row)
        return set(map(frozenset, credits_by_person.values()))

    true_clusters = cluster_credits(lambda row: true_ids[row.id, row.credited])
    resolved_errors = len(
        true_clusters - cluster_credits(lambda row: (row.person_name, row.namesake))
    )
    merge_only_errors = len(
        true_clusters - cluster_credits(lambda row: row.person_name)
    )
    assert (
        resolved_errors
        <= merge_only_errors
        < len(true_clusters - cluster_credits(lambda row: row.credited))
    )
    assert resolved_errors < 0.02 * len(true_clusters)

    true_ids_by_name = defaultdict(set)
    for row in labelled_rows:
        true_ids_by_name[row.person_name].add(true_ids[row.id, row.credited])
    assert [
        row
        for row in labelled_rows
        if row.namesake > len(true_ids_by_name[row.person_name])
    ] == []


def make_clique_films(num_cliques, clique_size, name_prefix="Player", guests=()):
    """Build five synthetic films per clique, each casting all of the clique's members."""
    casts = [
        "|".join(
            [
                *(f"{name_prefix} {clique}-{member}" for member in range(clique_size)),
                *guests,
            ]
        )
        for clique in range(num_cliques)
    ]
    return [
        film(n, cast_names=casts[n // 5], revenue_musd=1.5)
        for n in range(5 * num_cliques)
    ]


def test_career_totals_do_not_shuffle_names_per_cooccurrence(spark, effort):
    long_name = "Player" * 100
    films_df = create_input_df(spark, CATALOG, make_clique_films(3, 30, long_name))
    totals_df = identities.compute_career_totals(
        films_df, identities.resolve_people(films_df)
    )
    assert (
        to_sorted_tuples(totals_df, "namesake", "films", "total_revenue_musd")
        == [(1, 5, 7.5)] * 90
    )
    cooccurrence_count = 15 * 30 * 29 // 2
    assert 0 < effort.shuffled_bytes < cooccurrence_count * len(long_name)


def test_entity_resolution_generates_each_pair_once_per_film(spark, monkeypatch):
    cooccurrence_counts = []
    original_recurring_meetings = circles.recurring_meetings

    def spy_recurring_meetings(*args, **kwargs):
        cooccurrences_df = original_recurring_meetings(*args, **kwargs)
        cooccurrence_counts.append(cooccurrences_df.count())
        return cooccurrences_df

    monkeypatch.setattr(circles, "recurring_meetings", spy_recurring_meetings)
    resolved_df = identities.resolve_people(
        create_input_df(spark, CATALOG, make_clique_films(3, 30))
    )
    assert to_sorted_tuples(resolved_df, "namesake", "doubtful") == [(1, False)] * 450
    assert cooccurrence_counts == [15 * 30 * 29 // 2]


def test_connected_components_runs_only_on_candidate_namesakes(spark, monkeypatch):
    edge_counts = []
    original_connected_components = circles.connected_components

    def spy_connected_components(memberships):
        edge_counts.append(memberships.count())
        return original_connected_components(memberships)

    monkeypatch.setattr(circles, "connected_components", spy_connected_components)
    rows = make_clique_films(2, 20, guests=["kim vale"])
    # A company with the person's name is not a collaborator, so it does not merge the two people.
    films_df = create_input_df(
        spark, ARCHIVE, [row | {"production_companies": "Kim Vale"} for row in rows]
    )
    split_df = identities.resolve_people(films_df).filter("namesake > 1 OR doubtful")
    assert to_sorted_tuples(split_df, "id", "person_name", "namesake", "doubtful") == [
        (n, "kim vale", 2, False) for n in range(5, 10)
    ]
    assert edge_counts == [2]


def make_low_overlap_casts(cast_size, casts_per_person):
    """Build synthetic casts where any two share at most one actor. `cast_size` must be prime."""
    return [
        "|".join(
            f"Player {x}-{(slope * x + intercept) % cast_size}"
            for x in range(cast_size)
        )
        for slope in range(casts_per_person)
        for intercept in range(cast_size)
    ]


def test_non_recurring_pairs_are_not_shuffled_repeatedly(spark, configure, effort):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    casts = make_low_overlap_casts(31, 4)
    # Add one recurring pair, since Spark prunes shuffles upstream of an empty relation from the plan.
    rows = [film(n, cast_names=cast) for n, cast in enumerate(casts + ["Ann|Bo"] * 4)]
    resolved_df = identities.resolve_people(create_input_df(spark, CATALOG, rows))
    assert to_sorted_tuples(resolved_df, "namesake", "doubtful") == [(1, False)] * (
        31 * len(casts) + 8
    )
    cooccurrence_count = len(casts) * 31 * 30 // 2
    assert 0 < effort.shuffled_rows < 1.5 * cooccurrence_count


def test_namesake_collaborator_edges_are_not_shuffled_per_film(
    spark, configure, effort
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    casts = make_low_overlap_casts(13, 2)
    rows = [film(n, cast_names=casts[n // 5]) for n in range(5 * len(casts))]
    resolved_df = identities.resolve_people(create_input_df(spark, ARCHIVE, rows))
    assert to_sorted_tuples(resolved_df, "id", "namesake", "doubtful") == [
        (n, 1 + n // 65, False) for n in range(130) for _ in range(13)
    ]
    cooccurrence_count = len(rows) * 13 * 12 // 2
    assert 0 < effort.longest_shuffle <= cooccurrence_count


@pytest.mark.parametrize("hot_key_rows", ["5", "20000"])
def test_cluster_language_is_majority_language_of_collaborator_edges(
    spark, configure, hot_key_rows
):
    configure({HOT_KEY_ROWS_CONF: hot_key_rows})
    film_specs = [
        ("Ann|Bo|Cy|Di|Ed", "fr"),
        ("Ann", "en"),
        ("Bo", "en"),
        ("Ann|Bo|Cy|Di|Ed", None),
    ]
    film_specs += [("Fay|Gus", "de")] * 5 + [("", "fr"), ("", "en")]
    rows = [
        film(n, cast_names=f"Kim Vale|{costars}", original_language=language)
        for n, (costars, language) in enumerate(film_specs)
    ]
    resolved_df = identities.resolve_people(create_input_df(spark, ARCHIVE, rows))
    assert to_sorted_tuples(resolved_df.filter("doubtful"), "id", "namesake") == [
        (9, 1),
        (10, 2),
    ]
