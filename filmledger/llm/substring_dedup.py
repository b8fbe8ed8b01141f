"""Remove exact and near-duplicate passages using seed-chain-align.

1. Extract seeds from every text and join each seed to its first occurrence in the corpus.
2. Chain the matches between each pair of documents.
3. Attach the source words to each chain, then join it to its target text and align the two.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    get,
    inline,
    isnotnull,
    lit,
    posexplode,
    struct,
    substring,
    when,
)

from filmledger.llm.arrays import to_binary_array, sizes_to_offsets, to_list
from filmledger.llm.batches import map_texts, prepare_workers
from filmledger.llm.chaining import Match, align_chain, find_chains, merge_matches
from filmledger.llm.corpus import DOC_KEY, Corpus, id_from_key
from filmledger.llm.repeats import find_duplicate_occurrences, place
from filmledger.llm.seeds import SEED_COLUMNS, SEEDS_TYPE, choose_seeds
from filmledger.llm.words import WHITE_SPACE, Words
from filmledger.operators.skew import broadcast_if_small, salted_join
from filmledger.sources.scratch import Workspace

_SOURCE_KEY = ["source_doc", "source_version"]
_WORD_HASH_DTYPE = np.dtype("<u4")
_CHAINS_DDL = "array<struct<first_word int, words int, matches array<array<int>>>>"
_CHAIN_TYPE = pa.struct(
    [
        ("first_word", pa.int32()),
        ("words", pa.int32()),
        ("matches", pa.list_(pa.list_(pa.int32()))),
    ]
)
_PASSAGE_TYPE = pa.struct(
    (name, pa.int64())
    for name in (
        "first_word",
        "words",
        "source_id",
        "source_first_word",
        "source_words",
        "edits",
    )
)
_RESULT_TYPE = pa.struct(
    [
        ("text", pa.string()),
        ("removed_words", pa.int64()),
        ("passages", pa.list_(_PASSAGE_TYPE)),
    ]
)


class _CandidateChain(NamedTuple):
    """A chain with the word hashes of its source, starting at ``first_word``."""

    source_id: int | None
    first_word: int
    words: bytes
    matches: list[Match]


@dataclass(frozen=True)
class PassageDedupConfig:
    """Thresholds for duplicate passages. Words are split on whitespace, ignoring ASCII case."""

    sure_words: int = 50
    """The length at which an exact duplicate is always detected, regardless of the rest of the
    corpus. It is removed in full, unless ``min_words`` of it also occur even earlier, in which case
    a few words around that span may remain.
    """
    min_words: int = 40
    """The minimum length to remove. The further below ``sure_words``, the fewer seeds needed."""
    seed_words: int = 5
    """The seed length used to find near-duplicates. A near-duplicate is aligned if one of its seeds
    first occurs in its source, which is likely but, unlike ``sure_words``, not guaranteed.
    """
    middle_words: int = 10
    """The seed length for a second lookup. In a large corpus most short k-mers first occur in an
    unrelated text, whereas a k-mer of this length still identifies the passage's source.
    """
    min_identity: float = 0.8
    """A passage's word edit count may be at most ``1 - min_identity`` times its length."""
    gap_cost: float = 0.05
    """The chain score penalty per skipped word. Each matched word scores 1."""
    max_gap: int = 64
    """The maximum number of words between two matches of a chain, or beyond either end."""
    max_gap_edits: int = 16
    """The maximum number of edits between two matches. More is new content and ends the passage."""

    def __post_init__(self) -> None:
        if (
            not 1
            <= self.seed_words
            <= self.middle_words
            <= self.min_words
            <= self.sure_words
        ):
            raise ValueError(
                "seed_words, middle_words, min_words and sure_words must be positive and in order"
            )
        if not 0 < self.min_identity <= 1:
            raise ValueError("min_identity must lie above 0 and not above 1")


def remove_repeated_passages(
    docs_df: DataFrame,
    rules: PassageDedupConfig = PassageDedupConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove passages that occur earlier in the same text or in a document with a lower id.

    Returns every row with its deduplicated text, the ``removed_words`` count, and the removed
    ``passages``: their word ranges in the target and source, and the number of edits between them.
    Text without duplicates, including null, is unchanged; fully duplicated text becomes empty.
    Within a text, a duplicate must start at least ``min_words`` after its source. Null ids sort
    last. Rows with the same id and text are treated as one document and get the same result.
    """
    corpus = Corpus(docs_df, id_column, text_column)
    with Workspace(docs_df.sparkSession) as workspace:
        with Workspace(docs_df.sparkSession) as seed_workspace:
            chains = seed_workspace.keep(
                _build_chains(_matches(corpus.texts(), rules, seed_workspace), rules)
            )
        candidates_df = workspace.keep(_with_source_words(chains, corpus, workspace))

    candidate_text = when(isnotnull("chains"), corpus.text)
    remove_passages = partial(_align_and_remove_passages, rules=rules)
    result = map_texts(
        docs_df.sparkSession, remove_passages, _RESULT_TYPE, candidate_text, "chains"
    )
    output_cols = {
        text_column: coalesce(result["text"], corpus.text),
        "removed_words": result["removed_words"],
        "passages": result["passages"],
    }
    return corpus.unpack(
        corpus.keyed().join(candidates_df, DOC_KEY, "left"), output_cols
    )


def _matches(
    texts: DataFrame, rules: PassageDedupConfig, workspace: Workspace
) -> DataFrame:
    """Return the duplicate seeds with their ``first`` occurrence and their ``length``.

    Short seeds tolerate edits, but common ones each point to a different source. Long seeds point
    to a source that shares a whole passage, which provides the ``sure_words`` guarantee. A seed is
    dropped if the next longer seed at its position has the same first occurrence, since that match
    contains it.
    """
    extract_seeds = partial(
        choose_seeds,
        seed_words=rules.seed_words,
        window=rules.sure_words - rules.min_words + 1,
        middle_words=rules.middle_words,
        long_words=rules.min_words,
    )
    seeds_col = map_texts(texts.sparkSession, extract_seeds, SEEDS_TYPE, "text")
    seeds_df = workspace.store(texts.select(*DOC_KEY, inline(seeds_col)))

    lengths = lit([rules.seed_words, rules.middle_words, rules.min_words])
    max_source_location = place().withField(
        "position", col("position") - rules.min_words
    )
    is_contained = col("first").eqNullSafe(get("firsts", col("kind") + 1))
    return (
        find_duplicate_occurrences(seeds_df, SEED_COLUMNS, workspace)
        .select("*", posexplode("firsts").alias("kind", "first"))
        .filter((col("first") <= max_source_location) & ~is_contained)
        .select(*DOC_KEY, "position", "first", get(lengths, "kind").alias("length"))
    )


def _build_chains(matches_df: DataFrame, rules: PassageDedupConfig) -> DataFrame:
    """Group matches by target and source document and return one row per chain.

    Group size is bounded by three matches per target word.
    """

    def chain_matches(groups: pa.Array) -> pa.Array:
        seeds = np.column_stack(
            [field.to_numpy() for field in groups.flatten().flatten()]
        )
        bounds = pairwise(sizes_to_offsets(groups.value_lengths().to_numpy()))
        chains = [
            list(_chain_seeds(seeds[start:end].tolist(), rules))
            for start, end in bounds
        ]
        return pa.array(chains, pa.list_(_CHAIN_TYPE))

    prepare_workers(matches_df.sparkSession)
    match = struct("position", col("first.position").alias("source"), "length")
    source_key_cols = [
        col("first")[name].alias(alias) for name, alias in zip(DOC_KEY, _SOURCE_KEY)
    ]
    return (
        matches_df.groupBy(*DOC_KEY, *source_key_cols)
        .agg(collect_set(match).alias("seeds"))
        .select(
            *DOC_KEY,
            *_SOURCE_KEY,
            inline(arrow_udf(chain_matches, _CHAINS_DDL)("seeds"))
        )
    )


def _chain_seeds(seeds: list, rules: PassageDedupConfig) -> Iterator[tuple]:
    """Yield each chain's source word range and its matches relative to that range.

    A single short seed also counts as a chain, since edits may have broken all the other seeds of
    a passage.
    """
    for chain in find_chains(merge_matches(seeds), rules.gap_cost, rules.max_gap):
        first_word = max(chain[0].source - rules.max_gap, 0)
        num_words = chain[-1].source_end + rules.max_gap - first_word
        yield first_word, num_words, [
            (m.target, m.source - first_word, m.length) for m in chain
        ]


def _with_source_words(
    chains: DataFrame, corpus: Corpus, workspace: Workspace
) -> DataFrame:
    """Collect the chains of each target document, with the source word hashes each one needs.

    The hashes are sliced before the chains are grouped. The aggregation sorts its input rows and
    would otherwise hold a copy of the whole source for every chain.
    """
    texts = corpus.texts()
    word_hashes = map_texts(texts.sparkSession, _hash_words, pa.binary(), "text")
    source_keys_df = workspace.store(chains.select(*_SOURCE_KEY).distinct())
    sources_df = workspace.store(
        texts.toDF(*_SOURCE_KEY, "text")
        .join(broadcast_if_small(source_keys_df), _SOURCE_KEY, "left_semi")
        .select(*_SOURCE_KEY, word_hashes.alias("hashes"))
    )
    hash_size = _WORD_HASH_DTYPE.itemsize
    words = substring(
        "hashes", col("first_word") * hash_size + 1, col("words") * hash_size
    )
    source_id = id_from_key(*map(col, _SOURCE_KEY))
    chain = struct(
        source_id.alias("source_id"), "first_word", words.alias("words"), "matches"
    )
    return (
        salted_join(chains, corpus.without_copies(sources_df), _SOURCE_KEY)
        .select(*DOC_KEY, chain.alias("chain"))
        .groupBy(*DOC_KEY)
        .agg(collect_list("chain").alias("chains"))
    )


def _hash_words(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    return to_binary_array(words.hashes().astype(_WORD_HASH_DTYPE), words.offsets)


def _align_and_remove_passages(
    texts: pa.Array, chains: pa.Array, rules: PassageDedupConfig
) -> pa.Array:
    results = []
    encoded_texts = to_list(texts.cast(pa.binary()))
    for text, hashes, candidates in zip(
        encoded_texts, to_list(_hash_words(texts)), _iter_candidates(chains)
    ):
        words = np.frombuffer(hashes, _WORD_HASH_DTYPE).tolist()
        unique_passages = {
            passage
            for chain in candidates
            for passage in _find_passages(chain, words, rules)
        }
        passages = sorted(
            unique_passages,
            key=lambda passage: (passage[0], -passage[1], repr(passage)),
        )
        spans = _merge_spans(
            [(start, start + length) for start, length, *_ in passages]
        )
        removed_words = sum(end - start for start, end in spans)
        results.append(
            (
                _remove_word_spans(text, spans) if spans else None,
                removed_words,
                passages,
            )
        )
    return pa.array(results, _RESULT_TYPE)


def _iter_candidates(chains: pa.Array) -> Iterator[list[_CandidateChain]]:
    """Yield each text's chains. Converting flat columns is much faster than nested values."""
    source_ids, first_words, words, matches = chains.flatten().flatten()
    flat_matches = map(
        Match._make, matches.flatten().flatten().to_numpy().reshape(-1, 3).tolist()
    )
    matches_per_chain = (
        list(islice(flat_matches, count)) for count in to_list(matches.value_lengths())
    )
    candidates = map(
        _CandidateChain,
        source_ids.to_pylist(),
        to_list(first_words),
        to_list(words),
        matches_per_chain,
    )
    return (
        list(islice(candidates, count))
        for count in to_list(chains.value_lengths().fill_null(0))
    )


def _find_passages(
    chain: _CandidateChain, target: list[int], rules: PassageDedupConfig
) -> Iterator[tuple]:
    source = np.frombuffer(chain.words, _WORD_HASH_DTYPE).tolist()
    limits = rules.min_identity, rules.max_gap_edits, rules.max_gap
    for target_span, source_span, edits in align_chain(
        chain.matches, target, source, *limits
    ):
        if len(target_span) >= rules.min_words:
            source_start = chain.first_word + source_span.start
            yield target_span.start, len(
                target_span
            ), chain.source_id, source_start, len(source_span), edits


def _merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = spans[:1]
    for start, end in spans[1:]:
        if start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _remove_word_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """Remove word spans and the whitespace on one side of each, chosen to preserve a line break."""
    in_word = ~np.isin(np.frombuffer(text, np.uint8), list(WHITE_SPACE))
    word_boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    starts = np.append(word_boundaries[0::2], len(text))
    ends = np.append(word_boundaries[1::2], 0)
    segments, offset = [], 0
    for start, end in spans:
        ends_line = b"\n" in text[ends[end - 1] : starts[end]] or end == len(starts) - 1
        bounds = (
            (ends[start - 1], ends[end - 1])
            if start and ends_line
            else starts[[start, end]]
        )
        segments.append(text[offset : bounds[0]])
        offset = bounds[1]
    return b"".join([*segments, text[offset:]])
