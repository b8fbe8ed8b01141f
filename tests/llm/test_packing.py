"""Tests for sequence packing: plan optimality, and token IDs checked against the tokenizer."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from filmledger.llm.packing import SequencePacker
from filmledger.llm.packing_plan import (
    enumerate_patterns,
    plan_sequences,
    solve_repeats,
)
from filmledger.llm.queries import WORD_TOKENIZER, packed_pieces
from filmledger.llm.tokens import ID_TYPE, pack_ids, token_ids, resolve_tokenizer_path
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    create_documents_df,
    generate_prose,
    load_sample_documents,
    with_clashing_columns,
)
from tests.rows import create_df, to_sorted_tuples, values


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(WORD_TOKENIZER)))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def get_sequence_lengths(pieces, window):
    """Return each sequence's token count, asserting its pieces are contiguous and fit the window."""
    spans_by_sequence = defaultdict(list)
    for piece in pieces:
        spans_by_sequence[piece.sequence_id].append((piece.offset, piece.length))
    assert sorted(spans_by_sequence) == list(range(len(spans_by_sequence)))
    for spans in spans_by_sequence.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= window
        )
    return [sum(length for _, length in spans) for spans in spans_by_sequence.values()]


def test_enumerates_each_pattern_up_to_max_depth_once():
    sizes = range(20, 0, -1)
    candidates = [
        c for depth in (1, 2, 3) for c in combinations_with_replacement(sizes, depth)
    ]
    assert sorted(enumerate_patterns(20, 3)) == sorted(
        c for c in candidates if sum(c) == 20
    )


@pytest.mark.parametrize("case", range(12))
def test_repeat_counts_are_optimal_and_plan_uses_each_item_once(case):
    rng = np.random.default_rng(case)
    histogram = rng.integers(0, 10 ** (1 + case), 33) * (rng.random(33) < 0.7)
    histogram[0] = 0
    patterns = list(enumerate_patterns(32, 3))
    packing_matrix = np.array(
        [np.bincount(pattern, minlength=33) for pattern in patterns]
    )
    repeats = solve_repeats(patterns, histogram)
    gradient = packing_matrix @ (histogram - repeats @ packing_matrix) / histogram.max()
    assert (
        repeats.min() >= 0
        and gradient.max() < 1e-8
        and abs(gradient[repeats > 0]).max() < 1e-8
    )

    plan = plan_sequences(histogram)
    assert max(map(sum, plan)) <= 32
    assert list(sum(n * np.bincount(p, minlength=33) for p, n in plan.items())) == list(
        histogram
    )


def test_least_squares_finds_perfect_packing_missed_by_greedy():
    histogram = np.bincount([4] * 1_000 + [3] * 2_000, minlength=11)
    assert plan_sequences(histogram) == Counter({(4, 3, 3): 1_000})
    assert plan_sequences(histogram, depth=1).total() == 1_167


@pytest.mark.parametrize("by_word", [False, True])
def test_token_ids_match_reference_tokenizer(spark, encode, by_word):
    texts = [
        *EDGE_CASE_TEXTS,
        "a ́b ΟΔΟΣ. A.B, c,́ <|startoftext|>. <|ENDOFTEXT|>",
        generate_prose(1, 9_000),
    ]
    ids_col = token_ids(
        spark, "text", resolve_tokenizer_path(WORD_TOKENIZER), by_word
    ).alias("ids")
    actual = values(
        create_documents_df(spark, enumerate(texts)).coalesce(1).select(ids_col), "ids"
    )
    assert actual == [pack_ids(encode(text)) for text in texts]


def test_packs_each_sample_token_once_with_little_padding(spark, data_dir, encode):
    pieces = sorted(packed_pieces(spark, data_dir).collect())
    ids_by_doc = {
        doc_id: [*encode(row["text"]), 1]
        for doc_id, row in load_sample_documents(data_dir).items()
    }
    packed_counts = Counter()
    for piece in pieces:
        ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            pack_ids(ids[piece.start :][: piece.length])
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert np.mean(get_sequence_lengths(pieces, 2_048)) > 0.99 * 2_048


def test_packs_and_assembles_edge_case_rows_and_skewed_lengths(spark, as_if_large):
    packer = SequencePacker(window=24, end_id=9, size_classes=10)
    rows = [(n, pack_ids([n] * 6)) for n in range(10, 70)]
    rows += [
        rows[0],
        (None, pack_ids([5])),
        (1, None),
        (2, b""),
        (3, pack_ids([7] * 47)),
    ]
    pieces_df = packer.cut(
        with_clashing_columns(create_df(spark, "doc_id long, ids binary", rows)), "ids"
    )
    placed_df = packer.place(with_clashing_columns(pieces_df))
    placed_rows = placed_df.collect()
    assert_clashing_columns_preserved(placed_rows)
    assert sum(get_sequence_lengths(placed_rows, 24)) == 61 * 7 + 2 + 1 + 1 + 48
    layout_cols = ["doc_id", "start", "sequence_id", "offset"]
    repartitioned_df = packer.place(with_clashing_columns(pieces_df).repartition(3))
    assert to_sorted_tuples(repartitioned_df, *layout_cols) == to_sorted_tuples(
        placed_df, *layout_cols
    )

    sequences = {
        row.sequence_id: row for row in packer.assemble(placed_df, pad_id=8).collect()
    }
    for piece in placed_rows:
        assert (
            sequences[piece.sequence_id].ids[4 * piece.offset :].startswith(piece.ids)
        )
    for row in sequences.values():
        padding = 0 if row.tokens.bit_count() == 1 else 24 - row.tokens
        assert np.frombuffer(row.ids, ID_TYPE)[row.tokens :].tolist() == [8] * padding


def test_handles_empty_input_and_rejects_oversized_piece(spark):
    empty_df = SequencePacker().cut(
        create_df(spark, "doc_id long, ids binary", []), "ids"
    )
    assert SequencePacker().assemble(SequencePacker().place(empty_df)).collect() == []
    with pytest.raises(ValueError, match="no length from 1 to 2048"):
        SequencePacker().place(spark.range(1).select(lit(2_049).alias("length")))
