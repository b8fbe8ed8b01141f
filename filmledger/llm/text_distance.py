"""Exact bit-parallel edit distance for texts that may differ widely (Myers, 1999; Hyyrö, 2003).

Each column of the dynamic programming (DP) table is encoded as two bit vectors: ``vp`` marks the
rows with a +1 vertical delta and ``vn`` those with a -1 delta. ``hp`` and ``hn`` are the horizontal
equivalents, and ``d0`` marks zero diagonal deltas. The longer text indexes the rows and the shorter
text indexes the columns.
"""

from collections.abc import Iterable, Iterator
from math import isqrt
from typing import NamedTuple

import numpy as np

from filmledger.llm.arrays import sizes_to_offsets
from filmledger.llm.edit_distance import edit_distance, strip_common_affixes

_COLUMNS_PER_CHUNK = 128
_INITIAL_BAND_WIDTH = 1024
_BLOCK_ROWS = 64
# Plain Python is faster below the first block count; batches above the second exceed the CPU cache.
_FEWEST_JOINT_BLOCKS = 512
_BLOCKS_PER_GROUP = 6_000
_MAX_MASKS_PER_BATCH = 1 << 23


class _Table(NamedTuple):
    """DP table inputs: two texts without their common prefix and suffix, and a distance limit."""

    rows: str
    columns: str
    limit: int

    @classmethod
    def of(cls, first: str, second: str, limit: int) -> "_Table":
        return cls(
            *sorted(strip_common_affixes(first, second), key=len, reverse=True), limit
        )

    @property
    def surplus(self) -> int:
        return len(self.rows) - len(self.columns)

    @property
    def blocks(self) -> int:
        return -(-len(self.rows) // _BLOCK_ROWS)

    @property
    def steps(self) -> int:
        return len(self.columns) + self.blocks - 1


def text_distance(first: str, second: str, limit: int) -> int | None:
    """Return the Levenshtein distance between two texts, or None if it exceeds ``limit``."""
    return _single_distance(_Table.of(first, second, limit))


def text_distances(pairs: Iterable[tuple[str, str, int]]) -> list[int | None]:
    """Return ``text_distance`` for each pair, batching those that gain little from banding."""
    tables = [_Table.of(*pair) for pair in pairs]
    batchable = {
        t for t in tables if t.columns and max(t.surplus, len(t.rows) // 2) <= t.limit
    }
    distances = {}
    for batch in _batch_tables(sorted(batchable, key=lambda table: -table.steps)):
        distances.update(zip(batch, _batched_distances(batch)))
    return [
        distances[table] if table in distances else _single_distance(table)
        for table in tables
    ]


def _single_distance(table: _Table) -> int | None:
    """Use the diagonal algorithm while it is cheaper, then try wider bands up to the limit."""
    rows, columns, limit = table
    if table.surplus > limit:
        return None
    if not columns:
        return len(rows)
    threshold = min(limit, isqrt(len(columns)) // 3)
    distance = edit_distance(rows, columns, threshold)
    while distance is None and threshold < limit:
        threshold = min(limit, max(4 * threshold, table.surplus + _INITIAL_BAND_WIDTH))
        distance = _banded_distance(table._replace(limit=threshold))
    return distance


def _banded_distance(table: _Table) -> int | None:
    """Compute only rows ``top`` to ``bottom``, the band containing every path within the limit."""
    (rows, columns, limit), length_diff = table, table.surplus
    margin = (limit - length_diff) // 2
    top = bottom = top_distance = vp = vn = 0
    masks: dict[str, int] = {}
    for start in range(0, len(columns), _COLUMNS_PER_CHUNK):
        end = min(start + _COLUMNS_PER_CHUNK, len(columns))
        shift = max(start - margin, 0) - top
        top_distance += _sum_vertical_deltas(vp, vn, shift)
        top = top + shift
        vp = vp >> shift
        vn = vn >> shift
        masks = {
            char: shifted for char, mask in masks.items() if (shifted := mask >> shift)
        }
        new_rows = rows[bottom : end + length_diff + margin]
        for char, mask in _build_char_masks(new_rows).items():
            masks[char] = masks.get(char, 0) | mask << (bottom - top)
        vp |= ((1 << len(new_rows)) - 1) << (bottom - top)
        bottom += len(new_rows)

        band_mask = (1 << (bottom - top)) - 1
        for char in columns[start:end]:
            x = masks.get(char, 0) | vn
            d0 = (((x & vp) + vp) ^ vp) | x
            hp = (vn | (band_mask ^ (d0 | vp))) << 1 | 1
            vp = (vp & d0) << 1 | (band_mask ^ (d0 | hp))
            vn = hp & d0
        top_distance = top_distance + end - start
        vp = vp & band_mask
        vn = vn & band_mask

        # Values never decrease along a diagonal and this one ends at the result, so exit early.
        distance = top_distance + _sum_vertical_deltas(vp, vn, end + length_diff - top)
        if distance > limit:
            return None
    return distance


def _sum_vertical_deltas(vp: int, vn: int, num_rows: int) -> int:
    row_mask = (1 << num_rows) - 1
    return (vp & row_mask).bit_count() - (vn & row_mask).bit_count()


def _build_char_masks(text: str) -> dict[str, int]:
    masks = dict.fromkeys(text, 0)
    for position, char in enumerate(text):
        masks[char] |= 1 << position
    return masks


def _batch_tables(tables: list[_Table]) -> Iterator[list[_Table]]:
    batch, num_blocks = [], 0
    for table in tables:
        batch.append(table)
        num_blocks += table.blocks
        if num_blocks >= _BLOCKS_PER_GROUP:
            yield batch
            batch, num_blocks = [], 0
    if batch:
        yield batch


def _batched_distances(tables: list[_Table]) -> list[int | None]:
    """Compute full DP tables in 64-row blocks. ``tables`` must be sorted by descending ``steps``.

    Each block lags one column behind the block above it, whose carries it needs, so all blocks of
    all tables advance in one vectorised step. Rows are padded at the top, so the carries out of the
    last block sum to the result.
    """
    block_offsets = sizes_to_offsets(np.array([table.blocks for table in tables]))
    num_blocks = int(block_offsets[-1])
    rows = _code_points("".join(table.rows for table in tables))
    columns = _code_points("".join(table.columns for table in tables))
    in_rows = np.zeros(max(rows.max(), columns.max()) + 1, bool)
    in_rows[rows] = True
    num_masks = (np.count_nonzero(in_rows) + 1) * num_blocks
    if num_blocks < _FEWEST_JOINT_BLOCKS or num_masks > _MAX_MASKS_PER_BATCH:
        return list(map(_single_distance, tables))

    # One mask per row character and block. All other characters share the empty masks at offset 0.
    mask_offsets = np.cumsum(in_rows) * in_rows * num_blocks
    masks = np.zeros(num_masks, np.uint64)
    heights = np.array([len(table.rows) for table in tables])
    padding = -heights % _BLOCK_ROWS
    block, bit = np.divmod(
        np.arange(len(rows)) + np.repeat(padding.cumsum(), heights), _BLOCK_ROWS
    )
    one = np.uint64(1)
    last_bit = np.uint64(_BLOCK_ROWS - 1)
    np.add.at(masks, mask_offsets[rows] + block, one << bit.astype(np.uint64))
    columns = mask_offsets[columns]
    column_starts = sizes_to_offsets(np.array([len(table.columns) for table in tables]))

    vp = ~np.zeros(num_blocks, np.uint64)
    vn = np.zeros(num_blocks, np.uint64)
    vp[block_offsets[:-1]] <<= padding.astype(np.uint64)
    hp_carries, hn_carries = np.zeros((2, num_blocks + 1), np.uint64)
    totals = np.zeros(num_blocks, np.uint64)
    block_ids = np.arange(num_blocks)
    max_steps = tables[0].steps
    steps_done = 0
    distances = []
    # Sliding a window backwards over this buffer passes each block's character to the next block.
    char_buffer = np.zeros(max_steps + num_blocks, np.int64)
    for active_tables in range(len(tables), 0, -1):
        table, active = tables[active_tables - 1], int(block_offsets[active_tables])
        first_blocks = block_offsets[:active_tables]
        starts = column_starts[:active_tables]
        vp = vp[:active]
        vn = vn[:active]
        totals = totals[:active]
        block_ids = block_ids[:active]
        hp_in = hp_carries[:active]
        hp_out = hp_carries[1 : active + 1]
        hn_in = hn_carries[:active]
        hn_out = hn_carries[1 : active + 1]
        for step in range(steps_done, table.steps):
            chars = char_buffer[max_steps - step : max_steps - step + active]
            chars[first_blocks] = columns.take(starts + step, mode="clip")
            hp_in[first_blocks], hn_in[first_blocks] = 1, 0
            x = masks.take(chars + block_ids, mode="clip") | vn | hn_in
            d0 = (((x & vp) + vp) ^ vp) | x
            hp, hn = vn | ~(d0 | vp), vp & d0
            hp_shifted = (hp + hp) | hp_in
            hn_shifted = (hn + hn) | hn_in
            vp = hn_shifted | ~(d0 | hp_shifted)
            vn = hp_shifted & d0
            totals += np.right_shift(hp, last_bit, out=hp_out)
            totals -= np.right_shift(hn, last_bit, out=hn_out)
        steps_done = table.steps
        distance = len(table.rows) + int(totals.view(np.int64)[-1])
        distances.append(distance if distance <= table.limit else None)
    return distances[::-1]


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
