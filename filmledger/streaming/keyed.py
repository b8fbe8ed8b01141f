"""A merge-on-read table whose update cost depends only on the size of the changes."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from filmledger.sources.tables import UNMERGED, VersionedTable

MergeFunction = Callable[[DataFrame], DataFrame]
"""Reduces a DataFrame to one row per key with the same columns, e.g. the latest row or the sums.

Must be associative and commutative: merging in stages, in any order, must equal a single merge.
"""


class KeyedTable:
    """A table with one row per key, computed by applying ``merge_fn`` to all batches' changes.

    Each batch is written as a part named after its batch ID, so a replay overwrites the same part.
    Parts are merged on read, and compaction limits their number to ``max_parts``.
    """

    def __init__(
        self, table: VersionedTable, merge_fn: MergeFunction, max_parts: int = 16
    ) -> None:
        self.stored = table
        self._merge = merge_fn
        self._max_parts = max_parts

    def update(
        self, changes_df: DataFrame, batch_id: int, is_merged: bool = False
    ) -> None:
        """Apply a batch of changes atomically."""
        merged_df = changes_df if is_merged else self._merge(changes_df)
        self.stored.put_part(
            _batch_part_name(batch_id), merged_df, notes={UNMERGED: "true"}
        )
        # Compact last, so readers of the replaced parts have until the next batch to finish.
        previous_parts = self._parts_before(batch_id)
        if len(previous_parts) >= self._max_parts:
            self._merge_small_parts(previous_parts, f"before-{batch_id}")

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        parts = list(self.stored.parts())
        df = self.stored.read(parts)
        return df if parts == [_batch_part_name(0)] else self._merge(df)

    def changes_of(self, batch_id: int) -> DataFrame:
        """Return the merged changes written by the current batch."""
        return self.stored.read([_batch_part_name(batch_id)])

    def lookup_before(self, keys: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows for ``keys`` prior to the current batch, without merging other keys."""
        previous_df = self.stored.read(self._parts_before(batch_id))
        return self._merge(previous_df.join(keys.distinct(), keys.columns, "left_semi"))

    def _parts_before(self, batch_id: int) -> list[str]:
        return [
            name for name in self.stored.parts() if name != _batch_part_name(batch_id)
        ]

    def _merge_small_parts(self, parts: list[str], new_name: str) -> None:
        """Compact parts, skipping any larger than all smaller ones combined to limit rewrites."""
        sizes = {name: self.stored.part_bytes(name) for name in parts}
        to_compact = sorted(parts, key=sizes.get)
        while len(to_compact) > 2 and sizes[to_compact[-1]] > sum(
            map(sizes.get, to_compact[:-1])
        ):
            to_compact.pop()
        self.stored.put_part(
            new_name, self._merge(self.stored.read(to_compact)), instead_of=to_compact
        )


def _batch_part_name(batch_id: int) -> str:
    return f"batch-{batch_id}"
