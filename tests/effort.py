"""Collect shuffle metrics from a DataFrame's executed plan."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass
class ShuffleMetrics:
    """Total uncompressed bytes and rows shuffled, plus the row count of the largest shuffle."""

    shuffled_bytes: int = 0
    shuffled_rows: int = 0
    longest_shuffle: int = 0

    def add(self, rows: DataFrame) -> None:
        """Execute the DataFrame and accumulate its shuffle metrics."""
        plan = rows.select("*")._jdf.queryExecution().executedPlan()
        plan.execute().count()
        for shuffle in _find_shuffles(plan):
            get_metric = shuffle.metrics().apply
            self.shuffled_bytes += get_metric("dataSize").value()
            records_written = get_metric("shuffleRecordsWritten").value()
            self.shuffled_rows += records_written
            self.longest_shuffle = max(self.longest_shuffle, records_written)


def _find_shuffles(node) -> Iterator:
    name = node.nodeName()
    if name == "Exchange":
        yield node
    if name == "AdaptiveSparkPlan":
        children = [node.executedPlan()]
    elif name.endswith("QueryStage"):
        children = [node.plan()]
    else:
        children = map(node.children().apply, range(node.children().size()))
    for child in children:
        yield from _find_shuffles(child)
