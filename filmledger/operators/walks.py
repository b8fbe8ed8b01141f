"""Shortest distances and PageRank on a bipartite graph of members and groups.

Both take distinct (``member``, ``group``) rows. Each iteration joins through the group, so its
cost scales with the number of memberships rather than the number of member pairs.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from filmledger.operators.skew import Salting, hot_key_rows, shuffle_partitions
from filmledger.sources.scratch import Workspace, materialize

_CHECKPOINT_INTERVAL = 5


def compute_shortest_distances(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the minimum number of group hops from any source to each reachable ``member``.

    Breadth-first search reaches most members in a few iterations. Visited members are pruned
    periodically, so that a long peripheral chain does not cost a full graph scan per hop.
    """
    levels = [materialize(sources.select("member", lit(0).alias("distance")))]
    while True:
        with _membership_join_functions(memberships) as (join_on_member, join_on_group):
            for _ in range(max(_CHECKPOINT_INTERVAL, len(levels))):
                groups = (
                    join_on_member(levels[-1], "left_semi").select("group").distinct()
                )
                neighbours = (
                    join_on_group(groups, "left_semi").select("member").distinct()
                )
                # The graph is undirected, so any visited neighbour is in the last two levels.
                frontier = neighbours.join(
                    reduce(DataFrame.union, levels[-2:]), "member", "left_anti"
                )
                levels.append(
                    materialize(frontier.withColumn("distance", lit(len(levels))))
                )
                if levels[-1].isEmpty():
                    return reduce(DataFrame.union, levels)
            memberships = materialize(
                join_on_member(reduce(DataFrame.union, levels[:-1]), "left_anti")
            )


def compute_pagerank(memberships: DataFrame, steps: int, damping: float) -> DataFrame:
    """Return each member's PageRank ``score`` after ``steps`` iterations and ``groups`` count.

    Scores start at 1. In each iteration, members split their score evenly among their groups and
    groups split the total evenly among their members, so the scores always sum to the member count.
    """
    degree = count("*").alias("groups")
    contribution = col("score") / col("groups")
    score = (1 - damping) + damping * F.sum("share")
    scores = memberships.groupBy("member").agg(degree, lit(1.0).alias("score"))
    checkpoints: list[DataFrame] = []
    with Workspace(scores.sparkSession) as workspace, _membership_join_functions(
        memberships
    ) as (join_on_member, join_on_group):
        for step in range(1, steps + 1):
            member_contribs = join_on_member(
                scores.select("member", contribution.alias("share"))
            )
            group_contribs = member_contribs.groupBy("group").agg(
                avg("share").alias("share")
            )
            scores = (
                join_on_group(group_contribs)
                .groupBy("member")
                .agg(degree, score.alias("score"))
            )
            if step % _CHECKPOINT_INTERVAL == 0 and step < steps:
                scores = workspace.store(scores)
                workspace.release(*checkpoints)
                checkpoints = [scores]
        return workspace.keep(scores)


@contextmanager
def _membership_join_functions(
    memberships: DataFrame,
) -> Iterator[list[Callable[..., DataFrame]]]:
    """Yield two functions that join the memberships to a DataFrame, on ``member`` and on ``group``.

    Inputs large enough to fill the shuffle partitions are repartitioned, sorted and cached once for
    all iterations. Smaller inputs are left to adaptive query execution, because caching would pin
    them to that many near-empty partitions.
    """
    row_count = memberships.count()
    num_partitions = shuffle_partitions(memberships)
    with ExitStack() as cleanup:
        join_functions = []
        for key in ("member", "group"):
            salting = Salting.measure(memberships, [key], row_count)
            salted = salting.scatter(memberships)
            if row_count > num_partitions * hot_key_rows(memberships):
                repartitioned = salted.repartition(num_partitions, *salting.columns)
                salted = repartitioned.sortWithinPartitions(*salting.columns).persist()
                cleanup.callback(salted.unpersist)
            join_functions.append(partial(salting.join, salted))
        yield join_functions
