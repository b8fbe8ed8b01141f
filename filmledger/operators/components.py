"""Connected components of a graph in which members are linked by sharing a group."""

from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from filmledger.operators.skew import Salting, salted_join
from filmledger.sources.scratch import Workspace


def connected_components(memberships: DataFrame) -> DataFrame:
    """Label each ``member`` with its ``component`` (the minimum member id) and component ``size``.

    ``memberships`` must have distinct ``member`` and ``group`` rows; groups are never expanded into
    pairs. Uses randomised contraction (Bögeholz, Brand and Todor, 2020): in each iteration, every
    member merges into the member with the minimum hash priority across its groups. This shrinks
    any graph by a constant factor, so even long chains converge in few iterations.
    """
    with Workspace(memberships.sparkSession) as workspace:
        edges = workspace.store(memberships.select("member", "group"))
        max_members = edges.count()
        initial_parents = edges.select(
            "member", col("member").alias("parent")
        ).distinct()
        parent_mappings = [
            (initial_parents, max_members),
            *_contract_graph(edges, max_members, workspace),
        ]
        roots = workspace.keep(_resolve_roots(parent_mappings))
    components = roots.groupBy("root").agg(
        F.min("member").alias("component"), F.count("*").alias("size")
    )
    return salted_join(roots, components, ["root"], at_most=max_members).drop("root")


def _contract_graph(
    edges: DataFrame, edge_count: int, workspace: Workspace
) -> Iterator[tuple[DataFrame, int]]:
    """Yield each iteration's ``member`` to ``parent`` mapping and an upper bound on its rows."""
    group_salting = Salting.measure(edges, ["group"], edge_count)
    for iteration in count():
        active_edges = workspace.store(
            _with_group_min_priority(edges, iteration, group_salting)
        )
        active_count = active_edges.count()
        if not active_count:
            return
        parents = active_edges.groupBy("member").agg(
            F.min("leader")["member"].alias("parent")
        )
        yield parents, active_count
        # Groups with the same leader are connected, so merge them too.
        regrouped_edges = active_edges.select(
            "member", col("leader.member").alias("group")
        )
        group_salting = Salting.measure(regrouped_edges, ["group"], active_count)
        edges = (
            salted_join(active_edges, parents, ["member"], at_most=active_count)
            .select(col("parent").alias("member"), col("leader.member").alias("group"))
            .distinct()
        )


def _with_group_min_priority(
    edges: DataFrame, iteration: int, group_salting: Salting
) -> DataFrame:
    """Keep edges of multi-member groups and add each group's minimum priority as ``leader``."""
    # Reuse each seed for two iterations, so a hub that inherits a low priority in the first
    # absorbs all its neighbours in the second.
    priority = struct(xxhash64("member", lit(iteration // 2)).alias("lot"), "member")
    leaders = (
        edges.groupBy("group")
        .agg(F.min(priority).alias("leader"), F.count("*").alias("members"))
        .filter(col("members") > 1)
        .drop("members")
    )
    return group_salting.join(group_salting.scatter(edges), leaders)


def _resolve_roots(parent_mappings: list[tuple[DataFrame, int]]) -> DataFrame:
    """Find each member's root by composing the parent mappings from last (smallest) to first."""
    *earlier_mappings, (last_parents, _) = parent_mappings
    roots = last_parents.select("member", col("parent").alias("root"))
    for parents, max_rows in reversed(earlier_mappings):
        parent_roots = roots.withColumnRenamed("member", "parent")
        roots = salted_join(parents, parent_roots, ["parent"], "left", max_rows).select(
            "member", coalesce("root", "parent").alias("root")
        )
    return roots
