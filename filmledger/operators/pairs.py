"""Find member pairs that co-occur in several groups, without a full self-join of each group."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from filmledger.operators.skew import Salting
from filmledger.sources.scratch import materialize

# Large groups are split into tiles of about this many members to spread pairing across tasks.
_TILE_SIZE = 128
_SIGNATURE_BITS = 64
_ALL_BITS_MASK = -1


def recurring_meetings(
    memberships: DataFrame,
    min_shared: int,
    on_first_side: Column | None = None,
    on_second_side: Column | None = None,
) -> DataFrame:
    """Return unaggregated co-occurrences of pairs whose shared weight may reach ``min_shared``.

    ``memberships`` has one row per ``member`` and ``group``, with ``group_size``, the group's
    positive integer ``weight`` and any other group attributes. The result has ``member_a`` <
    ``member_b``, ``group``, ``weight`` and those attributes. Every pair that reaches the threshold
    appears with all its shared groups. If ``on_first_side`` is given, matching members are paired
    only with non-matching members, which must all sort after them. ``on_second_side`` overrides
    that choice of partners; two members that match both predicates are paired once.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). Each member's largest groups are
    deferred while their total weight is below ``min_shared``. A qualifying pair's smallest shared
    group is in both members' prefixes (their non-deferred groups), so only prefixes are paired. A
    very large group is deferred by nearly all its members and generates few pairs. Deferred groups
    are then looked up per pair, unless the partner's bit signature rules out membership.
    """
    group_columns = [
        name for name in memberships.columns if name not in ("member", "group_size")
    ]
    eligible = materialize(_with_deferred_groups(memberships, min_shared))
    if on_first_side is None:
        on_first_side = on_second_side = lit(True)
    elif on_second_side is None:
        on_second_side = ~on_first_side
    prefix_matches = _generate_cooccurrences(
        eligible.filter("is_open"), on_first_side, on_second_side, group_columns
    )
    deferred_matches = (
        prefix_matches.select("member_a", "member_b", "lookup.*")
        .withColumn("group", explode("held"))
        .filter(col("signature").bitwiseAND(_group_signature_bit()) != 0)
        .drop("held", "signature")
        # Repartition so the deduplication and the join share one shuffle.
        .repartition("member", "group")
        .distinct()
        .join(
            eligible.select("member", *group_columns).hint("shuffle_hash"),
            ["member", "group"],
        )
    )
    output_columns = ["member_a", "member_b", *group_columns]
    return prefix_matches.select(*output_columns).unionByName(
        deferred_matches.select(*output_columns)
    )


def _with_deferred_groups(memberships: DataFrame, min_shared: int) -> DataFrame:
    """Flag prefix memberships as ``is_open``, dropping members that cannot reach ``min_shared``.

    Also adds the member's deferred groups (``held``), largest prefix group (``last_open``) and a
    ``signature`` bitmask with a bit set for each of their groups. Hot members, which have too many
    groups for one task, are salted across tasks and defer no groups.
    """
    salting = Salting.measure(memberships, ["member"])
    can_defer = ~salting.is_hot()
    in_prefix = col("is_open")
    member_window = Window.partitionBy(*salting.columns)
    cumulative_weight = F.sum("weight").over(
        member_window.orderBy(desc("group_size"), desc("group"))
    )
    prefix_sort_key = when(can_defer & in_prefix, struct("group_size", "group"))
    signature = when(
        can_defer, bit_or(_group_signature_bit()).over(member_window)
    ).otherwise(_ALL_BITS_MASK)
    return (
        salting.scatter(memberships)
        .withColumn("is_open", ~can_defer | (cumulative_weight >= min_shared))
        .select(
            *memberships.columns,
            in_prefix,
            collect_list(when(~in_prefix, col("group")))
            .over(member_window)
            .alias("held"),
            F.max(prefix_sort_key).over(member_window).alias("last_open"),
            signature.alias("signature"),
        )
        .filter(in_prefix | col("last_open").isNotNull())
    )


def _group_signature_bit() -> Column:
    bit_index = pmod(xxhash64("group"), lit(_SIGNATURE_BITS)).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), bit_index)


def _generate_cooccurrences(
    memberships: DataFrame,
    on_first_side: Column,
    on_second_side: Column,
    group_columns: list[str],
) -> DataFrame:
    """Generate co-occurring pairs from prefix memberships.

    ``lookup`` lists the groups still to check: the deferred groups of the member whose prefix ends
    first, along with the other ``member`` and their signature.
    """
    num_tiles = ceil(col("group_size") / _TILE_SIZE)
    member_tile = pmod(xxhash64("member"), num_tiles)
    target_tiles = when(on_second_side, sequence(lit(0), num_tiles - 1)).when(
        on_first_side, array(member_tile)
    )
    member_columns = ["member", "held", "last_open", "signature"]
    first_side_struct = when(
        on_first_side & (col("tile") == member_tile),
        struct(*member_columns, *group_columns),
    )
    tiled = (
        memberships.filter(isnotnull("group"))
        .withColumn("tile", explode(target_tiles))
        .repartition("group", "tile")
        .groupBy("group", "tile")
        .agg(
            collect_list(first_side_struct).alias("firsts"),
            collect_list(when(on_second_side, struct(*member_columns))).alias(
                "seconds"
            ),
        )
    )
    a_prefix_ends_first = isnull("b.last_open") | (
        col("a.last_open") <= col("b.last_open")
    )
    lookup = when(
        a_prefix_ends_first, struct("b.member", "b.signature", "a.held")
    ).otherwise(struct("a.member", "a.signature", "b.held"))
    return (
        tiled.select(explode("firsts").alias("a"), "seconds")
        .select("a", explode("seconds").alias("b"))
        .filter(col("a.member") < col("b.member"))
        .select(
            col("a.member").alias("member_a"),
            col("b.member").alias("member_b"),
            *(col("a")[name].alias(name) for name in group_columns),
            lookup.alias("lookup"),
        )
    )
