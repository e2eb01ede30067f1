"""Recommend items by popularity within learned buyer groups.

The groups are a multinomial mixture fitted by expectation-maximisation (EM), using leave-one-out
likelihoods that exclude each buyer's own purchases. All purchases are used, and each iteration is
linear in their number. No item pairs or buyer pairs are generated, so a high-volume buyer costs
no more per purchase than any other.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from starkeep.functions.money import total
from starkeep.operators.joins import look_up
from starkeep.operators.keys import assign_surrogate_keys
from starkeep.operators.rows import repeat_rows, union_all
from starkeep.session import job_settings, sized_for
from starkeep.sources.scratch import stage

# Cold-start group for buyers with no purchases, who get the global popularity ranking.
NO_GROUP = -1
# Leave-one-out probability of a purchase in group g, excluding the buyer's own purchases.
CHANCE = (
    "(sold[{g}] - part[{g}] + prior * share) / (size[{g}] - part[{g}] * owned + prior)"
)
# Target number of purchases per block, and per buyer within a block.
BLOCK_PURCHASES = 3_000_000
BUYER_PURCHASES = 50_000
# Let tables co-partitioned by block be joined on block plus another key without a shuffle.
BLOCKWISE = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def recommend(
    purchases: DataFrame,
    buyers: DataFrame,
    available_items: DataFrame,
    top: int,
    groups: int = 16,
    passes: int = 6,
) -> DataFrame:
    """Return the `top` available items each buyer has not purchased, with `rank` and `score`.

    `purchases` holds distinct (`buyer`, `item`) pairs, `buyers` has a `buyer` column and
    `available_items` has an `item` column. The score is the item's share of purchases in the
    buyer's group, smoothed by a global popularity prior with the weight of an average group.
    """
    spark = purchases.sparkSession
    purchases = stage(purchases, compact=True)
    num_purchases = max(purchases.count(), 1)
    item_shares = stage(
        purchases.groupBy("item").agg((count("*") / num_purchases).alias("share"))
    )
    purchases = purchases.dropna(subset="item")
    num_blocks = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(num_purchases / BLOCK_PURCHASES),
    )
    with sized_for(spark, num_purchases), job_settings(spark, BLOCKWISE):
        memberships = _cluster_buyers(
            purchases,
            item_shares,
            num_blocks,
            groups,
            passes,
            prior=num_purchases / groups,
        )
    target_buyers = buyers.join(memberships, "buyer", "left").fillna(
        {"group": NO_GROUP, "owned": 0}
    )
    # Take `owned + top` candidates so that `top` remain after excluding purchased items.
    target_buyers = stage(
        target_buyers.select("buyer", "group", (col("owned") + top).alias("depth"))
    )

    catalog = available_items.join(item_shares, "item", "left").fillna({"share": 0})
    sales = stage(
        look_up(purchases, memberships, "buyer", "inner")
        .groupBy("group", "item")
        .count()
    )
    rankings = _rank_items_by_group(
        sales, catalog, target_buyers, prior=num_purchases / groups
    )
    rank_positions = repeat_rows(target_buyers, "depth", number="place")
    candidates = look_up(rank_positions, rankings, ["group", "place"], "inner")
    unpurchased = candidates.join(purchases, ["buyer", "item"], "left_anti")
    rank = row_number().over(Window.partitionBy("buyer").orderBy("place")).alias("rank")
    return unpurchased.select("buyer", rank, "item", "score").filter(col("rank") <= top)


def _cluster_buyers(
    purchases: DataFrame,
    item_shares: DataFrame,
    num_blocks: int,
    groups: int,
    passes: int,
    prior: float,
) -> DataFrame:
    """Return each `buyer` with their most likely `group` and purchase count (`owned`).

    Buyers are partitioned into blocks and joined to their purchases within each block. Per-group
    statistics are therefore never shuffled per purchase: an item's statistics move once to and
    from each block that contains it.
    """

    def per_group_array(template: str) -> Column:
        return expr(f"array({', '.join(template.format(g=g) for g in range(groups))})")

    def partition_by_block(df: DataFrame) -> DataFrame:
        return df.repartitionById(num_blocks, "block")

    def get_block_id(salt: Column) -> Column:
        return (
            pmod(F.hash("buyer").cast("bigint") + salt, num_blocks)
            .cast("int")
            .alias("block")
        )

    num_salts = least(ceil(col("owned") / BUYER_PURCHASES), lit(num_blocks))
    memberships = stage(purchases.groupBy("buyer").agg(count("*").alias("owned")))
    skewed_buyers = stage(memberships.filter(num_salts > 1))
    salt = when(isnull("owned"), 0).otherwise(pmod(xxhash64("item"), num_salts))
    block_items = look_up(purchases, skewed_buyers, "buyer").select(
        get_block_id(salt), "item", "buyer"
    )
    block_items = block_items.groupBy("block", "item").agg(
        collect_list("buyer").alias("buyers")
    )
    block_items = stage(block_items, compact=True)
    routing_table = block_items.groupBy("item").agg(
        collect_list("block").alias("blocks")
    )
    routing_table = stage(routing_table.join(item_shares, "item"), compact=True)
    block_purchases = partition_by_block(block_items).select(
        "block", "item", explode("buyers").alias("buyer")
    )

    memberships = memberships.withColumn(
        "part", per_group_array(f"float(pmod(xxhash64(buyer), {groups}) = {{g}})")
    )
    for _ in range(passes):
        (group_totals,) = memberships.agg(
            per_group_array("coalesce(sum(double(part[{g}]) * owned), 0)")
        ).first()
        salted = memberships.withColumn(
            "piece", explode(sequence(lit(0), num_salts - 1))
        )
        salted = partition_by_block(
            salted.select(get_block_id(col("piece")), *memberships.columns)
        )
        weighted_purchases = block_purchases.join(
            salted.hint("shuffle_hash"), ["block", "buyer"]
        )
        item_totals = weighted_purchases.groupBy("item").agg(
            per_group_array("sum(part[{g}])").alias("sold")
        )
        # A float plus its residual (nearly always zero) stores the exact sum in about half the bytes.
        components = {
            "most": per_group_array("float(sold[{g}])"),
            "rest": per_group_array("sold[{g}] - float(sold[{g}])"),
        }
        item_stats = item_totals.withColumns(components).join(
            routing_table.hint("shuffle_hash"), "item"
        )
        item_stats = partition_by_block(
            item_stats.select(
                explode("blocks").alias("block"), "item", "share", *components
            )
        )
        enriched = weighted_purchases.join(
            item_stats.hint("shuffle_hash"), ["block", "item"]
        ).withColumns(
            {
                "sold": per_group_array("most[{g}] + rest[{g}]"),
                "part": per_group_array("double(part[{g}])"),
                "size": lit(group_totals),
                "prior": lit(prior),
            }
        )
        scores = enriched.groupBy("block", "buyer", "owned").agg(
            per_group_array(f"sum(ln({CHANCE}))").alias("fit")
        )
        partial_log_likelihood = when(num_salts > 1, col("fit")).alias("fit")
        scores = stage(
            _with_responsibilities(scores).select(
                *memberships.columns, partial_log_likelihood
            ),
            compact=True,
        )
        merged = scores.filter(isnotnull("fit")).groupBy("buyer", "owned")
        merged = _with_responsibilities(
            merged.agg(per_group_array("sum(fit[{g}])").alias("fit"))
        )
        memberships = union_all([scores.filter(isnull("fit")), merged]).select(
            *memberships.columns
        )
    best_group = array_position("part", array_max("part")).alias("group")
    return stage(memberships.select("buyer", "owned", best_group))


def _with_responsibilities(df: DataFrame) -> DataFrame:
    """Convert log-likelihoods to responsibilities using a softmax.

    Results are rounded to multiples of 2^-20 so that they sum exactly in any order.
    """
    weights = expr("transform(fit, each -> exp(each - array_max(fit)))")
    normalizer = expr("aggregate(odds, 0D, (so_far, each) -> so_far + each)")
    responsibilities = expr(
        "transform(odds, each -> float(rint(each / whole * 1048576) / 1048576))"
    )
    return (
        df.withColumn("odds", weights)
        .withColumn("whole", normalizer)
        .withColumn("part", responsibilities)
    )


def _rank_items_by_group(
    sales: DataFrame, catalog: DataFrame, target_buyers: DataFrame, prior: float
) -> DataFrame:
    """Return each group's top items with `score` and `place`, covering its buyers' maximum `depth`.

    Items the group never purchased rank by global share alone, so of those only the global best
    sellers up to that depth need to be considered.
    """
    global_ranks = assign_surrogate_keys(catalog, "place", [desc("share"), "item"])
    max_depths = target_buyers.groupBy("group").agg(F.max("depth").alias("depth"))
    best_sellers = repeat_rows(max_depths, "depth", number="place").join(
        global_ranks, "place"
    )
    candidates = union_all([sales, best_sellers.select("group", "item")])
    candidates = (
        candidates.groupBy("group", "item")
        .agg(total("count"))
        .join(global_ranks, "item")
    )
    group_totals = sales.groupBy("group").agg(F.sum("count").alias("size"))
    score = (col("count") + prior * col("share")) / (zeroifnull("size") + prior)
    scored = look_up(candidates, group_totals, "group").select(
        "group", "item", score.alias("score")
    )
    ranked = assign_surrogate_keys(scored, "place", ["group", desc("score"), "item"])
    group_offsets = ranked.groupBy("group").agg(F.min("place").alias("start"))
    return look_up(ranked, group_offsets, "group").withColumn(
        "place", expr("place - start + 1")
    )
