"""Exact co-occurrence counts for item pairs that share at least two baskets of any size.

Generating all pairs in a basket is quadratic, and most pairs in a very large basket occur nowhere
else. Prefix filtering from set-similarity joins (Chaudhuri, Ganti and Kaushik, 2006) prunes them
by excluding each item from its largest basket. Two items that share two baskets are still paired
in the smaller one, and a lookup per candidate pair then checks whether they also share an excluded
basket. A single very large basket therefore generates no pairs on its own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from starkeep.operators.joins import look_up
from starkeep.session import run_concurrently
from starkeep.sources.scratch import stage

# Baskets with at most this many entries are too small to benefit from prefix filtering.
TILE_ITEMS = 64


@dataclass(frozen=True)
class Baskets:
    """Baskets split by size: `small` has an `items` array per basket, `large` a row per item."""

    small: DataFrame
    large: DataFrame
    tile_items: int

    @classmethod
    def of(cls, entries: DataFrame, tile_items: int = TILE_ITEMS) -> Baskets:
        """Stage baskets from rows with non-null `basket` and `item`. Duplicates are allowed."""
        counts = entries.groupBy("basket").count()
        large_baskets = stage(counts.filter(col("count") > tile_items))
        small, large = run_concurrently(
            entries.sparkSession,
            lambda: stage(
                item_sets(look_up(entries, large_baskets, "basket", "left_anti"))
            ),
            lambda: stage(
                look_up(entries, large_baskets, "basket", "left_semi").distinct()
            ),
        )
        return cls(small, large, tile_items)

    def count(self) -> int:
        """Return the number of baskets."""
        return (
            self.small.select()
            .union(self.large.select("basket").distinct().select())
            .count()
        )

    def per_item(self) -> DataFrame:
        """Return each `item` with the `count` of baskets that contain it."""
        items = self.small.select(explode("items").alias("item")).union(
            self.large.select("item")
        )
        return items.groupBy("item").count()

    def repeated_pairs(self) -> DataFrame:
        """Count shared `baskets` for each pair `item_a` < `item_b` that shares at least two."""
        if self.large.isEmpty():
            return count_repeated_pairs(self.small)
        sizes = self.large.groupBy("basket").agg(F.count("*").alias("size"))
        large = stage(look_up(self.large, sizes, "basket", "inner"))
        largest_basket = max_by("basket", struct("size", "basket")).alias("basket")
        excluded_entries = large.groupBy("item").agg(largest_basket)
        prefix_entries = large.join(excluded_entries, ["basket", "item"], "left_anti")
        pair_counts = _count_pairs(
            _tile_small_baskets(self.small).unionByName(
                _tile_large_baskets(prefix_entries, self.tile_items)
            )
        )

        for item_column, other_column in (("item_a", "item_b"), ("item_b", "item_a")):
            with_excluded_basket = look_up(
                pair_counts, excluded_entries.toDF(item_column, "basket"), item_column
            )
            membership = large.selectExpr(
                "basket", f"item AS {other_column}", f"1 AS in_{item_column}"
            )
            pair_counts = look_up(
                with_excluded_basket, membership, ["basket", other_column]
            ).drop("basket")
        # If each item is in the other's excluded basket, it is the same basket, so count it once.
        basket_count = col("baskets") + coalesce("in_item_a", "in_item_b", lit(0))
        return pair_counts.select(
            "item_a", "item_b", basket_count.alias("baskets")
        ).filter("baskets >= 2")


def item_sets(entries: DataFrame) -> DataFrame:
    """Collect the distinct `items` of each basket. The caller must ensure all baskets are small."""
    return (
        entries.groupBy("basket").agg(collect_set("item").alias("items")).drop("basket")
    )


def count_repeated_pairs(baskets: DataFrame) -> DataFrame:
    """Compute `Baskets.repeated_pairs` from the output of `item_sets`, for small baskets only."""
    return _count_pairs(_tile_small_baskets(baskets)).filter("baskets >= 2")


def _tile_small_baskets(baskets: DataFrame) -> DataFrame:
    """Represent each small basket as a single tile paired with itself."""
    return baskets.select(
        "items", col("items").alias("partners"), lit(True).alias("same")
    )


def _tile_large_baskets(entries: DataFrame, tile_items: int) -> DataFrame:
    """Hash large baskets into tiles of about `tile_items` items, with one row per tile pair."""
    num_tiles = ceil(col("size") / tile_items)
    tile = pmod(xxhash64("item"), num_tiles).alias("tile")
    tiles = entries.groupBy("basket", tile).agg(collect_list("item").alias("items"))
    left_tiles = tiles.withColumn("partner", explode(sequence(lit(0), "tile")))
    right_tiles = tiles.toDF("basket", "partner", "partners")
    # Each row explodes into thousands of pairs, so don't size the partitions by input bytes.
    num_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    joined = left_tiles.repartition(num_partitions, "basket", "partner").join(
        right_tiles, ["basket", "partner"]
    )
    return joined.select(
        "items", "partners", (col("tile") == col("partner")).alias("same")
    )


def _count_pairs(tiles: DataFrame) -> DataFrame:
    pairs = tiles.withColumn("one", explode("items")).withColumn(
        "other", explode("partners")
    )
    deduplicated = pairs.filter(~col("same") | (col("one") < col("other")))
    pair_key = [
        least("one", "other").alias("item_a"),
        greatest("one", "other").alias("item_b"),
    ]
    return deduplicated.groupBy(*pair_key).agg(F.count("*").alias("baskets"))
