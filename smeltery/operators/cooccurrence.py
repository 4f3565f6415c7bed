"""Exact co-occurrence counts for item pairs that meet a minimum support.

Three optimizations limit the cost of very large baskets without changing the result:

* Support pruning: items in fewer than `min_support` baskets are in no frequent pair and are
  dropped.
* Prefix filtering (Chaudhuri et al., "A Primitive Operator for Similarity Joins in Data Cleaning",
  ICDE 2006): a frequent pair still co-occurs at least once after deferring each item's
  `min_support - 1` largest baskets. Deferred baskets generate no candidates; they are only probed
  for the candidates found elsewhere.
* Tiling: the rest of each large basket is split into tiles, and each tile pair is a separate unit
  of work, so no task holds or pairs more than two tiles at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.files import materialize
from smeltery.operators.joins import lookup_join
from smeltery.operators.ranking import group_by_key, top_n_per_key
from smeltery.operators.spreading import hash_repartition

ITEMS_PER_TILE = 256


def find_frequent_pairs(
    basket_items: DataFrame, min_support: int, items_per_tile: int = ITEMS_PER_TILE
) -> DataFrame:
    """Find item pairs in at least `min_support` baskets, given distinct (`basket`, `item`) rows.

    Returns `item_a` < `item_b`, their co-occurrence count (`together`) and each item's basket count
    (`count_a`, `count_b`). `basket_items` is read several times and should be cheap to scan.
    """
    support = basket_items.groupBy("item").count().filter(F.col("count") >= min_support)
    frequent_items = lookup_join(
        basket_items, support.select("item"), ["item"], "left_semi"
    )
    basket_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    large_baskets = materialize(basket_sizes.filter(F.col("size") > items_per_tile))

    if large_baskets.isEmpty():
        pairs = _count(_pairs_within_tiles(_split_into_tiles(frequent_items, F.lit(1))))
    else:
        frequent_items = materialize(
            lookup_join(frequent_items, large_baskets, ["basket"])
        )
        pairs = _count_with_large_baskets(frequent_items, min_support, items_per_tile)

    pairs = pairs.filter(F.col("together") >= min_support)
    for side in "ab":
        counts = support.withColumnRenamed("count", f"count_{side}")
        pairs = lookup_join(pairs, counts, {f"item_{side}": "item"})
    return pairs


def _count_with_large_baskets(
    basket_items: DataFrame, min_support: int, items_per_tile: int
) -> DataFrame:
    """Count pairs, given a `size` column that is set for large baskets and null for small ones."""
    large_basket_items = basket_items.filter("size IS NOT NULL")
    largest_first = [F.desc("size"), F.desc("basket")]
    deferred = top_n_per_key(
        large_basket_items, ["item"], largest_first, min_support - 1, "place"
    )
    deferred = deferred.select("basket", "item")

    remaining = lookup_join(
        large_basket_items, deferred, ["basket", "item"], "left_anti"
    )
    small_tiles = _split_into_tiles(basket_items.filter("size IS NULL"), F.lit(1))
    large_tiles = _split_into_tiles(
        remaining, F.ceil(F.col("size") / items_per_tile).cast("int")
    )
    intra_tile_pairs = _pairs_within_tiles(small_tiles.unionByName(large_tiles))
    candidates = materialize(
        _count(intra_tile_pairs.unionByName(_pairs_across_tiles(large_tiles)))
    )

    partial_counts = candidates.unionByName(
        _find_deferred_cooccurrences(candidates, deferred, large_basket_items)
    )
    return partial_counts.groupBy("item_a", "item_b").agg(
        F.sum("together").alias("together")
    )


def _find_deferred_cooccurrences(
    pairs: DataFrame, deferred: DataFrame, basket_items: DataFrame
) -> DataFrame:
    """Return a row for each basket that contains both items of a pair and is deferred by either."""
    # At most `min_support - 1` baskets per item.
    baskets_by_item = deferred.groupBy("item").agg(
        F.collect_list("basket").alias("baskets")
    )
    for side in "ab":
        side_baskets = baskets_by_item.withColumnRenamed("baskets", f"aside_{side}")
        pairs = lookup_join(pairs, side_baskets, {f"item_{side}": "item"}, "inner")
    probes = pairs.withColumn("basket", F.explode(F.array_union("aside_a", "aside_b")))
    for side in "ab":
        join_keys = {"basket": "basket", f"item_{side}": "item"}
        probes = lookup_join(
            probes, basket_items.select("basket", "item"), join_keys, "left_semi"
        )
    return probes.selectExpr("item_a", "item_b", "1L AS together")


def _split_into_tiles(basket_items: DataFrame, tile_count: Column) -> DataFrame:
    """Hash-partition each basket's items into `tile_count` lists of roughly the tile size."""
    tiled = basket_items.withColumns(
        {"tiles": tile_count, "tile": F.pmod(F.hash("item"), tile_count)}
    )
    items = F.collect_list("item").alias("items")
    return group_by_key(tiled, ["basket", "tiles", "tile"]).agg(items)


def _pairs_within_tiles(tiles: DataFrame) -> DataFrame:
    exploded = tiles.filter("size(items) > 1").selectExpr(
        "items", "posexplode(items) AS (place, one)"
    )
    return exploded.selectExpr("one", "explode(slice(items, 1, place)) AS two")


def _pairs_across_tiles(tiles: DataFrame) -> DataFrame:
    left_tiles = tiles.filter("tile > 0").selectExpr(
        "*", "explode(sequence(0, tile - 1)) AS partner"
    )
    right_tiles = tiles.selectExpr("basket", "tile AS partner", "items AS others")
    tile_pairs = lookup_join(left_tiles, right_tiles, ["basket", "partner"], "inner")
    exploded = hash_repartition(tile_pairs, ["basket", "tile", "partner"]).selectExpr(
        "explode(items) AS one", "others"
    )
    return exploded.selectExpr("one", "explode(others) AS two")


def _count(pairs: DataFrame) -> DataFrame:
    ordered = pairs.selectExpr(
        "least(one, two) AS item_a", "greatest(one, two) AS item_b"
    )
    return ordered.groupBy("item_a", "item_b").agg(F.count("*").alias("together"))
