"""Exact counts of the item pairs that co-occur in at least a given number of baskets.

Small baskets have few pairs, which are aggregated directly. The pairs of a large basket are never shuffled. Instead,
items are hashed into blocks, and each *tile* (a pair of blocks) receives two short item lists from every large
basket. Each tile can compute the full counts of its pairs locally, so it emits only the frequent ones.

A frequent pair must also occur outside the `min_baskets - 1` largest baskets, so no pairs are generated from those.
Each item carries a membership bitmask for them, and a pair found elsewhere adds its shared bits to its count.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.joins import lookup_join
from starloom.storage.scratch import materialize

# Maximum number of items in a small basket, and approximate maximum number of pairs processed per tile.
MAX_SMALL_BASKET_SIZE = 128
PAIRS_PER_TILE = 500_000

_MASK_BITS = 63
_TILE_KEYS = ("block", "other_block")


def find_frequent_pairs(
    basket_items: DataFrame,
    basket_keys: Sequence[str],
    min_baskets: int,
    max_small_size: int = MAX_SMALL_BASKET_SIZE,
    pairs_per_tile: int = PAIRS_PER_TILE,
) -> DataFrame:
    """Return pairs `item_a < item_b` whose `baskets` count is at least `min_baskets`, with the total `all_baskets`.

    `basket_items` must have distinct rows of `basket_keys` and `item`. It is read repeatedly, so materialize it first.
    """
    sizes = basket_items.groupBy(*basket_keys).agg(F.count("*").alias("size"))
    basket_count, large_basket_count = sizes.agg(
        F.count("*"), F.count_if(F.col("size") > max_small_size)
    ).first()
    if large_basket_count:
        large_baskets = _assign_basket_bits(
            sizes.filter(F.col("size") > max_small_size),
            basket_keys,
            min(min_baskets - 1, _MASK_BITS),
        )
        counts = _count_with_large_baskets(
            basket_items, large_baskets, basket_keys, min_baskets, pairs_per_tile
        )
    else:
        counts = _count_by_join(basket_items, basket_keys).withColumnsRenamed(
            {"a": "item_a", "b": "item_b"}
        )
    return counts.filter(F.col("baskets") >= min_baskets).withColumn(
        "all_baskets", F.lit(basket_count)
    )


def _count_by_join(basket_items: DataFrame, basket_keys: Sequence[str]) -> DataFrame:
    left_df, right_df = (
        basket_items.select(*basket_keys, F.col("item").alias(name)) for name in "ab"
    )
    # A sort-merge join lets both sides reuse the same shuffle.
    pairs = left_df.hint("merge").join(right_df, list(basket_keys)).filter("a < b")
    return pairs.groupBy("a", "b").agg(F.count("*").alias("baskets"))


def _assign_basket_bits(
    large_baskets: DataFrame, basket_keys: Sequence[str], num_bits: int
) -> DataFrame:
    """Assign a unique `bit` to each of the `num_bits` largest baskets, and 0 to the rest, which are tiled."""
    order_by = [F.desc("size"), *basket_keys]
    size_rank = F.row_number().over(Window.orderBy(*order_by)).alias("place")
    ranked_df = large_baskets.join(
        large_baskets.orderBy(*order_by)
        .limit(max(num_bits, 0))
        .select(*basket_keys, size_rank),
        list(basket_keys),
        "left",
    )
    return materialize(
        ranked_df.selectExpr(
            *basket_keys, "size", "coalesce(shiftleft(1L, place - 1), 0) AS bit"
        )
    )


def _count_with_large_baskets(
    basket_items: DataFrame,
    large_baskets: DataFrame,
    basket_keys: Sequence[str],
    min_baskets: int,
    pairs_per_tile: int,
) -> DataFrame:
    (tiled_pair_count,) = (
        large_baskets.filter("bit = 0")
        .selectExpr("coalesce(sum(double(size) * size / 2), 1)")
        .first()
    )
    num_blocks = math.ceil(math.sqrt(2 * tiled_pair_count / pairs_per_tile))

    # From here on, each item is a struct of `id`, `bits` and `block` (null unless it is in a tiled basket).
    basket_items = lookup_join(
        basket_items, large_baskets.drop("size"), basket_keys, "left"
    )
    block_expr = f"max(if(bit = 0, pmod(xxhash64(item), {num_blocks}), NULL))"
    item_struct = F.expr(
        f"struct(item AS id, coalesce(bit_or(bit), 0) AS bits, {block_expr} AS block) AS described"
    )
    frequent_items = (
        basket_items.groupBy("item")
        .agg(item_struct, F.count("*").alias("holders"))
        .filter(F.col("holders") >= min_baskets)
    )
    basket_items = materialize(
        lookup_join(basket_items, frequent_items, ["item"]).selectExpr(
            *basket_keys, "bit", "described AS item"
        )
    )

    # Small-basket counts need to be merged into a tile only if the pair may also occur there.
    is_tiled = "a.block IS NOT NULL AND b.block IS NOT NULL"
    support_expr = "baskets + bit_count(a.bits & b.bits)"
    small_counts = _count_by_join(basket_items.filter("bit IS NULL"), basket_keys)
    small_counts = materialize(
        small_counts.filter(f"{is_tiled} OR {support_expr} >= {min_baskets}")
    )
    tiles = _build_tile_lists(basket_items.filter("bit = 0"), basket_keys).unionByName(
        _pair_counts_to_tile_lists(small_counts.filter(is_tiled))
    )
    counts = small_counts.filter(f"NOT ({is_tiled})").unionByName(
        _count_tile_pairs(tiles)
    )
    return counts.selectExpr(
        "least(a.id, b.id) AS item_a",
        "greatest(a.id, b.id) AS item_b",
        f"{support_expr} AS baskets",
    )


def _build_tile_lists(basket_items: DataFrame, basket_keys: Sequence[str]) -> DataFrame:
    """Return each tile's distinct combinations of `items` and `other_items` lists, with their `baskets` count."""
    by_block = basket_items.groupBy(*basket_keys, F.col("item.block").alias("block"))
    item_lists = materialize(
        by_block.agg(F.sort_array(F.collect_list("item")).alias("items"))
    )
    other_item_lists = item_lists.selectExpr(
        *basket_keys, "block AS other_block", "items AS other_items"
    )
    basket_blocks = item_lists.groupBy(*basket_keys).agg(
        F.collect_list("block").alias("blocks")
    )
    return (
        lookup_join(
            item_lists.select(*basket_keys, "block"), basket_blocks, basket_keys
        )
        .repartition(*basket_keys, "block")
        .select(*basket_keys, "block", F.explode("blocks").alias("other_block"))
        .filter("other_block <= block")
        # Every row has a match. Outer joins just keep Spark from broadcasting the exploded side.
        .join(item_lists, [*basket_keys, "block"], "left")
        .join(other_item_lists, [*basket_keys, "other_block"], "left")
        .groupBy(*_TILE_KEYS, "items", "other_items")
        .agg(F.count("*").alias("baskets"))
    )


def _pair_counts_to_tile_lists(counts: DataFrame) -> DataFrame:
    """Convert pair counts to the `_build_tile_lists` schema: higher block first, or lower item first within a block."""
    return counts.selectExpr(
        "greatest(a.block, b.block) AS block",
        "least(a.block, b.block) AS other_block",
        "array(if(a.block >= b.block, a, b)) AS items",
        "array(if(a.block >= b.block, b, a)) AS other_items",
        "baskets",
    )


def _count_tile_pairs(tiles: DataFrame) -> DataFrame:
    # Pin the partition count: AQE would coalesce the partitions because their size in bytes understates the work.
    num_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        tiles.repartition(num_partitions, *_TILE_KEYS)
        .withColumn("a", F.explode("items"))
        .withColumn("b", F.explode("other_items"))
        .filter("block != other_block OR a.id < b.id")
        .groupBy(*_TILE_KEYS, "a", "b")
        .agg(F.sum("baskets").alias("baskets"))
        .drop(*_TILE_KEYS)
    )
