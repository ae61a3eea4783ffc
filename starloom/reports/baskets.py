"""Market basket analysis of items bought together or in sequence. A basket is one customer's purchases on one day."""

from pyspark.sql import DataFrame

from starloom.functions.money import is_purchase
from starloom.operators.frames import filter_not_null
from starloom.operators.joins import lookup_join
from starloom.operators.page_rank import page_rank
from starloom.operators.pairs import find_frequent_pairs
from starloom.operators.transitions import build_transition_graph
from starloom.storage.scratch import materialize

_BASKET_KEYS = ("customer_id", "day")


def mine_association_rules(orders_df: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return the item pairs that co-occur in at least `min_baskets` baskets, with confidence and lift."""
    basket_items_df = _get_basket_items(orders_df).withColumnRenamed("item_id", "item")
    item_counts_df = basket_items_df.groupBy("item").count()
    pairs_df = find_frequent_pairs(basket_items_df, _BASKET_KEYS, min_baskets)
    for side in ("a", "b"):
        pairs_df = lookup_join(
            pairs_df,
            item_counts_df.toDF(f"item_{side}", f"holding_{side}"),
            [f"item_{side}"],
            "left",
        )
    return pairs_df.selectExpr(
        "item_a",
        "item_b",
        "baskets",
        "baskets / holding_a AS confidence_a_to_b",
        "baskets / holding_b AS confidence_b_to_a",
        "double(baskets) * all_baskets / (double(holding_a) * holding_b) AS lift",
    )


def compute_next_purchase_rank(orders_df: DataFrame) -> DataFrame:
    """Compute item PageRank, where each item in a basket links to the other items in the customer's next basket."""
    graph = build_transition_graph(
        _get_basket_items(orders_df).toDF("chain", "step", "node")
    )
    return page_rank(graph).withColumnRenamed("node", "item_id")


def _get_basket_items(orders_df: DataFrame) -> DataFrame:
    columns = (*_BASKET_KEYS, "item_id")
    return materialize(
        filter_not_null(orders_df, *columns)
        .filter(is_purchase())
        .select(*columns)
        .distinct()
    )
