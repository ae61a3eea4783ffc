"""Item recommendations based on peer groups: customers who share the same favourite (most ordered) item.

An item's score is its purchase rate in the peer group, smoothed towards its global purchase rate when the
group is small. Each group shares one ranking, so no customer is scored against the whole catalogue: for a
customer who has purchased n items, the top k unpurchased items are always within the first n + k ranks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.money import is_purchase
from starloom.operators.frames import filter_not_null, union_all
from starloom.operators.joins import broadcast_if_small, lookup_join
from starloom.operators.running_totals import add_running_totals
from starloom.storage.scratch import materialize, materialize_and_count

TOP_K = 10

# Smoothing strength: the global purchase rate carries the weight of this many peers.
PRIOR_PEERS = 5

# Items purchased by at least this share of customers carry no preference signal, so are only fallback favourites.
COMMON_SHARE = 0.3

_CUSTOMER_ITEM_KEY = ("customer_id", "item_id")
_RANKS_PER_RUN = 10_000


@dataclass(frozen=True)
class PurchaseHistory:
    """Customer-item pairs (`bought`), `items` ranked by buyer count, and `customers` with their favourite item."""

    bought: DataFrame
    items: DataFrame
    customers: DataFrame
    customer_count: int

    @classmethod
    def of(cls, lines: DataFrame) -> PurchaseHistory:
        """Build the purchase history from order lines with a non-null customer and item."""
        purchases = materialize(
            filter_not_null(lines, *_CUSTOMER_ITEM_KEY)
            .groupBy(*_CUSTOMER_ITEM_KEY)
            .agg(F.count("*").alias("lines"))
        )
        buyer_counts = purchases.groupBy("item_id").agg(F.count("*").alias("buyers"))
        items = broadcast_if_small(
            *materialize_and_count(_rank_items(buyer_counts, "buyers"))
        )
        customer_count = purchases.select("customer_id").distinct().count()
        preference_score = f"if(buyers < {COMMON_SHARE} * {customer_count}, lines, 0)"
        favourite = F.expr(
            f"max(struct({preference_score}, -rank, item_id)).item_id AS favourite"
        )
        by_customer = lookup_join(purchases, items, ["item_id"]).groupBy("customer_id")
        return cls(
            purchases,
            items,
            materialize(by_customer.agg(F.count("*").alias("owned"), favourite)),
            customer_count,
        )

    def recommend(self, top_k: int = TOP_K) -> DataFrame:
        """Return each customer's `top_k` highest-scoring unpurchased items, or all of them if fewer exist."""
        peer_groups = self.customers.groupBy("favourite").agg(
            F.count("*").alias("peers"), F.max("owned").alias("owned")
        )
        # Items that no peer purchased rank by global purchase rate, so only the best sellers are needed as candidates.
        fallback = lookup_join(
            _generate_candidate_ranks(peer_groups, top_k), self.items, ["rank"]
        ).select("favourite", "item_id")
        peer_purchases = lookup_join(
            self.bought, self.customers, ["customer_id"]
        ).select("favourite", *_CUSTOMER_ITEM_KEY)
        candidates = union_all([peer_purchases, fallback]).groupBy(
            "favourite", "item_id"
        )
        peer_buyer_counts = candidates.agg(F.count("customer_id").alias("peer_buyers"))

        prior = f"{PRIOR_PEERS} * buyers / {self.customer_count or 1}"
        scored = lookup_join(
            lookup_join(peer_buyer_counts, peer_groups, ["favourite"]),
            self.items,
            ["item_id"],
        ).selectExpr(
            "favourite",
            "item_id",
            f"(peer_buyers + {prior}) / (peers + {PRIOR_PEERS}) AS score",
        )
        recommendations = self._first_unbought(
            self.customers, _rank_items(scored, "score", "favourite"), top_k
        )
        return recommendations.select("customer_id", "position", "item_id", "score")

    def hit_rates(
        self, recommendations: DataFrame, holdout_lines: DataFrame, top_k: int = TOP_K
    ) -> DataFrame:
        """Return one row with the hit rate among customers who later purchased a known item for the first time.

        A customer counts as a hit if any such item was recommended to them. `baseline_hit_rate` is the same
        metric for recommending the `top_k` best sellers that each customer has not purchased.
        """
        holdout_purchases = (
            holdout_lines.filter(is_purchase()).select(*_CUSTOMER_ITEM_KEY).distinct()
        )
        eligible = lookup_join(
            lookup_join(holdout_purchases, self.items, ["item_id"], "left_semi"),
            self.customers,
            ["customer_id"],
        )
        new_purchases = materialize(
            eligible.join(self.bought, list(_CUSTOMER_ITEM_KEY), "left_anti")
        )
        best_sellers = self._first_unbought(
            new_purchases.select("customer_id", "owned").distinct(), self.items, top_k
        )
        return (
            new_purchases.join(
                recommendations.selectExpr(*_CUSTOMER_ITEM_KEY, "1 AS hit"),
                list(_CUSTOMER_ITEM_KEY),
                "left",
            )
            .join(
                best_sellers.selectExpr(*_CUSTOMER_ITEM_KEY, "1 AS baseline_hit"),
                list(_CUSTOMER_ITEM_KEY),
                "left",
            )
            .groupBy("customer_id")
            .agg(F.max("hit").alias("hit"), F.max("baseline_hit").alias("baseline_hit"))
            .selectExpr(
                "count(*) AS testable_customers",
                "try_divide(count(hit), count(*)) AS hit_rate",
                "try_divide(count(baseline_hit), count(*)) AS baseline_hit_rate",
            )
        )

    def _first_unbought(
        self, customers: DataFrame, ranking: DataFrame, top_k: int
    ) -> DataFrame:
        join_keys = [name for name in ("favourite", "rank") if name in ranking.columns]
        candidates = lookup_join(
            _generate_candidate_ranks(customers, top_k), ranking, join_keys
        )
        return (
            candidates.join(self.bought, list(_CUSTOMER_ITEM_KEY), "left_anti")
            .withColumn(
                "position",
                F.row_number().over(Window.partitionBy("customer_id").orderBy("rank")),
            )
            .filter(F.col("position") <= top_k)
        )


def _generate_candidate_ranks(df: DataFrame, top_k: int) -> DataFrame:
    """Explode each row into ranks 1 to `owned + top_k`, splitting large ranges across tasks to avoid skew."""
    max_rank = f"owned + {top_k}"
    chunks = df.withColumn(
        "first", F.expr(f"explode(sequence(1L, {max_rank}, {_RANKS_PER_RUN}))")
    )
    ranks = F.expr(
        f"explode(sequence(first, least(first + {_RANKS_PER_RUN - 1}, {max_rank})))"
    )
    # Spark's size estimate ignores the rows added by explode, so without the merge hint it would broadcast them.
    return (
        chunks.repartition(*chunks.columns)
        .withColumn("rank", ranks)
        .drop("first")
        .hint("merge")
    )


def _rank_items(items: DataFrame, score_col: str, *partition_cols: str) -> DataFrame:
    ranked = add_running_totals(
        items, [F.desc(score_col), "item_id"], {"items": F.lit(1)}, partition_cols
    )
    return ranked.select(*items.columns, F.col("running_items").alias("rank"))
