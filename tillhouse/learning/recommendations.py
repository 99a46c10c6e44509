"""Top-N product recommendations per customer.

Customers are clustered into preference groups by label propagation over all purchases: each customer
is assigned to the group they have the highest affinity for, and each product to the group whose
purchases of it most exceed what the group's size predicts. A product's score for a customer is its
purchase rate within their group, smoothed towards its global purchase rate. The cost is linear in the
number of purchases, with no pairwise customer or product comparisons, and the top N by score is exact.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_distinct,
    desc,
    explode,
    least,
    lit,
    ln,
    min_by,
    sequence,
    sqrt,
    struct,
)

from tillhouse.operators.dedup import top_n_per_key
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordering import with_row_number
from tillhouse.storage.workspace import checkpoint, materialize

PROPAGATION_ROUNDS = 2
# Smoothing weight of a product's global purchase rate, expressed as a number of group members.
PRIOR_MEMBERS = 10
_RANKS_PER_ROW = 10_000


def recommend(orders: DataFrame, count: int = 5) -> DataFrame:
    """Return each customer's top ``count`` products that only other customers have ordered, ranked by ``position``."""
    purchases = materialize(
        orders.groupBy("customer_id", "product_id").agg(F.count("*").alias("orders"))
    )
    products = materialize(_rank_by_popularity(purchases))
    # From here on, the popularity rank serves as the product's surrogate key.
    interactions = materialize(
        lookup(purchases, {"product_id": products}, spread_by="customer_id").drop(
            "product_id"
        )
    )
    members = _assign_preference_groups(interactions)

    buyer_counts = (
        lookup(interactions, {"customer_id": members}, spread_by="rank")
        .groupBy("taste", "rank", "share")
        .count()
    )
    score = (col("count") + PRIOR_MEMBERS * col("share")).alias("score")
    # Group 0 is the fallback list for every customer: all products, scored by the prior alone.
    prior_scores = products.select(
        lit(0).alias("taste"), "rank", (PRIOR_MEMBERS * col("share")).alias("score")
    )
    scores = checkpoint(buyer_counts.select("taste", "rank", score).union(prior_scores))
    rankings = materialize(
        with_row_number(scores, ["taste", desc("score"), "rank"], "place")
    )

    candidates = (
        lookup(
            _candidate_ranks(members, rankings, count),
            {"place": rankings.drop("taste")},
            spread_by="customer_id",
        )
        .unionByName(
            interactions.select("customer_id", "rank", lit(True).alias("is_owned")),
            allowMissingColumns=True,
        )
        .groupBy("customer_id", "rank")
        .agg(F.max("score").alias("score"), F.max("is_owned").alias("is_owned"))
        .filter("is_owned IS NULL")
    )
    top_candidates = top_n_per_key(
        candidates, ["customer_id"], [desc("score"), "rank"], count
    )
    with_product_ids = lookup(
        top_candidates, {"rank": products}, spread_by="customer_id", census=interactions
    )
    return with_product_ids.select("customer_id", "position", "product_id")


def with_outcomes(recommendations: DataFrame, test_orders: DataFrame) -> DataFrame:
    """Add ``bought_later``: whether the customer ordered the product in the test period."""
    purchases = test_orders.select(
        "customer_id", "product_id", lit(True).alias("bought_later")
    ).distinct()
    joined = recommendations.join(
        purchases, ["customer_id", "product_id"], "left"
    ).fillna({"bought_later": False})
    return joined.select(*recommendations.columns, "bought_later")


def hit_rate(outcomes: DataFrame) -> float | None:
    """Return the fraction of customers who bought at least one recommended product."""
    hits = outcomes.groupBy("customer_id").agg(
        F.max("bought_later").cast("int").alias("hit")
    )
    return hits.agg(avg("hit")).first()[0]


def _rank_by_popularity(purchases: DataFrame) -> DataFrame:
    num_customers = purchases.agg(count_distinct("customer_id")).scalar()
    ranked = with_row_number(
        checkpoint(purchases.groupBy("product_id").count()),
        [desc("count"), "product_id"],
        "rank",
    )
    return ranked.select(
        "product_id", "rank", (col("count") / num_customers).alias("share")
    )


def _assign_preference_groups(interactions: DataFrame) -> DataFrame:
    """Return each customer's preference group (``taste``) and number of distinct products bought (``breadth``)."""
    members = _top_affinity_groups(interactions.withColumn("taste", col("rank")))
    for _ in range(PROPAGATION_ROUNDS):
        # Down-weight customers who buy many different products, as they carry little signal about each one.
        votes = lookup(
            interactions, {"customer_id": members}, spread_by="rank"
        ).groupBy("rank", "taste")
        votes = materialize(
            votes.agg(F.sum(col("orders") / sqrt("breadth")).alias("votes"))
        )
        totals = {
            key: votes.groupBy(key).agg(F.sum("votes").alias(f"of_{key}"))
            for key in ("rank", "taste")
        }
        excess = (
            col("votes")
            - col("of_rank") * col("of_taste") / votes.agg(F.sum("votes")).scalar()
        )
        scored = lookup(votes, totals, spread_by=("rank", "taste")).withColumn(
            "excess", F.round(excess, 6)
        )
        product_groups = top_n_per_key(
            scored, ["rank"], [desc("excess"), "taste"], 1
        ).select("rank", "taste")
        members = _top_affinity_groups(
            lookup(
                interactions,
                {"rank": materialize(product_groups)},
                spread_by="customer_id",
            )
        )
    return members


def _top_affinity_groups(interactions: DataFrame) -> DataFrame:
    """Select each customer's highest-affinity group, weighting order counts by product rarity as in TF-IDF."""
    affinity = F.round(F.sum(col("orders") * -ln("share")), 6).alias("liking")
    group_affinities = interactions.groupBy("customer_id", "taste").agg(
        affinity, F.count("*").alias("products")
    )
    top_group = min_by("taste", struct(-col("liking"), "taste")).alias("taste")
    return materialize(
        group_affinities.groupBy("customer_id").agg(
            top_group, F.sum("products").alias("breadth")
        )
    )


def _candidate_ranks(members: DataFrame, rankings: DataFrame, count: int) -> DataFrame:
    """Return enough top positions in a customer's group and fallback lists to cover ``count`` unpurchased products.

    Later positions score lower, so no better candidate is missed. Positions are chunked and
    repartitioned to avoid skew from customers who have bought nearly every product.
    """
    bounds = materialize(
        rankings.groupBy("taste").agg(
            F.min("place").alias("top"), F.max("place").alias("bottom")
        )
    )
    with_fallback = members.withColumn("taste", explode(array(lit(0), "taste")))
    last_position = least("bottom", col("top") + col("breadth") + count - 1)
    chunks = lookup(
        with_fallback, {"taste": bounds}, spread_by="customer_id"
    ).withColumn("first", explode(sequence("top", last_position, lit(_RANKS_PER_ROW))))
    positions = sequence(
        "first", least(col("first") + _RANKS_PER_ROW - 1, last_position)
    )
    return chunks.repartition("customer_id", "first").select(
        "customer_id", explode(positions).alias("place")
    )
