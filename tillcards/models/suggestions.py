"""Recommend products to a store based on what stores with a similar assortment sell.

Stores are clustered by the products they sell, and all products are ranked once per cluster. Each
store is then joined to the top of its cluster's ranking, which avoids a cross join with other
stores or with the full catalogue.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from tillcards.models.layout import repartition_deterministically
from tillcards.operators.ordering import assign_range_blocks, with_running_sums
from tillcards.operators.picking import top_n_per_key
from tillcards.session import materialize

CLUSTERS = 16
PROFILE_SLOTS = 8192
STORES_PER_CLUSTER = 10
# Smooth each cluster's seller share toward the chain-wide share with a prior of this many stores.
PRIOR_STORES = 5.0


def suggest_products(
    store_products: DataFrame, top_n: int, max_clusters: int, num_features: int
) -> DataFrame:
    """Return the `top_n` products each store has not sold, as `store, place, productcode, score`.

    `score` is the smoothed fraction of stores in the same cluster that sell the product.

    Args:
        store_products: Distinct `store, productcode` rows for the products each store has sold.
        max_clusters: Maximum number of clusters, at least 2. A store in a singleton cluster has no
            peers to learn from, so using more than two clusters requires ten stores per cluster.
        num_features: Number of hash buckets for products, used only for clustering. Bounds the size
            of store feature vectors and cluster centroids. Use a few buckets per product.
    """
    store_products = materialize(store_products)
    stores = materialize(_cluster_stores(store_products, max_clusters, num_features))
    rankings = _rank_products(store_products, stores)
    # A store has sold `range_size` products, so its top unsold ones rank within `range_size + top_n`.
    candidate_ranks = explode(sequence(lit(1), col("range_size") + top_n))
    unsold = (
        stores.withColumn("rank", candidate_ranks)
        .join(rankings, ["cluster", "rank"])
        .join(store_products, ["store", "productcode"], "left_anti")
    )
    suggestions = top_n_per_key(unsold, ["store"], ["rank"], top_n)
    return suggestions.select("store", "place", "productcode", "score")


def _cluster_stores(
    store_products: DataFrame, max_clusters: int, num_features: int
) -> DataFrame:
    """Cluster stores by cosine distance of product sets, returning `store, cluster, range_size`."""
    buckets = collect_set(pmod(xxhash64("productcode"), lit(num_features)))
    assortments = store_products.groupBy("store").agg(
        count("*").alias("range_size"), buckets.alias("slots")
    )
    hashing_tf = HashingTF(numFeatures=num_features, binary=True, inputCol="slots")
    features_df = materialize(
        hashing_tf.setOutputCol("features").transform(assortments).drop("slots")
    )
    if not (store_count := features_df.count()):
        return features_df.select("store", lit(0).alias("cluster"), "range_size")
    # The default initialization favours outlier stores, which would end up as singleton clusters.
    kmeans = KMeans(distanceMeasure="cosine", initMode="random", maxIter=10, seed=1)
    kmeans.setK(min(max_clusters, max(2, store_count // STORES_PER_CLUSTER)))
    model = kmeans.fit(repartition_deterministically(features_df, "store", store_count))
    return model.transform(features_df).selectExpr(
        "store", "prediction AS cluster", "range_size"
    )


def _rank_products(store_products: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute every product's `score` and `rank` in each cluster."""
    size_by_cluster = dict(stores.groupBy("cluster").count().collect())
    sizes = [
        size_by_cluster.get(cluster_id, 0)
        for cluster_id in range(max(size_by_cluster, default=0) + 1)
    ]
    cluster = col("cluster")
    seller_counts = array(
        *[count_if(cluster == cluster_id) for cluster_id in range(len(sizes))]
    )
    products = (
        store_products.join(stores, "store")
        .groupBy("productcode")
        .agg(
            (count("*") / max(sum(sizes), 1)).alias("chain_share"),
            seller_counts.alias("counts"),
        )
        .select(
            "productcode",
            "chain_share",
            posexplode("counts").alias("cluster", "sellers"),
        )
    )
    smoothed_sellers = col("sellers") + col("chain_share") * PRIOR_STORES
    score = smoothed_sellers / (lit(sizes)[cluster] + PRIOR_STORES)
    scored = products.select(
        cluster, "productcode", score.alias("score"), lit(1).alias("one")
    )
    order = [desc("score"), "productcode"]
    blocks = assign_range_blocks(scored, [cluster, *order])
    ranked = with_running_sums(blocks, ["cluster"], order, {"rank": "one"})
    return ranked.select(cluster, "rank", "productcode", "score")
