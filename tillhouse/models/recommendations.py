"""Product recommendations by collaborative filtering.

The latent factors (the ``tastes`` column) are the leading singular vectors of the customer-product
purchase matrix (Cremonesi, Koren and Turrin, 2010), computed by subspace iteration. One model
covers all products: its factors are a DataFrame, each iteration is two joins with the purchases,
and only a small Gram matrix is collected to the driver.

Factors are scaled to integers so that their sums are exact in any order. Equivalent products
therefore get equal scores, and results do not depend on partitioning.
"""

from datetime import date
from functools import partial
from math import ceil

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.customers import filter_customer_sales
from tillhouse.functions.dates import date_literal
from tillhouse.operators.joins import join_dimension, union_by_name
from tillhouse.session import small_tasks
from tillhouse.storage.tables import materialize
from tillhouse.tasks import tastes

NUM_LATENT_FACTORS = 32
NUM_ITERATIONS = 4
# Products are scored one shard at a time. Broadcasting a shard's factors takes up to 64 MB.
PRODUCTS_PER_SHARD = 250_000
# Maximum score added by the popularity prior, which breaks ties when the factors give no signal.
POPULARITY_WEIGHT = 1e-3

_SCALE = 2.0**22
_NEGLIGIBLE_STRENGTH = 1e-12


def recommend(
    sales: DataFrame,
    products: DataFrame,
    before: date,
    top_n: int = 10,
    products_per_shard: int = PRODUCTS_PER_SHARD,
) -> DataFrame:
    """Return the ``top_n`` recommendations per customer, using sales prior to ``before``.

    Candidates must be in ``products`` and have been purchased only by other customers. Ties are
    broken by ``product_id``. The shard size does not affect the result.
    """
    history = filter_customer_sales(sales).where(
        F.col("sale_date") < date_literal(before)
    )
    purchases = join_dimension(history, products, how="left_semi").select(
        "customer_id", "product_id"
    )
    with small_tasks(sales.sparkSession):
        purchases = materialize(purchases.distinct(), "purchases")
    buyer_counts = materialize(
        purchases.groupBy("product_id").agg(F.count("*").alias("buyers")), "stock"
    )
    n_products, max_buyers = buyer_counts.agg(F.count("*"), F.max("buyers")).first()

    candidates = purchases.withColumn("score", F.lit(0.0))
    if n_products:
        # A full-rank model would only reproduce each customer's existing purchases.
        n_factors = min(NUM_LATENT_FACTORS, ceil(n_products / 4))
        with small_tasks(sales.sparkSession):
            product_factors, customer_factors = _fit_latent_factors(
                purchases, buyer_counts, n_factors, n_products <= products_per_shard
            )

        n_shards = _count_required_shards(buyer_counts, products_per_shard)
        product_index = (
            F.row_number().over(Window.partitionBy("shelf").orderBy("product_id")) - 1
        )
        prior = F.round(POPULARITY_WEIGHT * _SCALE**2 * F.col("buyers") / max_buyers)
        sharded = buyer_counts.join(product_factors, "product_id").select(
            "*", _shard_id(n_shards)
        )
        sharded = materialize(
            sharded.withColumns({"product": product_index, "prior": prior}), "shelves"
        )
        candidates = union_by_name(
            _top_products_in_shard(
                purchases,
                customer_factors,
                sharded.where(F.col("shelf") == n),
                top_n,
                n_factors,
            )
            for n in range(n_shards)
        )
    score_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "product_id"
    )
    return candidates.select(
        "customer_id",
        F.row_number().over(score_window).alias("position"),
        "product_id",
        "score",
    ).where(F.col("position") <= top_n)


def _fit_latent_factors(
    purchases: DataFrame, products: DataFrame, n_factors: int, use_broadcast: bool
) -> tuple[DataFrame, DataFrame]:
    """Return product factors (an orthonormal basis of the leading subspace) and their customer sums.

    Purchases are partitioned by customer. Factors that fit in one shard are broadcast, so each
    iteration shuffles only the narrow purchases table and uses each customer's sums in the
    partition that computed them.
    """
    by_customer = purchases.repartition("customer_id")

    def compute_customer_factors(factors: DataFrame) -> DataFrame:
        lookup = F.broadcast(factors) if use_broadcast else factors
        return _sum_factors(
            by_customer if use_broadcast else purchases,
            lookup,
            "customer_id",
            n_factors,
        )

    initial_values = (F.hash("product_id", F.lit(i)) % _SCALE for i in range(n_factors))
    product_factors = products.select(
        "product_id", F.array(*initial_values).alias("tastes")
    )
    for _ in range(NUM_ITERATIONS):
        customer_factors = compute_customer_factors(product_factors).hint("merge")
        sums = materialize(
            _sum_factors(by_customer, customer_factors, "product_id", n_factors),
            "tastes",
        )
        partial_grams = sums.select("tastes").mapInArrow(
            tastes.inner_products, "cell long, value double"
        )
        gram = (
            partial_grams.groupBy("cell")
            .agg(F.sum("value").alias("value"))
            .toArrow()
            .sort_by("cell")
        )
        eigvals, eigvecs = np.linalg.eigh(
            gram["value"].to_numpy().reshape(n_factors, n_factors)
        )
        nonzero = eigvals > _NEGLIGIBLE_STRENGTH * eigvals[-1]
        whitening = (
            _SCALE
            * (eigvecs[:, nonzero] / np.sqrt(eigvals[nonzero]))
            @ eigvecs[:, nonzero].T
        )
        product_factors = sums.mapInArrow(
            partial(tastes.transformed, whitening), sums.schema
        )
    return product_factors, materialize(
        compute_customer_factors(product_factors), "tastes"
    )


def _sum_factors(
    purchases: DataFrame, factors: DataFrame, key: str, n_factors: int
) -> DataFrame:
    """Sum product factors per customer, or customer factors per product, depending on ``key``."""
    sums = F.array(*(F.sum(F.col("tastes")[i]) for i in range(n_factors))).alias(
        "tastes"
    )
    return purchases.join(factors, factors.columns[0]).groupBy(key).agg(sums)


def _shard_id(n_shards: int) -> Column:
    return F.pmod(F.xxhash64("product_id"), F.lit(n_shards)).alias("shelf")


def _count_required_shards(products: DataFrame, capacity: int) -> int:
    """Increase the shard count until no shard holds more than ``capacity`` products."""
    n_shards = 1
    while True:
        sizes = products.groupBy(_shard_id(n_shards)).agg(
            F.count_distinct("product_id").alias("size")
        )
        max_size = sizes.agg(F.max("size")).first()[0] or 0
        if max_size <= capacity:
            return n_shards
        n_shards = ceil(n_shards * max_size / capacity)


def _top_products_in_shard(
    purchases: DataFrame,
    customer_factors: DataFrame,
    shard: DataFrame,
    top_n: int,
    n_factors: int,
) -> DataFrame:
    """Return each customer's highest-scoring products within one shard."""
    shard_table = (
        shard.select("product", "tastes", "prior").toArrow().sort_by("product")
    )
    factors = (
        shard_table["tastes"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, n_factors)
    )
    shard_broadcast = purchases.sparkSession.sparkContext.broadcast(
        (factors, shard_table["prior"].to_numpy())
    )
    histories = purchases.join(shard, "product_id").groupBy("customer_id")
    histories = histories.agg(F.collect_list("product").alias("bought"))
    top_products = customer_factors.join(histories, "customer_id", "left").mapInArrow(
        partial(tastes.best_products, shard_broadcast, top_n),
        "customer_id string, product long, score double",
    )
    score = (F.col("score") / _SCALE**2).alias("score")
    return top_products.join(shard, "product").select(
        "customer_id", "product_id", score
    )
