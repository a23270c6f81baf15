"""Market basket analysis. A basket is all sales with the same customer, store and timestamp.

Only product pairs that co-occur in at least two baskets are kept. Pairs are enumerated directly
only for baskets up to a size limit. Large baskets, such as a full day's sales posted to a shared
account at midnight, are first pruned to the items that can form such a pair. Counts remain exact.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import union_by_name
from tillhouse.session import small_tasks
from tillhouse.storage.tables import checkpoint, materialize

BASKET_KEY = ("customer_id", "store_id", "transaction_timestamp")
PAIR_KEY = ("product_a", "product_b")
MAX_SMALL_BASKET_SIZE = 32
MIN_LINK_PERCENT = 5


def find_frequent_pairs(
    sales: DataFrame, max_small_basket_size: int = MAX_SMALL_BASKET_SIZE
) -> DataFrame:
    """Return product pairs found in at least two baskets, with ``confidence`` and ``lift``."""
    counts = _count_baskets(sales, max_small_basket_size)
    total_baskets = counts.where(F.col("product_a").isNull()).select("baskets").scalar()
    confidence = F.col("baskets") / F.col("baskets_a")
    return _select_pair_counts(counts).withColumns(
        {
            "confidence": confidence,
            "lift": confidence * total_baskets / F.col("baskets_b"),
        }
    )


def find_affinity_groups(
    sales: DataFrame, min_percent: int = MIN_LINK_PERCENT
) -> DataFrame:
    """Group products by connected component of the co-purchase graph.

    Two products are linked if they co-occur in at least two baskets and their Jaccard similarity
    is at least ``min_percent`` percent. Each group is identified by its smallest product ID.
    """
    counts = _count_baskets(sales, MAX_SMALL_BASKET_SIZE)
    union_size = F.col("baskets_a") + F.col("baskets_b") - F.col("baskets")
    linked_pairs = _select_pair_counts(counts).where(
        100 * F.col("baskets") >= min_percent * union_size
    )
    edges = checkpoint(linked_pairs.select(*PAIR_KEY).toDF("a", "b"))
    degrees = edges.select(F.explode(F.array("a", "b")).alias("product_id"))
    degrees = degrees.groupBy("product_id").agg(F.count("*").alias("links"))
    components = connected_components(edges).withColumnRenamed("node", "product_id")
    members = checkpoint(
        _select_product_counts(counts, "product_id", "baskets")
        .join(components, "product_id", "left")
        .select("product_id", F.coalesce("component", "product_id").alias("component"))
    )
    groups = members.groupBy("component").agg(
        F.min("product_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return (
        members.join(groups, "component")
        .join(degrees, "product_id", "left")
        .select("product_id", "group_id", "group_size", "links")
        .fillna({"links": 0})
    )


def _select_product_counts(counts: DataFrame, *output_cols: str) -> DataFrame:
    self_pairs = counts.where(F.col("product_a") == F.col("product_b"))
    return self_pairs.select("product_a", "baskets").toDF(*output_cols)


def _select_pair_counts(counts: DataFrame) -> DataFrame:
    return (
        counts.where(F.col("product_a") < F.col("product_b"))
        .join(_select_product_counts(counts, "product_a", "baskets_a"), "product_a")
        .join(_select_product_counts(counts, "product_b", "baskets_b"), "product_b")
        .select(*PAIR_KEY, "baskets", "baskets_a", "baskets_b")
    )


def _count_baskets(sales: DataFrame, max_small_basket_size: int) -> DataFrame:
    """Count ``baskets`` per product pair, keeping pairs that occur in at least two.

    A self-pair holds that product's basket count, and the (null, null) pair holds the total.
    """
    valid_sales = sales.dropna(subset=[*BASKET_KEY, "product_id"])
    with small_tasks(sales.sparkSession):
        items = materialize(
            valid_sales.select(*BASKET_KEY, "product_id"), "basket-items"
        )
        sizes = items.groupBy(*BASKET_KEY).agg(F.count("*").alias("size"))
        large_baskets = materialize(
            sizes.where(F.col("size") > max_small_basket_size), "bulk-baskets"
        )

        counts = _count_small_baskets(
            items.join(large_baskets, list(BASKET_KEY), "left_anti")
        )
        if not large_baskets.isEmpty():
            counts = _add_large_basket_counts(
                counts, items, large_baskets, max_small_basket_size
            )
        is_rare_pair = (F.col("product_a") < F.col("product_b")) & (
            F.col("baskets") < 2
        )
        return checkpoint(counts.where(F.col("product_a").isNull() | ~is_rare_pair))


def _count_small_baskets(items: DataFrame) -> DataFrame:
    """Count pairs in baskets already known to be small enough to collect into an array."""
    products = F.sort_array(F.collect_set("product_id"))
    # The leading null is a sentinel that counts the basket and pairs only with itself.
    baskets = items.groupBy(*BASKET_KEY).agg(
        F.array_prepend(products, F.lit(None)).alias("products")
    )
    slice_length = F.when(F.col("place") == 0, 1).otherwise(F.size("products"))
    return (
        baskets.select("products", F.posexplode("products").alias("place", "product_a"))
        .withColumn(
            "product_b",
            F.explode(F.slice("products", F.col("place") + 1, slice_length)),
        )
        .groupBy(*PAIR_KEY)
        .agg(F.count("*").alias("baskets"))
    )


def _add_large_basket_counts(
    small_basket_counts: DataFrame,
    items: DataFrame,
    large_baskets: DataFrame,
    block_size: int,
) -> DataFrame:
    """Add large baskets to the counts, pruning each product from its largest basket first.

    If a pair occurs in two baskets, the smaller one cannot be either product's largest, so the
    pair is still generated there. The one or two pruned baskets are then looked up for each
    candidate pair to complete its count.
    """
    basket = F.col("basket")
    product = F.col("product_id")
    basket_items = items.join(large_baskets, list(BASKET_KEY))
    basket_items = basket_items.select(
        F.struct("size", *BASKET_KEY).alias("basket"), product
    ).distinct()
    basket_items = materialize(basket_items, "bulk-items")
    largest = basket_items.groupBy(product).agg(F.max(basket).alias("largest"))
    candidate_items = (
        basket_items.join(largest, "product_id")
        .where(basket != F.col("largest"))
        .drop("largest")
    )

    partial_counts = union_by_name(
        [
            small_basket_counts,
            large_baskets.select(F.lit(1).alias("baskets")),
            basket_items.select(product, product, F.lit(1)).toDF(*PAIR_KEY, "baskets"),
            _generate_pairs_by_block(
                materialize(candidate_items, "bulk-items"), block_size
            ),
        ]
    )
    counts = partial_counts.groupBy(*PAIR_KEY).agg(F.sum("baskets").alias("baskets"))
    for key, other_key in (PAIR_KEY, reversed(PAIR_KEY)):
        lookup = basket_items.select(
            basket.alias("largest"), product.alias(other_key), basket
        )
        counts = (
            counts.join(largest.withColumnRenamed("product_id", key), key, "left")
            .join(
                lookup.withColumnRenamed("basket", f"missed_{key}"),
                ["largest", other_key],
                "left",
            )
            .drop("largest")
        )
    missed_baskets = F.array_distinct(
        F.array_compact(F.array(*(f"missed_{key}" for key in PAIR_KEY)))
    )
    is_pair = F.col("product_a") < F.col("product_b")
    basket_count = F.col("baskets") + F.when(is_pair, F.size(missed_baskets)).otherwise(
        0
    )
    return counts.select(*PAIR_KEY, basket_count.alias("baskets"))


def _generate_pairs_by_block(items: DataFrame, block_size: int) -> DataFrame:
    """Generate each basket's pairs with a blocked self-join to spread the work across tasks."""
    block_counts = items.groupBy("basket").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    hash_block = F.pmod(F.xxhash64("product_id"), "blocks")
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    join_keys = ["basket", "block_a", "block_b"]

    def build_join_side(
        block_a: Column, block_b: Column, product_col: str
    ) -> DataFrame:
        blocked_items = items.join(block_counts, "basket").select(
            "basket", block_a, block_b, "product_id"
        )
        return blocked_items.toDF(*join_keys, product_col)

    left = build_join_side(hash_block, all_blocks, "product_a")
    right = build_join_side(all_blocks, hash_block, "product_b").hint("merge")
    pairs = left.join(right, join_keys).where(F.col("product_a") < F.col("product_b"))
    return pairs.select(*PAIR_KEY, F.lit(1).alias("baskets"))
