"""Test analytics operators against brute-force results and estimates against their error bounds."""

from collections import Counter
from itertools import combinations
from math import sqrt
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import made_up
from tests.support.compare import assert_same_rows
from tillhouse.analytics.baskets import find_frequent_pairs
from tillhouse.analytics.estimates import estimate_frequent_values, preview_sample
from tillhouse.operators.components import connected_components
from tillhouse.operators.ranks import rank_distinct_values


def test_ranks_are_exact_across_signs_and_magnitudes(spark):
    rng = Random(5)
    numbers = [
        0,
        *(rng.randint(-9, 9) * 7 ** rng.randrange(15) + n % 3 for n in range(300)),
    ]
    rows = [(rng.choice(["a", None]), number) for number in numbers]
    expected = set()
    for group, number in rows:
        group_values = [other for label, other in rows if label == group]
        count_below = sum(other < number for other in group_values)
        expected.add(
            (group, number, group_values.count(number), count_below, len(group_values))
        )
    df = spark.createDataFrame([*rows, ("a", None)], "label string, number long")
    assert_same_rows(rank_distinct_values(df, ["label"], "number"), expected)


def test_long_chain_and_star_graphs_each_form_one_component(spark):
    edges = [(n, n + 1) for n in range(200)] + [(1000, n) for n in range(1001, 1100)]
    nodes_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    components_df = nodes_df.groupBy("component").agg(
        F.min("node"), F.max("node"), F.count("*")
    )
    assert_same_rows(
        components_df.drop("component"), [(0, 200, 201), (1000, 1099, 100)]
    )


@pytest.mark.parametrize("max_plain_basket", [1, 4])
def test_pair_counts_are_exact_regardless_of_basket_size_threshold(
    spark, max_plain_basket
):
    rng = Random(7)
    products = [f"P{n}" for n in range(25)]
    baskets = [
        rng.choices(products, k=rng.choice([1, 2, 3, 8, 8, 30])) for _ in range(20)
    ]
    lines = [
        {"customer_id": f"C{i}", "product_id": product}
        for i, basket in enumerate(baskets)
        for product in basket
    ]
    item_counts = Counter(product for basket in baskets for product in set(basket))
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(set(basket)), 2)
    )
    expected = [
        (
            a,
            b,
            n,
            item_counts[a],
            item_counts[b],
            n / item_counts[a],
            n * 20 / item_counts[a] / item_counts[b],
        )
        for (a, b), n in pair_counts.items()
        if n >= 2
    ]
    assert_same_rows(
        find_frequent_pairs(made_up.sales(spark, *lines), max_plain_basket), expected
    )


def test_oversized_basket_is_not_self_joined(spark):
    # Enumerating this basket's five billion pairs would not finish within a test run.
    product_col = F.explode(F.sequence(F.lit(1), F.lit(100_000)).cast("array<string>"))
    oversized_df = made_up.sales(spark, {}).withColumn("product_id", product_col)
    single_item_df = oversized_df.withColumn("customer_id", F.col("product_id"))
    two_item_df = made_up.sales(
        spark, *({"store_id": "S2", "product_id": key} for key in "12")
    )
    pairs_df = find_frequent_pairs(
        oversized_df.union(single_item_df).union(two_item_df)
    )
    assert_same_rows(pairs_df.drop("confidence", "lift"), [("1", "2", 2, 3, 3)])


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    key_col = F.when(F.col("id") % 200 == 0, "frequent").when(
        F.col("id") % 260 == 1, "rarer"
    )
    df = spark.range(400_000).select(
        key_col.otherwise(F.col("id").cast("string")).alias("key")
    )
    (row,) = estimate_frequent_values(df, ["key"]).collect()
    assert row.value == "frequent" and 2000 <= row.estimated_rows <= 2140
