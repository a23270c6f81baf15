"""Repeat purchase prediction using logistic regression on purchase history."""

from datetime import date

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.customers import filter_customer_sales
from tillhouse.functions.dates import date_literal
from tillhouse.operators.joins import join_dimension
from tillhouse.storage.tables import materialize

# Training on four consecutive periods averages out seasonality when a period is a quarter.
PAST_PERIODS = 4
_TIER_SLOTS = 32


def predict_repeat_purchases(
    sales: DataFrame, customers: DataFrame, start: date, end: date
) -> DataFrame:
    """Predict each existing customer's probability of purchasing from ``start`` through ``end``.

    The model is trained on periods of the same length that ended before ``start``. To avoid
    leakage, features use only data available when each period began. Later sales are used only
    for the ``returned`` label.
    """
    examples = join_dimension(
        _build_training_examples(sales, start, (end - start).days + 1),
        customers,
        "loyalty_tier",
    )
    examples = materialize(examples, "return-examples")
    feature_columns = [name for name in examples.columns if name.startswith("log_")]
    hasher = FeatureHasher(
        inputCols=["loyalty_tier"], outputCol="tier", numFeatures=_TIER_SLOTS
    )
    assembler = VectorAssembler(
        inputCols=[*feature_columns, "tier"], outputCol="features"
    )
    examples = assembler.transform(hasher.transform(examples))
    examples = examples.withColumn("label", F.col("returned").cast("double"))

    train_df = examples.where(F.col("cutoff") < 0)
    test_df = examples.where(F.col("cutoff") == 0)
    n_train, n_positive = train_df.agg(F.count("*"), F.count_if("returned")).first()
    if 0 < n_positive < n_train:
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=1e-3, tol=1e-3, predictionCol="score"
        )
        scored = regression.fit(train_df).transform(test_df)
    else:
        # Fitting requires both classes, so fall back to the Laplace-smoothed base rate.
        scored = test_df.withColumn("score", F.lit((n_positive + 1) / (n_train + 2)))
    return scored.select("customer_id", "returned", "score")


def _build_training_examples(
    sales: DataFrame, start: date, period_days: int
) -> DataFrame:
    """Build features per customer and ``cutoff``, with a ``returned`` label for the next period.

    Days and cutoffs are offsets from ``start``. Purchases on the same day count as one visit.
    """
    day = F.datediff("sale_date", date_literal(start))
    cutoff = F.col("cutoff")
    cutoffs = F.lit([-period * period_days for period in range(PAST_PERIODS + 1)])
    ages = F.filter(F.transform("days", lambda day: cutoff - day), lambda age: age > 0)
    recency = F.array_min("ages")
    tenure = F.array_max("ages")
    visits = F.size("ages")

    def count_visits_within(days: int) -> Column:
        return F.size(F.filter("ages", lambda age: age <= days))

    features = {
        "recency": recency,
        "tenure": tenure,
        "visits": visits,
        "visits_last_period": count_visits_within(period_days),
        "visits_last_year": count_visits_within(365),
        # Expected number of visits since the last one, at the customer's historical visit rate.
        "visits_missed": recency * visits / (tenure - recency + period_days),
    }
    returned = F.exists(
        "days", lambda day: day.between(cutoff, cutoff + period_days - 1)
    )
    return (
        filter_customer_sales(sales)
        .groupBy("customer_id")
        .agg(F.collect_set(day).alias("days"))
        .withColumn("cutoff", F.explode(cutoffs))
        .where(F.array_min("days") < cutoff)
        .withColumn("ages", ages)
        .select(
            "customer_id",
            cutoff,
            returned.alias("returned"),
            *(
                F.log1p(feature).alias(f"log_{name}")
                for name, feature in features.items()
            ),
        )
    )
