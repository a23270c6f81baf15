"""The star schema: the sales fact table and its dimensions."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.functions.labels import FACETS, label
from tillhouse.operators.dedup import first_per_key
from tillhouse.operators.fact import price_valid_sales, with_costs
from tillhouse.operators.joins import join_dimension


@dataclass(frozen=True)
class StarSchema:
    """A fact table with dimensions keyed ``dim_stores``, ``dim_products`` and ``dim_customers``."""

    fact: DataFrame
    dimensions: Mapping[str, DataFrame]

    def tables(self) -> dict[str, DataFrame]:
        """Return the dimension and fact tables, keyed by table name."""
        return {**self.dimensions, "fact_sales": self.fact}


def build_star_schema(
    transactions: DataFrame,
    dimensions: Mapping[str, DataFrame],
    short_weekdays: bool = False,
) -> StarSchema:
    """Build the star schema from deduplicated transactions and unvalidated dimensions.

    Products are deduplicated before the cost join so that duplicate keys cannot fan out sales.
    The dimension itself is left unchanged so that the quality gate can report the duplicates.
    """
    products = first_per_key(
        dimensions["dim_products"], "product_id", ["cost_price", "category"]
    )
    return StarSchema(
        with_costs(price_valid_sales(transactions, short_weekdays), products),
        dimensions,
    )


def labelled(fact: DataFrame, stores: DataFrame) -> DataFrame:
    """Add store name, region and city to the fact table, with placeholders for missing labels."""
    enriched = join_dimension(fact, stores, "store_name", "region", "city")
    return enriched.withColumns({facet: label(facet) for facet in FACETS})
