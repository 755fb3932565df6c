"""Star schema for BI tools: a fact table that references three dimensions by surrogate key."""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from costloom.errors import ValidationError
from costloom.functions.hashing import surrogate_key
from costloom.functions.money import exact_sum, rounded_sum
from costloom.operators.curation import DIMENSIONS, dimension
from costloom.session import run_concurrently
from costloom.sources.scratch import materialize
from costloom.sources.warehouse import Warehouse

_KEYS = {name: f"{name}_key" for name in DIMENSIONS}
_MEASURES = (
    "usage_date",
    "region",
    "usage_type",
    "usage_qty",
    "unit",
    "cost_usd",
    "currency",
    "filename",
)


@dataclass(frozen=True)
class StarSchema:
    """A persisted fact table and its dimension tables, keyed by name."""

    fact: DataFrame
    dimensions: dict[str, DataFrame]

    def validate(self) -> None:
        """Raise ``ValidationError`` unless every fact row matches exactly one row in each dimension."""
        key_dfs = []
        for name, key in _KEYS.items():
            columns = [lit(name).alias("dimension"), col(key).alias("key")]
            key_dfs.append(self.fact.select(*columns, lit(0).alias("members")))
            key_dfs.append(
                self.dimensions[name].select(*columns, lit(1).alias("members"))
            )
        key_counts = (
            reduce(DataFrame.union, key_dfs)
            .groupBy("dimension", "key")
            .agg(F.sum("members").alias("members"))
        )
        invalid = key_counts.filter((col("members") != 1) | col("key").isNull()).first()
        if invalid:
            raise ValidationError(
                f"key {invalid.key} has {invalid.members} rows in dimension {invalid.dimension}"
            )

    def spend(self, *attributes: str) -> DataFrame:
        """Aggregate line item count, account count and spend by the given dimension attributes."""
        # Pre-aggregate by the three join keys to avoid join skew from very large accounts.
        totals = self.fact.groupBy(*_KEYS.values()).agg(
            count("*").alias("lines"), exact_sum().alias("cost_usd")
        )
        for name, key in _KEYS.items():
            totals = totals.join(self.dimensions[name], key)
        return totals.groupBy(*attributes).agg(
            F.sum("lines").alias("line_count"),
            count_distinct("account_id").alias("account_count"),
            rounded_sum().alias("cost_usd"),
        )


def publish_star_schema(line_items: DataFrame, warehouse: Warehouse) -> StarSchema:
    """Write the dimensions with surrogate keys and a date-partitioned fact table with one row per line item.

    Nothing is committed unless the keys are valid, and the dimensions are committed before the fact table.
    """
    keys = {
        name: surrogate_key(*columns).alias(_KEYS[name])
        for name, columns in DIMENSIONS.items()
    }
    jobs = {
        name: partial(materialize, dimension(line_items, name).select(key, "*"), name)
        for name, key in keys.items()
    }
    dimensions = run_concurrently(warehouse.spark, jobs)

    def validate_and_publish_dimensions(fact: DataFrame) -> None:
        StarSchema(fact, dimensions).validate()
        dimensions.update(warehouse.publish_all("star", dimensions))

    rows = line_items.select(*keys.values(), *_MEASURES)
    fact = warehouse.publish(
        "star/fact",
        rows,
        day_column="usage_date",
        check=validate_and_publish_dimensions,
    )
    return StarSchema(fact, dimensions)
