"""Generic relational operators: null-safe joins, insert-only merges and top-N per group."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Supports inner, left, semi and anti joins."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(aliases), join_conditions, how
    ).drop(*aliases.values())


def get_rows_to_insert(
    source_df: DataFrame, target_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows an insert-only merge would add: one source row per key missing from ``target_df``."""
    return join_null_safe(
        source_df.dropDuplicates(list(keys)),
        target_df.select(*keys).distinct(),
        keys,
        "anti",
    )


def top_n_per_group(
    df: DataFrame,
    n: int,
    order_by: Sequence[Column],
    partition_by: Sequence[str] = (),
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in the column named by ``rank``.

    Spark applies the limit in each task before the shuffle, so a large group is never shuffled to one task in full.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    return df.withColumn(rank, row_number).filter(col(rank) <= n)


def union_named_tables(tables: Mapping[str, DataFrame], name_column: str) -> DataFrame:
    """Union tables by column name, with the source table's name as the first column. Missing columns are null."""
    labeled_dfs = [
        df.select(lit(name).alias(name_column), "*") for name, df in tables.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labeled_dfs
    )


def collect_distinct_days(df: DataFrame, date_col: Column | str) -> set[date | None]:
    """Collect the distinct dates to the driver. The result is bounded by the date range, regardless of table size."""
    return {row[0] for row in df.select(date_col).distinct().collect()}
