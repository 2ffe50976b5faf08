"""First looks at an event table: cardinalities, previews and calendar profiles."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import clean_category
from ..sources.tables import materialized


def _per_column(df: DataFrame, measure: Callable[[str], Column], name: str) -> DataFrame:
    """``measure`` of each column, one row per column.

    Each column has its own scan that reads only that column, so the table is
    read once in all and no row is copied for another column's sake.
    """
    def measured(column: str) -> DataFrame:
        value = df.select(F.col(f"`{column}`").alias("value")).agg(measure("value").cast("bigint").alias(name))
        return value.select(F.lit(column).alias("column_name"), name)

    return reduce(DataFrame.union, map(measured, df.columns))


def column_cardinality(df: DataFrame) -> DataFrame:
    """Exact distinct non-null values of every column, one row per column.

    Values compare exactly (case, white space and Unicode form matter). Values
    are made distinct within each task before they are shuffled.
    """
    return _per_column(df, F.count_distinct, "distinct_values")


def approx_column_cardinality(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values of every column.

    Only one small sketch per task and column is shuffled. ``rsd`` is the
    relative standard deviation of the estimate (1% by default).
    """
    return _per_column(df, lambda c: F.approx_count_distinct(c, rsd), "distinct_estimate")


def preview_rows(df: DataFrame, order: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``order``: a deterministic ``head``.

    Planned as a top-k: each task keeps its own ``n`` smallest rows.
    """
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)


def count_by_month_of_year(df: DataFrame, user: str, time: str, name: str = "total_interactions") -> DataFrame:
    """Counted rows per month of the year (1-12), merging years."""
    counted = df.where(F.col(user).isNotNull() & F.col(time).isNotNull())
    return counted.groupBy(F.month(time).alias("month")).agg(F.count(F.lit(1)).alias(name))


def count_by_month_and_category(df: DataFrame, user: str, time: str, category: str) -> DataFrame:
    """Counted rows per month of year, one column per cleaned category value.

    Pairs with no rows are null. The distinct category values become columns
    (sorted); they are the only data collected to the Spark driver. The counts
    are stored first, so finding the values and pivoting scan the rows once.
    """
    counted = df.where(F.col(user).isNotNull() & F.col(time).isNotNull() & F.col(category).isNotNull())
    pairs = counted.groupBy(F.month(time).alias("month"), clean_category(F.col(category)).alias("_cat")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    return materialized(pairs, "month_and_category").groupBy("month").pivot("_cat").agg(F.first("_n"))


def exact_sum(amount: Column, scale: int | None = 12) -> Column:
    """Sum of an amount with null and NaN skipped; exact over decimals."""
    clean = F.when(~F.isnan(amount.cast("double")), amount.cast("double"))
    if scale is None:
        return F.sum(clean)
    return F.sum(clean.cast(f"decimal(38,{scale})")).cast("double")


def sum_by_month_of_year(df: DataFrame, time: str, amount: str, name: str = "revenue", scale: int | None = 12) -> DataFrame:
    """Amount summed per month of year; null and NaN skipped, 0 if all skipped."""
    return df.groupBy(F.month(time).alias("month")).agg(
        F.coalesce(exact_sum(F.col(amount), scale), F.lit(0.0)).alias(name)
    )

