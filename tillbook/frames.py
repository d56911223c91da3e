"""General-purpose DataFrame helpers."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def make_struct(**fields: Column) -> Column:
    """Build a struct column from the given named fields."""
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns).limit(0)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select columns by name, ordering and casting them to match ``schema``."""
    return df.select(*[F.col(field.name).cast(field.dataType) for field in schema])


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Unlike ``dropna``, allows predicate pushdown."""
    return df.filter(
        reduce(operator.and_, [F.col(name).isNotNull() for name in columns])
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated exactly once per row.

    The optimizer inlines a regular column's expression into every filter that references it.
    A single-row generator prevents this, because those filters cannot be pushed below it.
    """
    return df.select("*", F.inline(F.array(make_struct(**columns))))
