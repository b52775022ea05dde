"""DataFrame helpers used throughout the library."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tellerwatch.functions import ColumnOrName, alias_columns

OVERALL = "all"


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few Python rows, using Arrow to avoid starting a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def materialize_locally(df: DataFrame) -> DataFrame:
    """Materialize a small, fixed-size result on the driver to truncate its lineage."""
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`, using a filter that supports predicate pushdown."""
    return df.where(reduce(operator.and_, map(F.isnotnull, columns)))


def explode_rows(rows: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator expression that emits one row per mapping in `rows`. All must have the same columns."""
    return F.inline(F.array(*(F.struct(*alias_columns(**row)) for row in rows)))


def aggregate_with_overall(
    grouped_df: DataFrame, group_col: str, aggregations: Mapping[str, Column]
) -> DataFrame:
    """Apply `aggregations` to each pre-aggregated group and add an overall 'all' row, even for empty input."""
    exploded_df = grouped_df.withColumn(
        group_col, F.explode(F.array(group_col, F.lit(OVERALL)))
    )
    placeholder_df = grouped_df.sparkSession.range(1, numPartitions=1).select(
        F.lit(OVERALL).alias(group_col)
    )
    return (
        union_all(exploded_df, placeholder_df)
        .groupBy(group_col)
        .agg(*alias_columns(**aggregations))
    )


def hash_prefixed_keys(*keys: str) -> list[ColumnOrName]:
    """Prepend a hash of `keys` to speed up sorting without changing the grouping.

    Spark's sort is fast only when the eight-byte sort prefixes differ, and all account ids share the same prefix.
    """
    return [F.xxhash64(*keys), *keys]


def window_by_keys(*keys: str) -> WindowSpec:
    """Return a window partitioned by `keys`."""
    return Window.partitionBy(*hash_prefixed_keys(*keys))


def top_per_key(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    limit: int,
) -> DataFrame:
    """Return the first `limit` rows per key, with the 1-based row number in `place`.

    Spark pushes limits of up to 1000 into each map task, so even a hot key shuffles few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(F.col("place") <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[ColumnOrName], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key. The temporary rank column never collides with an input column."""
    rank_col = "_" * max(map(len, df.columns)) + "place"
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.where(F.col(rank_col) == 1).drop(rank_col)


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left or semi join on keys that have the same names on both sides."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [F.equal_null(key, alias) for key, alias in right_aliases.items()]
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())
