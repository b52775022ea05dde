"""Replay a stored table as an ordered stream, for backfills and recovery drills.

The file source orders files by modification time, not by content. Order-dependent jobs therefore receive
the table in chunks (deliveries): consecutive ranges of the ordering column, each made up of many files.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerwatch.functions import ColumnOrName, as_column
from tellerwatch.sources.warehouse import stream_files
from tellerwatch.storage import files


def replay(
    df: DataFrame,
    order_by: ColumnOrName,
    staging_dir: str,
    deliveries: int,
    stored_in_order: bool = True,
) -> Iterator[DataFrame]:
    """Stage `df` unchanged in the new `staging_dir`, yielding its stream after each delivery is published.

    Drain the stream before requesting the next delivery. `order_by` must be numeric or a timestamp.
    Deliveries are equal-width buckets of it, so their boundaries depend only on its minimum and maximum.
    Rows with equal values arrive together, and nulls arrive first. The table is copied once. Unless
    `stored_in_order` is true it is also shuffled, to avoid every task writing a file for every delivery.
    """
    spark = df.sparkSession
    sort_key = as_column(order_by).cast("double")
    min_key, max_key = (
        F.lit(bound).cast("double")
        for bound in df.agg(F.min(sort_key), F.max(sort_key)).first()
    )
    bucket = F.coalesce(
        F.width_bucket(sort_key, min_key, max_key, F.lit(deliveries)), F.lit(1)
    )
    bucketed_df = df.withColumn("delivery", F.least(bucket, F.lit(deliveries)) - 1)
    if not stored_in_order:
        bucketed_df = bucketed_df.hint("rebalance", "delivery")
    bucketed_df.write.partitionBy("delivery").parquet(staging_dir)
    for delivery in range(deliveries):
        if files.exists(spark, f"{staging_dir}/delivery={delivery}"):
            files.rename(
                spark,
                f"{staging_dir}/delivery={delivery}",
                f"{staging_dir}/inbox-{delivery}",
            )
        yield stream_files(
            spark, f"{files.escape_glob(staging_dir)}/inbox-*", df.schema
        )
