"""Detect duplicate transaction ids.

Duplicates are rare, so detection shuffles only the ids rather than full rows. The duplicate ids
are materialized to give Spark size statistics. They are broadcast when below the session's
broadcast threshold; otherwise Spark uses a shuffle join, with hot ids salted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerwatch.frames import drop_null_rows
from tellerwatch.functions import alias_columns
from tellerwatch.functions.rules import has_id
from tellerwatch.operators.skew import find_hot_keys, salted_join
from tellerwatch.schemas import TRANSACTION_FIELDS
from tellerwatch.storage.workspace import materialize


def find_duplicates(df: DataFrame, sequence_col: str) -> DataFrame:
    """Return each duplicated id with its minimum `sequence_col` as `first_copy`."""
    by_id = drop_null_rows(df, "transaction_id").groupBy("transaction_id")
    return (
        by_id.agg(*alias_columns(copies=F.count("*"), first_copy=F.min(sequence_col)))
        .filter("copies > 1")
        .drop("copies")
    )


def with_first_copy(
    df: DataFrame, sequence_col: str, duplicates: DataFrame | None = None
) -> DataFrame:
    """Add `first_copy` (null for unique ids) from `duplicates`, which is computed from `df` by default."""
    if duplicates is None:
        duplicates = materialize(find_duplicates(df, sequence_col))
    return salted_join(
        df,
        duplicates,
        find_hot_keys(df, ["transaction_id"]),
        spread_by=sequence_col,
        how="left",
    )


def is_duplicate(sequence_col: str) -> Column:
    """Return whether an earlier row has the same non-empty id. Requires `with_first_copy`; never null."""
    return has_id() & (F.col(sequence_col) > F.col("first_copy")).eqNullSafe(True)


def classify_duplicates(feed: DataFrame) -> DataFrame:
    """Classify each duplicated id as a 'resend' if all its copies match, or a 'conflict' otherwise."""
    duplicates = drop_null_rows(with_first_copy(feed, "feed_seq"), "first_copy")
    versions = duplicates.groupBy(*TRANSACTION_FIELDS).agg(
        F.count("*").alias("copies"),
        F.min("feed_seq").alias("first_seq"),
        F.max("feed_seq").alias("last_seq"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    return versions.groupBy("transaction_id").agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
        F.when(F.count("*") == 1, "resend").otherwise("conflict").alias("repeat_kind"),
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
        F.min("first_received_at").alias("first_received_at"),
        F.max("last_received_at").alias("last_received_at"),
    )
