"""Export the KPI summary for the dashboard."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame

from tellerwatch.frames import materialize_locally
from tellerwatch.operators import kpi
from tellerwatch.storage import files


def write_summary_json(summary_df: DataFrame, output_dir: str) -> None:
    """Atomically write a summary as one JSON object. The file whose name sorts last is the latest."""
    spark = summary_df.sparkSession
    filename = f"summary-{datetime.now(UTC):%Y%m%dT%H%M%S%f}.json"
    files.write_text(
        spark,
        f"{output_dir}/_{filename}.draft",
        kpi.summary_json(summary_df).first().value + "\n",
    )
    files.rename(spark, f"{output_dir}/_{filename}.draft", f"{output_dir}/{filename}")


def export_summary(metrics_df: DataFrame, output_dir: str) -> DataFrame:
    """Aggregate the metrics once, write the result with `write_summary_json`, and return it as one row."""
    summary_df = materialize_locally(kpi.summary(metrics_df).drop("batches"))
    write_summary_json(summary_df, output_dir)
    return summary_df
