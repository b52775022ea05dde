"""Read training data from CSV files with a header line and seven positional transaction fields.

Fields are read as strings using the declared schema and cast afterwards, so that a malformed timestamp
or amount becomes null without affecting other fields, and no line can fail the job.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerwatch.functions import with_pushdown_barrier
from tellerwatch.functions.money import is_finite
from tellerwatch.functions.rules import failed_flag
from tellerwatch.functions.times import parse_time
from tellerwatch.schemas import TRANSACTION_FIELDS

HEADER = ",".join(TRANSACTION_FIELDS)

_DECIMAL_NUMBER = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"

# A field is either fully quoted, with embedded quotes doubled, or extends to the next comma.
_QUOTED = r'(?:"[^"]*+")++'
_FIELD = rf"({_QUOTED}(?=,)|[^,]*+),"


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.rlike(rf"\A{_QUOTED}\z"), unquoted).otherwise(field)


def _fields(line: Column) -> Column:
    """Split a CSV line into an array of strings. Only lines containing quotes need regex parsing.

    `from_csv` is unsuitable: it ends a record at U+FFFF and leaks the remainder into the next row.
    """
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD))
    unquoted = F.transform(F.slice(fields, 1, len(TRANSACTION_FIELDS)), _unquote)
    return F.when(line.contains('"'), unquoted).otherwise(
        F.split(line, ",", len(TRANSACTION_FIELDS) + 1)
    )


def _parse_amount(raw_amount: Column) -> Column:
    amount = raw_amount.try_cast("double")
    return F.when(raw_amount.rlike(_DECIMAL_NUMBER) & is_finite(amount), amount)


def parse_csv_lines(lines_df: DataFrame) -> DataFrame:
    """Parse the `csv_line` column into typed transactions with the failed flag, preserving other columns.

    Empty lines and header lines are dropped. Empty and missing fields become null.
    """
    line = F.col("csv_line")
    other_cols = [name for name in lines_df.columns if name != "csv_line"]
    fields_df = lines_df.filter(~line.isin("", HEADER)).select(
        *other_cols, _fields(line).alias("fields")
    )
    typed_cols = {
        name: F.nullif(F.get("fields", index), F.lit(""))
        for index, name in enumerate(TRANSACTION_FIELDS)
    }
    typed_cols["transaction_timestamp"] = parse_time(
        typed_cols["transaction_timestamp"]
    )
    typed_cols["transaction_amount"] = _parse_amount(typed_cols["transaction_amount"])
    return fields_df.select(
        *other_cols, with_pushdown_barrier(**typed_cols)
    ).withColumn("is_failed_transaction", failed_flag())


def read_training_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read training CSV data from a file, directory or glob pattern. Large files are split across tasks."""
    return parse_csv_lines(spark.read.text(path).toDF("csv_line"))
