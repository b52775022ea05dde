"""Column expressions. All except the Avro codec use only built-in Spark functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def alias_columns(**columns: Column) -> list[Column]:
    """Alias expressions by keyword, for `select`, `groupBy` and `agg`."""
    return [column.alias(name) for name, column in columns.items()]


def with_pushdown_barrier(**columns: Column) -> Column:
    """Wrap expensive columns in a generator so that downstream filters do not recompute them.

    The optimizer inlines a projected expression into every filter on it, but does not inline generator output.
    """
    return F.inline(F.array(F.struct(*alias_columns(**columns))))
