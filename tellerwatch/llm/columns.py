"""Column expressions shared by the corpus operators."""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerwatch.functions import ColumnOrName, as_column

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(as_column(text), F.lit(""))


def utf8(text: ColumnOrName) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def word_count(text: ColumnOrName, pattern: str = WORD_PATTERN) -> Column:
    """Count the matches of `pattern` in the text, returning 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(pattern)).cast("long")


def url_host(url: ColumnOrName) -> Column:
    """Extract the host (from the first `://` to `/`, `?`, `#` or the end) and lowercase A-Z; empty without `://`."""
    host = F.regexp_extract(null_to_empty(url), r"://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: ColumnOrName) -> Column:
    """Extract the path (after the host, up to `?`, `#` or the end); empty without `://`."""
    return F.regexp_extract(null_to_empty(url), r"://[^/?#]*([^?#]*)", 1)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for count in itertools.count(1)
        if (name := "_" * count + base_name) not in existing_names
    )


def extract_struct_fields(
    struct: ColumnOrName, field_names: list[str]
) -> dict[str, Column]:
    """Map struct field names to columns for `withColumns`, which replaces existing columns with the same names."""
    return {name: as_column(struct)[name] for name in field_names}
