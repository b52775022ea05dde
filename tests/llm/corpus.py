"""Helpers for building small test corpora. All texts, pages and insults are synthetic."""

import random

import duckdb
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tellerwatch.frames import create_local_df
from tellerwatch.llm.statements import get_sql_statement
from tellerwatch.sources.warehouse import table_path
from tests.support import write_rows

SCHEMAS = {
    "documents": "doc_id long, text string, source string",
    "labels": "doc_id long, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<double>",
}
INSULTS = ("grobnik", "snarfle", "dümmling")

_SYLLABLES = "ka lo mi ne su ta ré vo".split()
_VOCABULARY = [
    first + second + third
    for first in _SYLLABLES
    for second in _SYLLABLES
    for third in _SYLLABLES
]


def create_df(spark, schema, rows):
    return create_local_df(spark, rows, StructType.fromDDL(SCHEMAS.get(schema, schema)))


def documents(spark, texts):
    return create_df(
        spark, "documents", [(doc_id, text, "web") for doc_id, text in enumerate(texts)]
    )


def words(count, seed):
    return random.Random(seed).choices(_VOCABULARY, k=count)


def make_clean_text(count, seed):
    return " ".join(words(count, seed))


def make_toxic_text(count, seed):
    """Generate text with three insults inserted at random positions."""
    tokens = words(count, seed)
    rng = random.Random(seed)
    for _ in range(3):
        tokens.insert(rng.randrange(count), rng.choice(INSULTS))
    return " ".join(tokens)


def add_conflicting_columns(df, *names):
    """Add columns that collide with an operator's internal column names, plus one that needs quoting."""
    return df.withColumns(
        {name: F.lit("extra") for name in (*names, "_result", "odd.name")}
    )


def write_corpus(data_dir, **tables):
    """Write all corpus tables to `data_dir`. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        write_rows(
            table_path(data_dir, name), tables.get(name, []), StructType.fromDDL(schema)
        )
    return str(data_dir)


def run_reference_sql(query, data_dir):
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(table_path(data_dir, name)).create_view(name)
        return conn.sql(get_sql_statement(query.__name__)).to_arrow_table()
