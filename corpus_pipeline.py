"""Build shuffled shards of token ids from raw documents: filter toxic text, deduplicate, mix sources, and tokenize.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py DATA_DIR OUT_DIR

Every stage is materialized to shared storage, so losing an executor only recomputes work from one stage.
All stages pass extra columns through unchanged and return an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerwatch.llm import bpe, minhash, mixing, toxicity
from tellerwatch.llm.columns import utf8
from tellerwatch.llm.queries import (
    RECIPE,
    fit_toxicity_tagger,
    load_vocabulary,
    read_corpus_table,
)
from tellerwatch.llm.staging import staging_folder
from tellerwatch.session import build_session
from tellerwatch.storage.workspace import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity tagger fitted on the labelled documents in `sf_dir`.

    Classification depends only on the full text, so duplicate rows get the same result.
    Null or empty text is treated as non-toxic.
    """
    return toxicity.drop_toxic(docs, fit_toxicity_tagger(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group of near-duplicates.

    Texts without words never match as near-duplicates. Rows with the same id and text are deduplicated.
    """
    return minhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents, each at most twice, into shuffled shards that match the source weights.

    Null is treated as a separate source, null text has zero words, and duplicate rows count separately.
    """
    return mixing.mix(docs, RECIPE)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, adding `token_ids`, `n_tokens` and `round_trip` (whether the ids decode to the text).

    Null text is encoded as an empty string. Existing columns with these three names are replaced.
    """
    nested_df = docs.select(F.struct("*").alias("document"))
    encoded_df = bpe.encode(
        nested_df, load_vocabulary(), "document.text", and_decode=True
    )
    token_ids = F.col("token_ids")
    document = (
        F.col("document")
        .withField("token_ids", token_ids)
        .withField("n_tokens", F.size(token_ids).cast("long"))
        .withField("round_trip", F.col("decoded") == utf8("document.text"))
    )
    return encoded_df.select(document.alias("document")).select("document.*")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Only the final stage's input remains on shared storage."""
    *early_stages, (_, penultimate_stage), (_, final_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir, "documents")
    with staging_folder(spark, "pipeline") as staging_dir:
        for name, stage in early_stages:
            docs = materialize(stage(spark, docs, sf_dir), f"{staging_dir}/{name}")
        docs = materialize(penultimate_stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out_dir", help="new folder for the encoded documents")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.out_dir)
