"""Queries that apply each corpus operator, with production settings, to a full table in a data directory.

The directory contains `documents` (doc_id, text, source), `labels` (doc_id, toxic), `pages` (page_id, url, html)
and `embeddings` (vec_id, embedding), each stored as a file or directory named `<name>.parquet`.
"""

import itertools
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerwatch.functions import alias_columns
from tellerwatch.llm import (
    bpe,
    embedding_dedup,
    html_extraction,
    licenses,
    minhash,
    mixing,
    ppm,
    toxicity,
    url_filter,
)
from tellerwatch.llm.license_templates import KEY_PHRASES, TEMPLATES
from tellerwatch.llm.span_tagger import SpanTagger
from tellerwatch.sources.warehouse import table_path

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"

# Explicit allow and block rules, as (verdict, host, path).
SITE_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

# Source weights cycle through 3, 1, 2. The mix targets 1.5x the corpus size, with at most two epochs per source.
RECIPE = mixing.Recipe(
    lambda sources: dict(zip(sources, itertools.cycle((3, 1, 2)))),
    share=1.5,
    max_epochs=2,
)

_SCORING_FOLDS, _TOXICITY_FOLDS = 10, 5


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data directory with all of its columns."""
    return spark.read.parquet(table_path(data_dir, table_name))


def held_out(n_folds: int) -> Column:
    """Return whether a document is in the holdout fold, one of `n_folds`. Null ids are always held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == 0, F.lit(True)
    )


def load_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the 50k byte-level vocabulary from `tokenizer_dir`, defaulting to the TOKENIZER_DIR environment variable."""
    return bpe.Vocabulary.load(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / VOCABULARY_FILE
    )


def fit_toxicity_tagger(spark: SparkSession, data_dir: str) -> SpanTagger:
    """Fit a toxicity tagger on the labeled documents outside the holdout set."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~held_out(_TOXICITY_FOLDS)
    )
    return toxicity.fit(read_corpus_table(spark, data_dir, "documents"), train_labels)


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings connected by a cosine similarity of at least 0.9."""
    return embedding_dedup.near_duplicate_groups(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = html_extraction.extract_main_text(
        read_corpus_table(spark, data_dir, "pages")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page URL by the longest matching site `rule`, blocking unmatched URLs that have a `spam_word`."""
    site_rules = [url_filter.site_rule(*rule) for rule in SITE_RULES]
    word_rules = [url_filter.word_rule("block", word) for word in url_filter.SPAM_WORDS]
    urls = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    classified = url_filter.classify_urls(
        urls, url_filter.create_rules_df(spark, site_rules + word_rules)
    )
    rule = F.col("rule")
    is_spam = rule.isin(*url_filter.SPAM_WORDS)
    columns = alias_columns(
        rule=F.when(~is_spam, rule),
        verdict=F.col("verdict"),
        spam_word=F.when(is_spam, rule),
    )
    return classified.select("page_id", "host", "path", *columns)


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return digests of the token ids and the decoded bytes."""
    encoded = bpe.encode(
        read_corpus_table(spark, data_dir, "documents"),
        load_vocabulary(),
        and_decode=True,
    )
    summary_columns = {
        "n_tokens": F.size("token_ids").cast("long"),
        "ids_sha256": F.sha2(
            F.array_join(F.col("token_ids").cast("array<string>"), " "), 256
        ),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return encoded.select("doc_id", *alias_columns(**summary_columns))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with byte-level and word-level models fitted on a 90% training split."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out(_SCORING_FOLDS)
    )
    return ppm.score_documents(
        docs, learn=~F.col("held_out"), keep=["doc_id", "held_out"]
    )


def text_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.75 over five-word shingles."""
    return minhash.near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the `RECIPE` mix, and its assigned shards."""
    assigned = mixing.assign_shards(
        read_corpus_table(spark, data_dir, "documents"), RECIPE
    )
    sampled_words = F.col("size") * F.size("shards")
    return assigned.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "shards",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and return its toxic spans."""
    scored = toxicity.score(
        read_corpus_table(spark, data_dir, "documents"),
        fit_toxicity_tagger(spark, data_dir),
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        held_out(_TOXICITY_FOLDS).alias("held_out"),
        "score",
        predicted,
        "spans",
    )


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it mentions. The `base` columns only cover key phrase matches."""
    scanned = licenses.scan(read_corpus_table(spark, data_dir, "documents"), TEMPLATES)
    key_phrase_ids = [TEMPLATES.index(phrase) for phrase in KEY_PHRASES]
    base_matches = F.filter(
        "matches", lambda match: match["template"].isin(key_phrase_ids)
    )
    summary_columns = {
        "n_base": F.size(base_matches).cast("long"),
        "first_word": F.array_min(base_matches["start"]),
        "last_word": F.array_max(base_matches["start"]),
        "base_labels": F.array_join(
            F.sort_array(F.array_distinct(base_matches["label"])), ","
        ),
        "labels": F.array_join("labels", ","),
    }
    return scanned.select(
        "doc_id", "n_words", *alias_columns(**summary_columns), "score"
    )
