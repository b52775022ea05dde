"""Language model scoring with prediction by partial matching (PPM), pretrained on the corpus itself.

Each byte is predicted from the longest context in which it was observed. Backing off from a longer context incurs
an escape cost, estimated by method C of Moffat, "Implementing the PPM Data Compression Scheme" (1990), and the
bytes observed in that context are excluded from the shorter ones.

The context trie is stored as a table, so it does not need to fit on one machine. Each node is a `context` of
`order` bytes plus the next byte, packed into the long column `gram`. Its parent is `gram >> 8`.
"""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerwatch.frames import union_all
from tellerwatch.functions import alias_columns
from tellerwatch.llm.block_lookup import BlockedTexts
from tellerwatch.llm.columns import extract_struct_fields, unique_column_name, utf8
from tellerwatch.llm.staging import staging_folder
from tellerwatch.llm.words import Words, lengths_to_offsets, concat_ranges
from tellerwatch.storage.workspace import materialize

MAX_ORDER = 6

# Start-of-text padding and end-of-text marker. Neither byte occurs in valid UTF-8.
_START, _END = b"\xfe", b"\xff"
_ALPHABET_SIZE = 256
_GRAMS, _WORDS = 0, 1
_WORD_SMOOTHING = 0.1


def _ngram_keys(order: int, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Pack each byte of the normalized texts, including end markers, into a key with its preceding `order` bytes."""
    padded = [_START * order + b" ".join(text.lower().split()) + _END for text in texts]
    offsets = lengths_to_offsets([len(text) for text in padded])
    counts = np.diff(offsets) - order
    byte_windows = np.ndarray(
        offsets[-1], ">u8", b"".join([*padded, bytes(7)]), strides=(1,)
    )
    is_complete = np.ones(offsets[-1], bool)
    is_complete[concat_ranges(offsets[1:] - order, np.full(len(texts), order))] = False
    return (byte_windows >> 8 * (7 - order))[is_complete].view(
        np.int64
    ), lengths_to_offsets(counts)


def _word_keys(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Compute a 64-bit hash key for each word, with 0 marking the end of each text."""
    words = Words.of(texts)
    return np.insert(words.hashes(), words.bounds[1:], 0).view(
        np.int64
    ), words.bounds + np.arange(len(texts) + 1)


def _last_bytes(packed_column: str, n_bytes: Column) -> Column:
    return F.col(packed_column).bitwiseAND(
        F.call_function("shiftleft", F.lit(1).cast("long"), 8 * n_bytes) - 1
    )


def _with_suffixes(keys: DataFrame, order: int) -> DataFrame:
    """Explode each `key` into one row per order, with its `gram` and `context` at that order."""
    exploded = keys.withColumn("order", F.explode(F.lit(list(range(order + 1)))))
    gram = _last_bytes("key", F.col("order") + 1)
    return exploded.withColumns({"gram": gram, "context": F.shiftright(gram, 8)})


def context_trie(counts: DataFrame, order: int) -> DataFrame:
    """Build the context trie, with one row per node.

    Each row has the node's `count`, the number of `distinct` bytes observed in its context, and the context's
    `mass` (the sum of its counts plus the escape count).
    """
    nodes = (
        _with_suffixes(counts.filter("count > 0"), order)
        .groupBy("order", "context", "gram")
        .sum("count")
    )
    context_window = Window.partitionBy("context", "order")
    n_distinct = F.count("*").over(context_window)
    return nodes.withColumnRenamed("sum(count)", "count").withColumns(
        {
            "distinct": n_distinct,
            "mass": F.sum("count").over(context_window) + n_distinct,
        }
    )


def escape_costs(trie: DataFrame) -> DataFrame:
    """Compute log10(escape probability * exclusion gain) for each context.

    The gain comes from excluding the context's bytes at the next lower order. Any byte observed in a longer context
    is also observed in its suffixes, so the excluded set depends only on the most recently escaped context.
    """
    backoff = trie.selectExpr(
        "order + 1 AS order",
        "gram AS suffix",
        "count AS count_below",
        "mass AS mass_below",
    )
    joined = trie.withColumn("suffix", _last_bytes("gram", F.col("order"))).join(
        backoff, ["suffix", "order"], "left"
    )
    filled = joined.fillna({"count_below": 1, "mass_below": _ALPHABET_SIZE})
    contexts = filled.groupBy("context", "order", "distinct", "mass", "mass_below")
    exclusion_gain = F.col("mass_below") / F.greatest(
        F.col("mass_below") - F.sum("count_below"), F.lit(1)
    )
    return contexts.agg(
        F.log10(F.col("distinct") / F.col("mass") * exclusion_gain).alias("escape")
    ).select("context", "order", "escape")


def ngram_probabilities(counts: DataFrame, trie: DataFrame, order: int) -> DataFrame:
    """Return each `key` with `value`, the log10 probability of its last byte given the preceding bytes."""
    log_probs = trie.select(
        "gram", "order", F.log10(F.col("count") / F.col("mass")).alias("hit")
    )
    seen = log_probs.filter(F.col("order") == order).selectExpr(
        "gram AS key", "hit AS value"
    )
    backoff = _with_suffixes(counts.filter("count = 0"), order)
    backoff = backoff.join(log_probs, ["gram", "order"], "left").join(
        escape_costs(trie), ["context", "order"], "left"
    )
    match_log_prob = F.max_by("hit", F.when(F.col("hit").isNotNull(), F.col("order")))
    escape_total = F.sum(
        F.when(F.col("hit").isNull(), F.col("escape").cast("decimal(18,14)"))
    ).cast("double")
    value = F.coalesce(match_log_prob, F.lit(-math.log10(_ALPHABET_SIZE))) + F.coalesce(
        escape_total, F.lit(0.0)
    )
    return seen.unionByName(backoff.groupBy("key").agg(value.alias("value")))


def score_documents(
    docs: DataFrame,
    learn: Column | None = None,
    order: int = 4,
    keep: Sequence[str] = ("doc_id",),
    text_column: str = "text",
    block_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Score each full text with a model trained on the rows where `learn` is true (all rows by default).

    Texts are normalized by lowercasing A-Z, joining words with single spaces and appending an end marker. The
    result has one row per input row, with the columns in `keep` plus:

    - `score`: the log10 probability of the text.
    - `bits_per_byte`: the code length per byte, counting the end marker.
    - `base_score`: a baseline log10 probability from a word unigram model with additive smoothing of 0.1.
    - `n_tokens`: the number of words plus the end marker.
    - `n_known`: the number of those tokens seen in training.
    - `train_tokens`: the total number of training tokens.

    A null text is treated as empty and still gets an end marker. Rows where `learn` is null are scored but not
    trained on. Duplicate rows are counted and scored separately. With no training data, every byte costs 8 bits.
    Columns in `keep` with any of the names above are overwritten. Empty input returns an empty DataFrame.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must lie between 0 and {MAX_ORDER}")
    learn = F.lit(True) if learn is None else F.coalesce(learn, F.lit(False))
    df = docs.select(
        *alias_columns(row=F.struct(*keep), text=utf8(text_column), learn=learn)
    )
    blocks = BlockedTexts.deal(df, block_bytes)
    key_funcs = [partial(_ngram_keys, order), _word_keys]

    with staging_folder(docs.sparkSession, "ppm") as folder:
        requests = materialize(blocks.requests(key_funcs))
        counts = materialize(
            requests.groupBy("key", "kind").agg(F.sum("count").alias("count")),
            f"{folder}/counts",
        )
        ngrams = counts.filter(F.col("kind") == _GRAMS)
        words = counts.filter(F.col("kind") == _WORDS).filter("count > 0")
        trie = materialize(context_trie(ngrams, order), f"{folder}/trie")
        n_words, n_distinct = words.agg(
            F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
        ).first()
        word_mass = n_words + _WORD_SMOOTHING * (n_distinct + 1)
        log_probs = materialize(
            union_all(
                ngram_probabilities(ngrams, trie, order).withColumn(
                    "kind", F.lit(_GRAMS)
                ),
                words.select(
                    "key",
                    "kind",
                    F.log10((F.col("count") + _WORD_SMOOTHING) / word_mass).alias(
                        "value"
                    ),
                ),
            )
        )

    by_byte = F.col(f"sum_{_GRAMS}")
    by_word = F.col(f"sum_{_WORDS}")
    metrics = {
        "n_tokens": by_word["keys"],
        "n_known": by_word["found"],
        "train_tokens": F.lit(n_words).cast("long"),
        "base_score": by_word["total"]
        + (by_word["keys"] - by_word["found"])
        * math.log10(_WORD_SMOOTHING / word_mass),
        "score": by_byte["total"],
        "bits_per_byte": -by_byte["total"] * math.log2(10) / by_byte["keys"],
    }
    temp_column = unique_column_name(docs, "result")
    sums = blocks.sums(key_funcs, requests.join(log_probs, ["key", "kind"]))
    scored = sums.select(
        "row.*", F.struct(*alias_columns(**metrics)).alias(temp_column)
    )
    return scored.withColumns(extract_struct_fields(temp_column, list(metrics))).drop(
        temp_column
    )
