"""Near-duplicate document detection using MinHash LSH, Bayesian pruning and exact Jaccard verification.

A single bucket may hold a third of the corpus, so its pairs are never materialized. The first pass compares each
text only with the leaders of its buckets, which connects a cluster of near-duplicates in linear time. The second
pass compares texts that share a bucket but are still in different components, so no edge that could change a
component is missed. Both passes work on tiles of bounded size, and each text is shuffled to a tile only once,
regardless of how many candidate pairs it has there.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerwatch.frames import first_per_key, explode_rows
from tellerwatch.functions import ColumnOrName, as_column, alias_columns
from tellerwatch.llm import groups
from tellerwatch.llm.batches import append_columns, map_tiles
from tellerwatch.llm.columns import (
    WORD_PATTERN,
    null_to_empty,
    unique_column_name,
    utf8,
)
from tellerwatch.llm.signatures import HASH_TYPE, MinHash
from tellerwatch.llm.staging import staging_folder
from tellerwatch.operators.skew import broadcast_if_small, aggregate_for_skew_join
from tellerwatch.storage.workspace import materialize

SIGNATURES_PER_SIDE = 256
# During exact verification, the text limit bounds the pairs per tile and the shingle limit bounds its memory use.
TEXTS_PER_BLOCK = 100
SHINGLES_PER_BLOCK = 100_000

_PAIR_ASSIGNMENT_SCHEMA = (
    "node long, root long, blocks array<long>, partners array<long>"
)


def _digest(text: ColumnOrName) -> Column:
    return F.unhex(F.md5(utf8(text)))


def _row_key(digest: ColumnOrName, row_id: ColumnOrName) -> Column:
    """Build a null-safe key from the text digest and id. Including the id avoids skew from exact duplicates."""
    return F.concat(digest, utf8(as_column(row_id).cast("string")))


def _with_signatures(docs: DataFrame, method: MinHash) -> DataFrame:
    def compute_signatures(batches: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        for texts in batches:
            sizes, signatures = method.sign(texts.to_pylist())
            yield [
                pa.array(sizes),
                pa.array(
                    [signature.tobytes() for signature in signatures], pa.binary()
                ),
            ]

    hashed = append_columns(
        docs, utf8("text"), "n_shingles long, signature binary", compute_signatures
    )
    return hashed.filter("n_shingles > 0").withColumn("digest", _digest("text"))


def _bucket_members(texts: DataFrame, method: MinHash) -> DataFrame:
    """Return the members of buckets with at least two texts, with each bucket's `leader` and number of `blocks`."""
    width = method.rows * HASH_TYPE.itemsize
    buckets = (
        f"xxhash64({band}, substring(signature, {band * width + 1}, {width}))"
        for band in range(method.bands)
    )
    members = texts.selectExpr(
        "node",
        "n_shingles",
        f"posexplode(array({', '.join(buckets)})) AS (band, bucket)",
    )
    aggregations = {
        "members": F.count("*"),
        "leader": F.min("node"),
        "shingles": F.sum("n_shingles"),
    }
    shared_buckets = aggregate_for_skew_join(members, ["bucket"], aggregations).filter(
        "members > 1"
    )
    blocks = F.greatest(
        F.col("members") / TEXTS_PER_BLOCK, F.col("shingles") / SHINGLES_PER_BLOCK
    ).alias("blocks")
    return members.join(shared_buckets, "bucket").select(
        "node", "band", "bucket", "leader", blocks
    )


def _find_candidates(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Return the texts that share a bucket with another text.

    Each text's `block` is a hash partition of its largest bucket, so a block contains similar texts.
    """
    largest_bucket = F.max(F.struct("blocks", "leader"))
    salt = F.pmod(F.xxhash64("node"), F.ceil(largest_bucket["blocks"]))
    assignments = members.groupBy("node").agg(
        *alias_columns(
            leaders=F.collect_set("leader"),
            block=F.xxhash64(largest_bucket["leader"], salt),
        )
    )
    keyed = texts.select(
        "node",
        "n_shingles",
        "signature",
        _row_key("digest", "first_id").alias("row_key"),
    )
    return keyed.join(assignments, "node")


def _candidate_texts(
    docs: DataFrame, candidates: DataFrame, method: MinHash
) -> DataFrame:
    """Add `text` and `parity` to the candidates, using one additional scan of the corpus."""

    def compute_parities(batches: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        return (
            [pa.array(method.parities(texts.to_pylist()), pa.binary())]
            for texts in batches
        )

    keyed = docs.withColumn("row_key", _row_key(_digest("text"), "id"))
    matched = keyed.join(
        broadcast_if_small(candidates.select("row_key", "node")), "row_key"
    )
    df = first_per_key(matched, ["node"], ["row_key"]).select(
        "node", utf8("text").alias("text")
    )
    return append_columns(
        df.join(candidates.drop("row_key"), "node"),
        F.col("text"),
        "parity binary",
        compute_parities,
    )


def _assign_leader_tiles(candidates: DataFrame) -> DataFrame:
    """Build tiles with a bucket leader on the left and one block of its buckets' other members on the right."""
    pairs = candidates.select(
        "node", "block", F.explode("leaders").alias("leader")
    ).filter("leader <> node")
    sides = explode_rows(
        {"node": F.col(side), "is_left": F.lit(side == "leader")}
        for side in ("leader", "node")
    )
    tile_assignments = pairs.select(
        F.xxhash64("leader", "block").alias("tile"), sides
    ).distinct()
    return tile_assignments.selectExpr(
        "*", "NOT is_left AS is_right", "node AS root", "node AS rank", "0 AS band"
    )


def _screen_candidates(method: MinHash, tile: pa.RecordBatch) -> Iterator[tuple]:
    """Prune a tile's pairs by signature and parity, and assign both texts of each remaining pair to its block pair.

    Pairs are only considered in ascending `rank` order, and are skipped if they share a band earlier than the tile's.
    """
    rank = tile["rank"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    signatures = np.frombuffer(
        b"".join(tile["signature"].to_pylist()), HASH_TYPE
    ).reshape(len(tile), -1)
    lefts = np.flatnonzero(tile["is_left"])[:, None]
    rights = np.flatnonzero(tile["is_right"])
    min_sizes = np.minimum(sizes[lefts], sizes[rights])
    max_sizes = np.maximum(sizes[lefts], sizes[rights])
    row, column = np.nonzero(
        (rank[lefts] < rank[rights]) & method.reaches_threshold(min_sizes, max_sizes)
    )
    left, right = method.survivors(signatures, lefts[row, 0], rights[column])
    if not len(left):
        return
    is_first_band = (
        method.first_shared_band(signatures[left], signatures[right])
        >= tile["band"].to_numpy()[left]
    )

    nodes, roots, blocks, sizes = (
        tile[name].to_numpy().tolist()
        for name in ("node", "root", "block", "n_shingles")
    )
    parities = tile["parity"].to_pylist()
    assignments = defaultdict(list)
    for i, j in zip(left[is_first_band].tolist(), right[is_first_band].tolist()):
        if method.may_reach_threshold(parities[i], parities[j], sizes[i] + sizes[j]):
            block_pair = sorted((blocks[i], blocks[j]))
            assignments[i, *block_pair].append(nodes[j])
            assignments.setdefault((j, *block_pair), [])
    for (index, *block_pair), partners in assignments.items():
        yield nodes[index], roots[index], block_pair, partners


def _verify_candidates(
    method: MinHash, tile: pa.RecordBatch
) -> Iterator[tuple[int, int]]:
    """Verify assigned pairs by exact Jaccard similarity, skipping pairs already connected within the tile."""
    index_by_node = {node: index for index, node in enumerate(tile["node"].to_pylist())}
    roots = tile["root"].to_numpy().copy()
    shingle_sets = method.numbered_sets(tile["text"].to_pylist())
    is_member = np.zeros(max(map(np.max, shingle_sets)) + 1, bool)
    for i, partners in enumerate(tile["partners"].to_pylist()):
        is_member[shingle_sets[i]] = True
        for j in map(index_by_node.__getitem__, partners):
            if roots[i] != roots[j]:
                n_shared = np.count_nonzero(is_member[shingle_sets[j]])
                if method.reaches_threshold(
                    n_shared, len(shingle_sets[i]) + len(shingle_sets[j]) - n_shared
                ):
                    min_root, max_root = sorted((int(roots[i]), int(roots[j])))
                    roots[roots == max_root] = min_root
                    yield max_root, min_root
        is_member[shingle_sets[i]] = False


def _find_edges(
    tile_assignments: DataFrame, texts: DataFrame, method: MinHash
) -> DataFrame:
    """Return verified edges between the component roots of the texts in `tile_assignments`."""
    screening_tiles = tile_assignments.join(
        texts.select("node", "block", "n_shingles", "signature", "parity"), "node"
    )
    pair_assignments = map_tiles(
        screening_tiles, partial(_screen_candidates, method), _PAIR_ASSIGNMENT_SCHEMA
    )
    verification_tiles = pair_assignments.groupBy(
        "node", "root", F.xxhash64("blocks").alias("tile")
    ).agg(F.flatten(F.collect_list("partners")).alias("partners"))
    tiles_with_text = verification_tiles.join(texts.select("node", "text"), "node")
    return map_tiles(
        tiles_with_text, partial(_verify_candidates, method), "node long, root long"
    )


def _cluster_texts(docs: DataFrame, method: MinHash) -> DataFrame:
    """Cluster (`id`, `text`) rows into a materialized table with one row per distinct text that contains words."""
    with staging_folder(docs.sparkSession, "minhash") as folder:
        deduplicated = groups.distinct_nodes(
            _with_signatures(docs, method), ["digest", "n_shingles", "signature"]
        )
        nodes = materialize(deduplicated, f"{folder}/nodes")
        members = materialize(_bucket_members(nodes, method), f"{folder}/members")
        candidates = materialize(
            _find_candidates(nodes, members), f"{folder}/candidates"
        )
        texts = materialize(
            _candidate_texts(docs, candidates, method), f"{folder}/texts"
        )

        edges = _find_edges(_assign_leader_tiles(candidates), texts, method)
        roots = groups.find_roots(
            materialize(edges, f"{folder}/leader-links"), f"{folder}/leader-groups"
        )
        members_with_roots = groups.with_roots(
            members.select("node", "bucket", "band"), roots
        )
        tile_assignments = groups.assign_cross_group_tiles(
            members_with_roots, SIGNATURES_PER_SIDE
        )
        edges = materialize(
            _find_edges(tile_assignments.drop("bucket"), texts, method),
            f"{folder}/other-links",
        )
        if not edges.isEmpty():
            roots = groups.find_roots(edges.unionByName(roots), f"{folder}/groups")
        return materialize(groups.with_component_ids(nodes.drop("signature"), roots))


def near_duplicate_groups(
    docs: DataFrame,
    method: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, `n_shingles`, `component_id` (the smallest id in its connected component) and `kept`.

    Two texts are connected if the Jaccard similarity of their shingle sets is at least the threshold.
    Shingles are word n-grams over the full text, with A-Z lowercased. A text with fewer than n words is one shingle.

    Null texts and texts without words have no shingles and match nothing. Duplicate input rows each produce an
    output row, and sharing an id does not connect two texts. `kept` indicates whether the id equals
    `component_id`, which is null only if every id in the group is null. Other columns are ignored, and empty
    input returns an empty DataFrame.
    """
    docs = docs.select(*alias_columns(id=F.col(id_column), text=F.col(text_column)))
    clustered = docs.select("id", _digest("text").alias("digest")).join(
        _cluster_texts(docs, method), "digest", "left"
    )
    return groups.select_component_membership(clustered, id_column, "n_shingles")


def drop_near_duplicates(
    docs: DataFrame,
    method: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row from each group found by `near_duplicate_groups`, preserving all columns.

    The row with the smallest id is kept (nulls last). Ties are broken by text digest, then by the other columns.
    Rows whose text has no words are only deduplicated when both id and text are identical.
    """
    clustered = _cluster_texts(
        docs.select(*alias_columns(id=F.col(id_column), text=F.col(text_column))),
        method,
    )
    key_column = unique_column_name(docs, "key")
    flag_column = unique_column_name(docs, "is_first")
    canonical = first_per_key(
        clustered, ["root"], [F.asc_nulls_last("first_id"), "digest"]
    )
    canonical = canonical.select(
        _row_key("digest", "first_id").alias(key_column), F.lit(True).alias(flag_column)
    )

    tiebreaker = F.struct(
        *(
            f"`{name.replace('`', '``')}`"
            for name in docs.columns
            if name != text_column
        )
    )
    keyed = docs.withColumn(key_column, _row_key(_digest(text_column), id_column))
    deduplicated = first_per_key(keyed, [key_column], [tiebreaker.cast("string")])
    should_keep = F.col(flag_column).isNotNull() | ~null_to_empty(text_column).rlike(
        WORD_PATTERN
    )
    return (
        deduplicated.join(canonical, key_column, "left")
        .filter(should_keep)
        .drop(key_column, flag_column)
    )
