"""Near-duplicate embedding detection using multiprobe cross-polytope LSH, verified in double precision.

Identical vectors are deduplicated before the search. In a skewed bucket, vectors within half the threshold angle
of the bucket's leader form a clique by the triangle inequality, so their pairs are counted without being
enumerated. The remaining pairs are compared in bounded-size tiles, which emit a count and one edge per vector
rather than every pair. Work and row counts stay linear even if a third of all vectors are near-duplicates of one.

For non-skewed buckets, only a 32-byte sketch of each vector is shuffled at first. The full vector is shuffled only
if its sketch finds a candidate match, and only once across all buckets where it has the same candidates.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerwatch.functions import alias_columns
from tellerwatch.llm import groups
from tellerwatch.llm.batches import append_columns, map_tiles
from tellerwatch.llm.cross_polytope import (
    CrossPolytopeLSH,
    max_hamming_distance,
    padded_width,
)
from tellerwatch.llm.groups import local_connected_components
from tellerwatch.llm.staging import staging_folder
from tellerwatch.llm.words import mix_uint64
from tellerwatch.operators.skew import broadcast_if_small, aggregate_for_skew_join
from tellerwatch.storage.workspace import materialize

_COMPONENTS_PER_CHUNK = 2**17
_ROUNDING_MARGIN = 1e-9
# Fraction of the false-negative budget (1 - recall) allocated to sketch filtering; the hash tables get the rest.
_SKETCH_MISS_FRACTION = 0.01


@dataclass(frozen=True)
class CosineSearch:
    """Similarity threshold and LSH tuning parameters for a cosine search.

    Each hash table is sized to hold about `bucket_rows` vectors per bucket. The number of tables is chosen so that
    a pair exactly at `threshold` is found with probability `recall`, regardless of the number of vectors.
    """

    threshold: float = 0.9
    recall: float = 0.999
    probes: int = 3
    bucket_rows: int = 64
    tile_rows: int = 512
    seed: int = 1

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")

    @property
    def sketch_miss(self) -> float:
        """The probability that sketch filtering rejects a pair exactly at the threshold."""
        return _SKETCH_MISS_FRACTION * (1 - self.recall)

    def hashers(self, counts: Mapping[int, int]) -> dict[int, CrossPolytopeLSH]:
        """Build an LSH hasher for each padded width, given the vector count per dimension."""
        counts_by_width = Counter()
        for dimension, count in counts.items():
            counts_by_width[padded_width(dimension)] += count
        return {
            width: self._hasher(width, count)
            for width, count in counts_by_width.items()
        }

    def _hasher(self, width: int, count: int) -> CrossPolytopeLSH:
        bits = math.ceil(math.log2(self.probes * max(count / self.bucket_rows, 2)))
        recall = self.recall + self.sketch_miss
        return CrossPolytopeLSH.reaching(
            recall, self.threshold, width, bits, self.probes, self.seed
        )


def _is_finite_nonzero(vector_column: str) -> Column:
    is_finite = F.forall(
        vector_column, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    return is_finite & F.exists(vector_column, lambda value: value != 0)


def _digest(column: str) -> Column:
    """Hash a valid vector to a 128-bit join key, to avoid shuffling and sorting the vector itself."""
    return F.when(
        _is_finite_nonzero(column),
        F.concat_ws(" ", F.xxhash64(column), F.xxhash64(F.size(column), column)),
    )


def _group_by_dimension(vectors: pa.ListArray) -> list[np.ndarray]:
    dimensions = pc.list_value_length(vectors).to_numpy()
    return [
        np.flatnonzero(dimensions == dimension) for dimension in np.unique(dimensions)
    ]


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack same-dimension vectors as doubles, scaling each by a power of two so that squaring cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def _with_buckets(
    nodes: DataFrame, hashers: Mapping[int, CrossPolytopeLSH]
) -> DataFrame:
    def hash_chunks(chunks: Iterator[pa.ListArray]) -> Iterator[list[pa.Array]]:
        for vectors in chunks:
            buckets = [None] * len(vectors)
            sketches = [None] * len(vectors)
            for indices in _group_by_dimension(vectors):
                matrix = _to_scaled_matrix(vectors.take(indices))
                hasher = hashers[padded_width(matrix.shape[1])]
                for idx, keys, sketch in zip(
                    indices, hasher.buckets(matrix), hasher.sketches(matrix)
                ):
                    buckets[idx], sketches[idx] = keys.ravel(), sketch.tobytes()
            yield [
                pa.array(buckets, pa.list_(pa.int64())),
                pa.array(sketches, pa.binary()),
            ]

    return append_columns(
        nodes,
        F.col("vector"),
        "buckets array<long>, sketch binary",
        hash_chunks,
        _COMPONENTS_PER_CHUNK,
    )


def _find_cliques(
    hashed: DataFrame, skewed_members: DataFrame, threshold: float
) -> DataFrame:
    """Return each `node` within half the threshold angle of the `leader` of its largest skewed bucket."""
    node_leaders = skewed_members.groupBy("node").agg(
        F.max(F.struct("rows", "leader"))["leader"].alias("leader")
    )
    pairs = hashed.join(node_leaders, "node").join(
        hashed.selectExpr("node AS leader", "vector AS other"), "leader"
    )

    @F.arrow_udf("double")
    def cosine(vectors: pa.Array, leader_vectors: pa.Array) -> pa.Array:
        cosines = np.empty(len(vectors))
        for indices in _group_by_dimension(vectors):
            left = _to_scaled_matrix(vectors.take(indices))
            right = _to_scaled_matrix(leader_vectors.take(indices))
            cosines[indices] = (
                np.vecdot(left, right)
                / np.linalg.norm(left, axis=1)
                / np.linalg.norm(right, axis=1)
            )
        return pa.array(cosines)

    half_angle_cosine = math.sqrt((1 + threshold) / 2) + _ROUNDING_MARGIN
    return pairs.filter(cosine("vector", "other") >= half_angle_cosine).select(
        "node", "leader", "copies"
    )


def _screen_candidates(most_bits: int, tile: pa.RecordBatch) -> Iterator[tuple]:
    """Yield (node, root, candidate set hash, bucket) for each vector with candidate matches in the bucket."""
    sketches = np.frombuffer(b"".join(tile["sketch"].to_pylist()), np.uint64).reshape(
        len(tile), -1
    )
    hamming_distances = sum(
        np.bitwise_count(word[:, None] ^ word).astype(np.int16) for word in sketches.T
    )
    nodes = tile["node"].to_numpy()
    roots = tile["root"].to_numpy()
    is_candidate = (hamming_distances <= most_bits) & (roots[:, None] != roots)
    if len(indices := np.flatnonzero(is_candidate.any(axis=1))):
        candidate_hashes = (
            is_candidate[indices] @ mix_uint64(~nodes.view(np.uint64))
        ).view(np.int64)
        yield from np.column_stack(
            [
                nodes[indices],
                roots[indices],
                candidate_hashes,
                tile["tile"].to_numpy()[indices],
            ]
        ).tolist()


def _assign_tiles(
    hashed: DataFrame,
    skewed_buckets: DataFrame,
    skewed_members: DataFrame,
    roots: DataFrame,
    search: CosineSearch,
) -> DataFrame:
    """Assign vectors to comparison tiles, splitting skewed buckets.

    A non-skewed bucket is a single tile. Both sides hold the vectors that may first share a bucket with one of
    their candidates there.
    """
    sketches = groups.with_roots(hashed.select("node", "sketch", "buckets"), roots)
    bucket_members = sketches.select(
        "node", "root", "sketch", F.explode("buckets").alias("bucket")
    )
    tiles = bucket_members.join(skewed_buckets, "bucket", "anti").withColumnRenamed(
        "bucket", "tile"
    )
    screen = partial(
        _screen_candidates, max_hamming_distance(search.threshold, search.sketch_miss)
    )
    candidates = map_tiles(
        tiles, screen, "node long, root long, partners long, bucket long"
    )
    first_buckets = (
        candidates.groupBy("node", "root", "partners")
        .agg(F.min("bucket").alias("bucket"))
        .drop("partners")
    )
    tile_columns = {
        "tile": F.col("bucket"),
        "rank": F.col("root"),
        "is_left": F.lit(True),
        "is_right": F.lit(True),
    }
    skewed_tiles = groups.assign_cross_group_tiles(
        groups.with_roots(skewed_members.select("node", "bucket"), roots),
        search.tile_rows,
    )
    return (
        first_buckets.withColumns(tile_columns).unionByName(skewed_tiles).drop("root")
    )


def _filter_first_shared_bucket(
    bucket: int, keys: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate pairs across buckets by dropping those that also share a bucket with a lower key."""
    for table in range(keys.shape[1]):
        left_keys = keys[left, table, :, None]
        right_keys = keys[right, table, None, :]
        shares_lower_bucket = ((left_keys == right_keys) & (left_keys < bucket)).any(
            axis=(1, 2)
        )
        left = left[~shares_lower_bucket]
        right = right[~shares_lower_bucket]
    return left, right


def _verify_candidates(search: CosineSearch, tile: pa.RecordBatch) -> Iterator[tuple]:
    """Yield (node, smallest connected node, linked row count) for each vector with edges no other tile counts."""
    vectors = _to_scaled_matrix(tile["vector"])
    nodes = tile["node"].to_numpy()
    ranks = tile["rank"].to_numpy()
    left_idx = np.flatnonzero(tile["is_left"])
    right_idx = np.flatnonzero(tile["is_right"])
    norms = np.linalg.norm(vectors, axis=1)
    is_similar = (
        vectors[left_idx]
        @ vectors[right_idx].T
        / np.outer(norms[left_idx], norms[right_idx])
        >= search.threshold
    )
    row, column = np.nonzero(is_similar & (ranks[left_idx, None] < ranks[right_idx]))
    if not len(row):
        return
    keys = tile["buckets"].flatten().to_numpy().reshape(len(tile), -1, search.probes)
    left, right = _filter_first_shared_bucket(
        tile["bucket"][0].as_py(), keys, left_idx[row], right_idx[column]
    )
    copies = tile["copies"].to_numpy()
    link_counts = np.bincount(left, copies[right], len(tile)) + np.bincount(
        right, copies[left], len(tile)
    )
    root_by_node = dict(
        zip(
            *(
                column.tolist()
                for column in local_connected_components(nodes[left], nodes[right])
            )
        )
    )
    for node, count in zip(nodes.tolist(), link_counts.tolist()):
        if count:
            yield node, root_by_node[node], int(count)


def _find_edges(hashed: DataFrame, search: CosineSearch, folder: str) -> DataFrame:
    """Return (`node`, `other`) edges within each component. A node's `links` sum to its number of linked rows."""
    bucket_members = hashed.select("node", F.explode("buckets").alias("bucket"))
    bucket_sizes = bucket_members.groupBy("bucket").agg(
        *alias_columns(rows=F.count("*"), leader=F.min("node"))
    )
    skewed_buckets = broadcast_if_small(
        materialize(
            bucket_sizes.filter(F.col("rows") > search.tile_rows), f"{folder}/crowded"
        )
    )
    skewed_members = materialize(
        bucket_members.join(skewed_buckets, "bucket"), f"{folder}/crowds"
    )
    cliques = materialize(
        _find_cliques(hashed, skewed_members, search.threshold), f"{folder}/cliques"
    )

    # A vector's root identifies its clique, or the vector itself if it is not in one.
    roots = broadcast_if_small(cliques.selectExpr("node", "-1 - leader AS root"))
    tiles = _assign_tiles(hashed, skewed_buckets, skewed_members, roots, search).join(
        hashed.drop("sketch"), "node"
    )
    verified_edges = map_tiles(
        tiles, partial(_verify_candidates, search), "node long, other long, links long"
    )
    sized_cliques = cliques.join(
        aggregate_for_skew_join(cliques, ["leader"], {"everyone": F.sum("copies")}),
        "leader",
    )
    clique_edges = sized_cliques.selectExpr(
        "node", "leader AS other", "everyone - copies AS links"
    )
    return (
        verified_edges.unionByName(clique_edges)
        .groupBy("node", "other")
        .agg(F.sum("links").alias("links"))
    )


def near_duplicate_groups(
    vectors: DataFrame,
    search: CosineSearch = CosineSearch(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Group near-duplicate vectors, returning each row's id, `n_links`, `component_id` and `kept`.

    Two vectors are linked only if their double-precision cosine similarity is at least the threshold. `n_links`
    counts a row's links to other rows, and `component_id` is the smallest id in its connected component.

    Null, empty and zero vectors, and those with a null or non-finite element, are never linked. Neither are
    vectors of different dimensions. Duplicate rows are preserved and linked to each other. `kept` is true if the
    id equals the `component_id`, which is null only if every id in the component is null. Other columns are
    ignored, and empty input returns an empty DataFrame.
    """
    rows = vectors.select(
        *alias_columns(
            id=F.col(id_column),
            vector=F.col(vector_column),
            digest=_digest(vector_column),
        )
    )
    with staging_folder(rows.sparkSession, "embeddings") as folder:
        valid_rows = rows.filter(_is_finite_nonzero("vector"))
        nodes = materialize(
            groups.distinct_nodes(valid_rows, ["digest", "vector"]), f"{folder}/nodes"
        )
        hashers = search.hashers(
            dict(nodes.groupBy(F.size("vector")).count().collect())
        )
        hashed = materialize(
            _with_buckets(nodes.select("node", "copies", "vector"), hashers),
            f"{folder}/hashed",
        )
        edges = materialize(_find_edges(hashed, search, folder), f"{folder}/links")
        roots = groups.find_roots(
            edges.filter("node <> other").select("node", "other"), f"{folder}/groups"
        )
        nodes_with_counts = nodes.join(
            edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        n_links = "copies - 1 + coalesce(links, 0) AS n_links"
        components = materialize(
            groups.with_component_ids(nodes_with_counts, roots).selectExpr(
                "digest", "component_id", n_links
            )
        )
    return groups.select_component_membership(
        rows.join(components, "digest", "left"), id_column, "n_links"
    )
