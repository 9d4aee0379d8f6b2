"""Approximate nearest neighbour search by cosine similarity, using an LSH forest.

Each tree hashes a vector to a long bit string, one bit per random hyperplane, and stores the hashes sorted. A
query descends to its longest matching prefix, then ascends all trees in lockstep, scoring the candidates
(Bawa, Condie and Ganesan, "LSH Forest"). It stops once a vector closer than its k-th best would have been found
with the target probability, so recall holds without data-specific tuning (Aumüller et al., "PUFFINN").
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from txrisk.llm.arrays import concat_ranges, tally
from txrisk.llm.tasks import prepare_session

# The remaining bits of each 64-bit entry hold the tree index.
HASH_BITS = 48


@dataclass(frozen=True)
class ForestConfig:
    """LSH forest settings. Each true neighbour is found with probability at least `recall`; 1 gives exact search.

    Each task indexes about `shard_rows` vectors and handles about as many queries.
    """

    trees: int = 128
    recall: float = 0.96
    shard_rows: int = 32_768
    seed: int = 0


def _to_scaled_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to a float64 matrix, scaling each row by a power of two to avoid overflow without rounding."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


class LSHForest:
    """An index that stores the sorted hashes of all trees in one array, along with the row index of each hash."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, config: ForestConfig):
        self._ids = ids
        self._vectors = vectors
        self._plan = config
        self._lengths = np.linalg.norm(vectors, axis=1)
        self._planes = np.random.default_rng(config.seed).standard_normal(
            (config.trees, vectors.shape[1], HASH_BITS)
        )
        hashes = self.hash_strings(vectors)
        self._rows = np.argsort(hashes, axis=1).astype(np.int32).ravel()
        hashes.sort(axis=1)
        self._strings = hashes.ravel()

    def hash_strings(self, vectors: np.ndarray) -> np.ndarray:
        """Return one hash per tree and vector: the tree index followed by a sign bit for each hyperplane."""
        bit_values = 2.0 ** np.arange(HASH_BITS)
        hashes = np.empty((len(self._planes), len(vectors)), np.int64)
        for tree, planes in enumerate(self._planes):
            hashes[tree] = ((vectors @ planes > 0) @ bit_values).astype(
                np.int64
            ) | tree << HASH_BITS
        return hashes

    def _descend(self, query_hashes: np.ndarray) -> tuple[np.ndarray, int]:
        """Return the query's insertion point in each tree and the length of its longest common prefix with any entry."""
        positions = np.searchsorted(self._strings, query_hashes)
        differing_bits = (
            self._strings.take([positions - 1, positions], mode="clip") ^ query_hashes
        )
        return positions, HASH_BITS - int(differing_bits.min()).bit_length()

    def _may_stop(self, cosine: float, depth: int) -> bool:
        collision_prob = 1 - math.acos(min(max(cosine, -1), 1)) / math.pi
        return (1 - collision_prob**depth) ** self._plan.trees < 1 - self._plan.recall

    def search(
        self, query: np.ndarray, query_hashes: np.ndarray, own_id: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and cosine similarities of the `k` approximate nearest neighbours, excluding `own_id`."""
        low, max_depth = self._descend(query_hashes)
        high = low
        seen = self._ids == own_id
        query_norm = np.linalg.norm(query)
        ids, cosines = np.empty(0, np.int64), np.empty(0)
        for depth in range(max_depth, -1, -1):
            prefixes = query_hashes >> (HASH_BITS - depth) << (HASH_BITS - depth)
            next_low, next_high = np.searchsorted(
                self._strings, [prefixes, prefixes + 2 ** (HASH_BITS - depth)]
            )
            candidates = self._rows[
                concat_ranges(
                    np.append(next_low, high),
                    np.append(low - next_low, next_high - high),
                )
            ]
            low, high, (new_rows, _) = (
                next_low,
                next_high,
                tally(candidates[~seen[candidates]]),
            )
            seen[new_rows] = True
            scores = np.einsum("ij,j->i", self._vectors[new_rows], query) / (
                self._lengths[new_rows] * query_norm
            )
            meets_cutoff = scores >= (cosines[-1] if len(cosines) == k else -np.inf)
            ids = np.append(ids, self._ids[new_rows[meets_cutoff]])
            cosines = np.append(cosines, scores[meets_cutoff])
            top_k = np.lexsort((ids, -cosines))[:k]
            ids, cosines = ids[top_k], cosines[top_k]
            if len(cosines) == k and self._may_stop(cosines[-1], depth):
                break
        return ids, cosines


def _search_shard(
    k: int, config: ForestConfig, vectors: pa.Table, queries: pa.Table
) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(vectors) and len(queries):
        forest = LSHForest(
            vectors["id"].to_numpy(), _to_scaled_matrix(vectors["vector"]), config
        )
        query_matrix = _to_scaled_matrix(queries["vector"])
        for query_id, query, query_hashes in zip(
            queries["id"].to_numpy(), query_matrix, forest.hash_strings(query_matrix).T
        ):
            ids, cosines = forest.search(query, query_hashes, query_id, k)
            results.append((np.full(len(ids), query_id), ids, cosines))
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _select_valid_vectors(rows: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    valid_df = rows.filter(
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return valid_df.groupBy(col("vec_id").cast("long").alias("id")).agg(
        F.min("embedding").alias("vector")
    )


def _hash_bucket(count: int) -> Column:
    return pmod(xxhash64("id"), lit(count)).cast("int")


def _explode_buckets(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    config: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Return each query's `k` approximate nearest `vectors`: `query_id`, one-based `rank`, `vec_id` and cosine `score`.

    Both inputs need `vec_id` and `embedding`; other columns are not read. Vectors are hash-partitioned into shards
    by id, so many identical vectors do not cause skew, and every block of queries is searched against every shard.

    A query never matches its own id, and ties are broken by the smaller id. Rows with a null id are ignored, as are
    vectors that are null, empty, all zeros or contain a null or non-finite value. Vectors of different dimensions
    are not compared. Rows are deduplicated by id, keeping the vector that sorts first.
    """
    num_shards, num_blocks = (
        max(1, math.ceil(df.count() / config.shard_rows)) for df in (vectors, queries)
    )
    dimension = size("vector").alias("length")
    index_df = _select_valid_vectors(vectors).select(
        "*",
        dimension,
        _hash_bucket(num_shards).alias("shard"),
        _explode_buckets(num_blocks).alias("block"),
    )
    query_df = _select_valid_vectors(queries).select(
        "*",
        dimension,
        _explode_buckets(num_shards).alias("shard"),
        _hash_bucket(num_blocks).alias("block"),
    )

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(k, config, shard, block)

    prepare_session(vectors.sparkSession)
    cogrouped = index_df.groupBy("length", "shard", "block").cogroup(
        query_df.groupBy("length", "shard", "block")
    )
    candidates_df = cogrouped.applyInArrow(
        search, "query_id long, vec_id long, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def measure_recall(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    config: ForestConfig = ForestConfig(),
) -> float:
    """Return recall@`k` against an exact brute-force search, or 1 if there are no true neighbours."""
    exact_df = find_nearest_neighbours(
        vectors,
        queries,
        k,
        ForestConfig(trees=1, recall=1, shard_rows=config.shard_rows),
    )
    approx_df = find_nearest_neighbours(vectors, queries, k, config).select(
        "query_id", "vec_id", lit(1).alias("hit")
    )
    hits, total = (
        exact_df.join(approx_df, ["query_id", "vec_id"], "left")
        .agg(F.count("hit"), F.count("*"))
        .first()
    )
    return hits / total if total else 1.0
