"""Exact Jaccard similarity self-join on word shingles, returning connected components or document pairs.

1. Compute the document frequency of each shingle. Most documents have too many unique shingles to match any
   other and are pruned. The rest keep only their shared shingles.
2. Deduplicate identical shingle sets, keeping one representative for each.
3. Bucket the representatives by their prefix signatures (see `prefixes`).
4. Verify each one against its bucket's pivot (the most typical set), which links near duplicates in linear time.
5. Verify the pairs in each bucket that are still in different groups, so that no match is missed. A set is first
   compared with the union of a cluster's shingles, and with its members only if that bound allows a match.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    max_by,
    struct,
    xxhash64,
)

from txrisk.llm.arrays import (
    to_list_array,
    factorize,
    group_sums,
    mix64,
    lengths_to_offsets,
    owners,
    pack_binary,
    concat_ranges,
    tally,
    window_hashes,
)
from txrisk.llm.prefixes import PrefixScheme
from txrisk.llm.word_blocks import Block, BlockLayout, WordBlocks
from txrisk.operators.components import connected_components
from txrisk.operators.skew import SaltedFrame
from txrisk.storage import ScratchTable, materialize

_SETS = (
    "doc_id long, size long, fingerprint binary, shared array<long>, widths array<byte>"
)
_AS_OTHER = "struct(doc_id, size, reach, group) AS other"
# A group with at least this many members in a bucket is treated as a cluster (the `crowd` column):
# one check against the whole cluster is cheaper than one check per member.
_CROWD = 8

type _Step = Callable[[DataFrame], DataFrame]


def _shingle_sets(
    block: Block, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's distinct shingles and its distinct (document, shingle) index pairs in ascending order."""
    lengths = np.where(block.lengths > 0, np.maximum(block.lengths, width), 0)
    padded = np.zeros(lengths.sum(), np.uint64)
    padded[concat_ranges(lengths_to_offsets(lengths)[:-1], block.lengths)] = block.words
    starts, hashes = window_hashes(padded, lengths, width)
    shingles, shingle_idx = factorize(hashes)
    pairs, _ = tally(owners(lengths)[starts] << 32 | shingle_idx)
    return shingles, pairs >> 32, pairs & 0xFFFFFFFF


def _count_document_frequencies(
    width: int, block: Block
) -> tuple[np.ndarray, np.ndarray]:
    shingles, _, shingle_idx = _shingle_sets(block, width)
    return shingles, np.bincount(shingle_idx)


def _describe_sets(
    width: int, scheme: PrefixScheme, block: Block, totals: list[np.ndarray]
) -> pa.Table:
    """Return each document's set `size`, plus a `fingerprint` and the `shared` shingles for match candidates."""
    shingles, doc_idx, shingle_idx = _shingle_sets(block, width)
    doc_freq = totals[0][shingle_idx]
    num_docs = len(block.lengths)
    sizes = np.bincount(doc_idx, minlength=num_docs)
    is_candidate = np.bincount(
        doc_idx[doc_freq == 1], minlength=num_docs
    ) <= scheme.may_miss(sizes)
    is_candidate &= (sizes > 0) & block.doc_ids.is_valid().to_numpy(
        zero_copy_only=False
    )
    sums = np.column_stack(
        [
            group_sums(hashes[shingle_idx], sizes)
            for hashes in (mix64(shingles), mix64(~shingles))
        ]
    )

    shared_idx = np.flatnonzero(is_candidate[doc_idx] & (doc_freq > 1))
    shared_idx = shared_idx[np.lexsort((doc_freq[shared_idx], doc_idx[shared_idx]))]
    lengths = np.bincount(doc_idx[shared_idx], minlength=num_docs)
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "size": sizes,
            "fingerprint": pc.if_else(
                is_candidate, pack_binary(sums.ravel(), np.full(num_docs, 2)), None
            ),
            "shared": to_list_array(
                shingles[shingle_idx[shared_idx]].view(np.int64), lengths
            ),
            "widths": to_list_array(scheme.widths(doc_freq[shared_idx]), lengths),
        }
    )


def _find_representatives(sets: DataFrame) -> DataFrame:
    """Map each candidate `doc_id` to its `representative`, the smallest id with an identical shingle set."""
    candidates = sets.filter(col("fingerprint").isNotNull()).select(
        "doc_id", "fingerprint"
    )
    representatives = candidates.groupBy("fingerprint").agg(
        F.min("doc_id").alias("representative")
    )
    return SaltedFrame(candidates, ["fingerprint"], "doc_id").join(representatives)


def _build_signature_index(sets: DataFrame, scheme: PrefixScheme) -> DataFrame:
    def generate_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_signatures = [
                scheme.signatures(
                    size, shared.values.to_numpy(), widths.values.to_numpy()
                )
                for size, shared, widths in zip(
                    batch["size"].to_pylist(), batch["shared"], batch["widths"]
                )
            ]
            signatures, reaches = zip(*doc_signatures)
            repeated_docs = batch.select(["doc_id", "size"]).take(
                owners(list(map(len, signatures)))
            )
            columns = [
                *repeated_docs.columns,
                np.concatenate(signatures),
                np.concatenate(reaches),
            ]
            yield pa.record_batch(columns, ["doc_id", "size", "signature", "reach"])

    return sets.mapInArrow(
        generate_entries, "doc_id long, size long, signature long, reach long"
    )


def _build_buckets(index: DataFrame) -> DataFrame:
    """Return the members of each `bucket` that pass the size filter, along with the bucket's `pivot`.

    Similar documents share many signatures, so signatures with identical members are merged into one bucket.
    The pivot has the largest `reach` (maximum size of a matching set) relative to its own size, because it has
    the fewest rarer shingles. Ties are broken by hash.
    """
    members_hash = struct(
        *(
            bit_xor(xxhash64(lit(seed), "doc_id")).alias(f"hash_{seed}")
            for seed in range(2)
        )
    )
    pivot_score = expr(
        "shiftleft(reach * 1024 div (reach + size), 48) + shiftrightunsigned(xxhash64(doc_id), 16)"
    )
    signature_stats = index.groupBy("signature").agg(
        members_hash.alias("bucket"),
        count("*").alias("members"),
        F.min("size").alias("smallest"),
        F.max("reach").alias("farthest"),
        max_by("doc_id", pivot_score).alias("pivot"),
    )
    entries = SaltedFrame(index, ["signature"], "doc_id").join(
        signature_stats.filter("members > 1")
    )
    reachable = entries.filter("reach >= smallest AND size <= farthest")
    return reachable.groupBy("bucket", "members", "pivot", "doc_id", "size").agg(
        F.max("reach").alias("reach")
    )


def _verified(pairs: DataFrame, sets: DataFrame, scheme: PrefixScheme) -> DataFrame:
    """Return the (`doc_id`, `other`) pairs that meet the Jaccard threshold, with their `similarity`."""
    left = SaltedFrame(pairs, ["doc_id"], "other").join(
        sets.select("doc_id", "size", "shared")
    )
    right = sets.selectExpr(
        "doc_id AS other", "size AS other_size", "shared AS other_shared"
    )
    joined = SaltedFrame(left, ["other"], "doc_id", like=pairs).join(right)
    # Wrap the intersection in a generator so it is computed once rather than re-evaluated by the filter.
    with_overlap = joined.withColumn(
        "common", explode(array(F.size(array_intersect("shared", "other_shared"))))
    )
    intersection = col("common").cast("long")
    union = col("size") + col("other_size") - col("common")
    numerator, denominator = scheme.threshold.as_integer_ratio()
    similar = with_overlap.filter(denominator * intersection >= numerator * union)
    return similar.select("doc_id", "other", (intersection / union).alias("similarity"))


def _with_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    joined = rows.join(groups.withColumnRenamed("member", "doc_id"), "doc_id", "left")
    return joined.withColumn("group", coalesce("hub", "doc_id")).drop("hub")


def _find_multi_group_buckets(members: DataFrame) -> DataFrame:
    """Return the `members` of buckets that contain more than one group.

    `count` is the size of the member's group within the bucket. `outside` is true for all but the largest group.
    """
    group_sizes = members.groupBy("bucket", "group").count()
    # Break ties by group id so the result is deterministic across task retries.
    largest = F.max(struct("count", "group"))["group"].alias("largest")
    bucket_stats = group_sizes.groupBy("bucket").agg(
        largest, count("*").alias("groups")
    )
    group_stats = SaltedFrame(group_sizes, ["bucket"], "group", like=members).join(
        bucket_stats.filter("groups > 1")
    )
    joined = SaltedFrame(members, ["bucket", "group"], "doc_id").join(group_stats)
    return joined.selectExpr(
        "bucket",
        "doc_id",
        "size",
        "reach",
        "group",
        "count",
        "group != largest AS outside",
    )


def _filter_reachable_pairs(candidates: DataFrame) -> DataFrame:
    pairs = candidates.filter("size <= other.reach AND other.size <= reach")
    return pairs.selectExpr(
        "greatest(doc_id, other.doc_id) AS doc_id",
        "least(doc_id, other.doc_id) AS other",
    )


def _find_cross_group_pairs(members: DataFrame) -> DataFrame:
    """Return candidate pairs of `members` that share a bucket and could still merge two groups."""
    joined = SaltedFrame(members, ["bucket"], "doc_id").join(
        members.selectExpr("bucket", _AS_OTHER)
    )
    return _filter_reachable_pairs(joined.filter("group < other.group"))


def _shingles_by_cluster(
    rows: DataFrame, sets: DataFrame, checkpoint: _Step
) -> DataFrame:
    """Explode each distinct (`doc_id`, `crowd`) pair in `rows` into one row per shared `shingle`."""
    with_sets = SaltedFrame(
        checkpoint(rows.select("doc_id", "crowd").distinct()), ["doc_id"], "crowd"
    ).join(sets)
    return with_sets.select("doc_id", "crowd", explode("shared").alias("shingle"))


def _tighten_reach(
    probes: DataFrame,
    members: DataFrame,
    sets: DataFrame,
    scheme: PrefixScheme,
    checkpoint: _Step,
) -> DataFrame:
    """Tighten and filter each probe's `reach` using its overlap with the union of the cluster members' shingles."""
    probed_members = SaltedFrame(members, ["bucket", "crowd"], "doc_id").join(
        probes.select("bucket", "crowd").distinct()
    )
    cluster_shingles = checkpoint(
        _shingles_by_cluster(probed_members, sets, checkpoint).drop("doc_id").distinct()
    )
    matches = SaltedFrame(
        _shingles_by_cluster(probes, sets, checkpoint), ["crowd", "shingle"], "doc_id"
    ).join(cluster_shingles)
    overlaps = matches.groupBy("doc_id", "crowd").agg(count("*").alias("common"))
    numerator, denominator = scheme.threshold.as_integer_ratio()
    reach = least(
        "reach", expr(f"common * {numerator + denominator} div {numerator} - size")
    )
    return (
        probes.join(overlaps, ["doc_id", "crowd"])
        .withColumn("reach", reach)
        .filter("reach >= smallest")
    )


def _find_cluster_pairs(
    members: DataFrame, sets: DataFrame, scheme: PrefixScheme, checkpoint: _Step
) -> DataFrame:
    """Return candidate pairs that could merge a cluster with a smaller group, skipping pairs within a cluster."""
    cluster_members = members.filter(col("count") >= _CROWD).withColumnRenamed(
        "group", "crowd"
    )
    clusters = cluster_members.groupBy("bucket", "crowd").agg(
        count("*").alias("heads"),
        F.min("size").alias("smallest"),
        F.max("reach").alias("farthest"),
    )
    joined = SaltedFrame(members.filter("outside"), ["bucket"], "doc_id").join(clusters)
    from_smaller_groups = joined.filter(
        "count < heads OR (count = heads AND group < crowd)"
    )
    probes = checkpoint(
        from_smaller_groups.filter("reach >= smallest AND size <= farthest")
    )
    if not probes.isEmpty():
        probes = checkpoint(
            _tighten_reach(probes, cluster_members, sets, scheme, checkpoint)
        )
    probe_side = probes.selectExpr("bucket", "crowd", _AS_OTHER)
    return _filter_reachable_pairs(
        SaltedFrame(cluster_members, ["bucket", "crowd"], "doc_id").join(probe_side)
    )


@contextmanager
def _materialiser() -> Iterator[_Step]:
    """Yield a function that materialises a DataFrame into a scratch table, which lasts until the context exits."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(ScratchTable(rows))


def _materialise_shingle_sets(
    docs: DataFrame, width: int, scheme: PrefixScheme, layout: BlockLayout
) -> ScratchTable:
    with WordBlocks(docs, lit(True), layout) as blocks:
        frequencies = blocks.count(partial(_count_document_frequencies, width))
        return blocks.apply(
            partial(_describe_sets, width, scheme), [frequencies], _SETS
        )


def _generate_candidates(
    sets: DataFrame, scheme: PrefixScheme, checkpoint: _Step
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the document-to-representative mapping, the representatives' shingle sets, and their buckets."""
    copies = checkpoint(_find_representatives(sets))
    key_columns = ["doc_id", "fingerprint"]
    representatives = sets.join(
        copies.filter("doc_id = representative"), key_columns, "left_semi"
    )
    distinct_sets = checkpoint(representatives.dropDuplicates(key_columns))
    with ScratchTable(_build_signature_index(distinct_sets, scheme)) as index:
        return (
            copies.select("doc_id", "representative"),
            distinct_sets,
            checkpoint(_build_buckets(index)),
        )


def find_similar_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    scheme: PrefixScheme = PrefixScheme(),
    layout: BlockLayout = BlockLayout(),
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the smallest id in the connected component) for each row.

    A document's shingles are its distinct n-grams of `shingle_words` words, with ASCII letters lowercased; a
    shorter text is a single shingle. Two documents are linked if their Jaccard similarity is greater than or
    equal to the scheme's threshold. Texts without words match nothing, and rows with a null id get a null
    component. Rows with the same id share a component. Other columns are not read.
    """
    with (
        _materialise_shingle_sets(docs, shingle_words, scheme, layout) as sets,
        _materialiser() as checkpoint,
    ):
        copies, distinct_sets, buckets = _generate_candidates(sets, scheme, checkpoint)

        def verify_pairs(pairs: DataFrame) -> DataFrame:
            return _verified(checkpoint(pairs.distinct()), distinct_sets, scheme).drop(
                "similarity"
            )

        non_pivots = buckets.filter("doc_id != pivot")
        groups = connected_components(
            verify_pairs(non_pivots.selectExpr("doc_id", "pivot AS other"))
        )
        unresolved = checkpoint(
            _find_multi_group_buckets(
                checkpoint(_with_group(non_pivots.filter("members > 2"), groups))
            )
        )
        small_group_pairs = _find_cross_group_pairs(
            unresolved.filter(col("count") < _CROWD)
        )
        remaining_pairs = small_group_pairs.union(
            _find_cluster_pairs(unresolved, distinct_sets, scheme, checkpoint)
        )
        groups = connected_components(
            groups.union(verify_pairs(remaining_pairs)).union(copies)
        )
        grouped = _with_group(sets.select("doc_id", "size"), groups)
        return materialize(grouped.toDF("doc_id", "n_shingles", "component_id"))


class SimilarityJoinResult(NamedTuple):
    """Similar pairs of distinct shingle sets (`links`) and exact duplicates of their representatives (`copies`).

    `links` has `doc_id`, `other` (the smaller id) and `similarity`. `copies` has `doc_id` and `representative`.
    """

    links: DataFrame
    copies: DataFrame


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    scheme: PrefixScheme = PrefixScheme(),
    layout: BlockLayout = BlockLayout(),
) -> SimilarityJoinResult:
    """Return all similar pairs underlying `find_similar_groups`, with the same edge-case handling.

    Identical sets are not expanded into pairs, but n distinct near duplicates produce up to n (n - 1) / 2 links.
    If only the groups are needed, use `find_similar_groups` to avoid that cost.
    """
    with (
        _materialise_shingle_sets(docs, shingle_words, scheme, layout) as sets,
        _materialiser() as checkpoint,
    ):
        copies, distinct_sets, buckets = _generate_candidates(sets, scheme, checkpoint)
        ungrouped = buckets.selectExpr(
            "bucket", "doc_id", "size", "reach", "doc_id AS group"
        )
        links = _verified(
            checkpoint(_find_cross_group_pairs(ungrouped).distinct()),
            distinct_sets,
            scheme,
        )
        return SimilarityJoinResult(
            materialize(links),
            materialize(copies.filter("doc_id != representative").distinct()),
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, scheme: PrefixScheme = PrefixScheme()
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each group found by `find_similar_groups`.

    If several rows share that id, the one whose text sorts first is kept. Rows with a null id or without words
    are all kept.
    """
    retained_ids = (
        find_similar_groups(docs, shingle_words, scheme)
        .filter("doc_id = component_id")
        .select("doc_id")
    )
    rows = docs.select("doc_id", struct("*").alias("row")).join(
        retained_ids, "doc_id", "left_semi"
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    return (
        rows.withColumn("place", row_number)
        .filter("place = 1")
        .select("row.*")
        .union(docs.filter("doc_id IS NULL"))
    )
