"""Exact corpus-wide counts, joined back to the documents that need them.

Exploding to one row per n-gram per document would be many times larger than the text. Instead, documents are
stored in blocks of a few megabytes. Each block pre-aggregates its keys and sends the partial counts to the
shard that owns each key. The shard sums them and returns only the totals, in request order.

A hot key therefore costs at most one entry per block, and the number of shards scales with the corpus.
Nothing is broadcast or collected. Words and n-grams are identified by 64-bit hashes.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    inline,
    lit,
    monotonically_increasing_id,
)

from txrisk.llm.arrays import (
    to_list_array,
    factorize,
    pack_binary,
    pack_varints,
    tally,
    unpack_binary,
    unpack_varints,
)
from txrisk.llm.tasks import chunk_slices, prepare_session, sanitise_text
from txrisk.llm.text import TextBatch
from txrisk.storage import ScratchTable

_BLOCK_SCHEMA = "doc_ids array<long>, counted array<boolean>, lengths array<long>, vocabulary binary, words binary, size long"


@dataclass(frozen=True)
class BlockLayout:
    """Sizes that bound task memory: bytes of text per block and approximate number of keys per shard."""

    block_bytes: int = 3 * 2**20
    shard_keys: int = 2**20


@dataclass(frozen=True)
class Block:
    """A batch of whole documents: IDs, flags for inclusion in counts, lengths in words, and flattened word hashes."""

    doc_ids: pa.Array
    counted: np.ndarray
    lengths: np.ndarray
    words: np.ndarray

    @classmethod
    def read(cls, batch: pa.RecordBatch | pa.Table, row: int) -> "Block":
        vocabulary = np.frombuffer(batch["vocabulary"][row].as_buffer(), np.uint64)
        return cls(
            batch["doc_ids"][row].values,
            batch["counted"][row].values.to_numpy(zero_copy_only=False),
            batch["lengths"][row].values.to_numpy(),
            vocabulary[unpack_varints(batch["words"][row : row + 1])],
        )


def _encode_block(docs: pa.RecordBatch) -> pa.RecordBatch:
    texts = TextBatch(pc.ascii_lower(docs["text"]))
    encoded = pa.array(texts.word_hashes).dictionary_encode()
    list_lengths = np.array([len(docs)])
    return pa.record_batch(
        {
            "doc_ids": to_list_array(docs["doc_id"], list_lengths),
            "counted": to_list_array(docs["counted"], list_lengths),
            "lengths": to_list_array(texts.words.counts, list_lengths),
            "vocabulary": [encoded.dictionary.to_numpy().tobytes()],
            "words": pack_varints(encoded.indices.to_numpy(), np.array([len(encoded)])),
            "size": [len(encoded) + len(docs)],
        }
    )


def _sum_shard_counts(asked: pa.Table) -> pa.Table:
    keys, lengths = unpack_binary(asked["keys"], np.uint64)
    _, key_indices = factorize(keys)
    totals = np.bincount(key_indices, unpack_varints(asked["counts"])).astype(np.int64)
    return pa.table(
        {
            "block": asked["block"],
            "shard": asked["shard"],
            "counts": pack_varints(totals[key_indices], lengths),
            "keys_in_shard": np.full(len(asked), np.count_nonzero(totals)),
        }
    )


class WordBlocks:
    """Context manager that stores the ASCII-lowercased words of `docs` in a temporary table of blocks.

    `counted` flags the documents to include when counting only a subset; null is treated as false.
    """

    def __init__(self, docs: DataFrame, counted: Column, layout: BlockLayout):
        def encode_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in chunk_slices(
                    pc.binary_length(batch["text"]), layout.block_bytes
                ):
                    yield _encode_block(batch[chunk])

        prepare_session(docs.sparkSession)
        columns = (
            col("doc_id").cast("long"),
            counted.eqNullSafe(True).alias("counted"),
            sanitise_text().alias("text"),
        )
        blocks = docs.select(*columns).mapInArrow(encode_blocks, _BLOCK_SCHEMA)
        self._tables = [
            ScratchTable(
                blocks.withColumn("block", monotonically_increasing_id()), "zstd"
            )
        ]
        self._blocks = self._tables[0].rows
        self._shards = math.ceil(
            (self._blocks.agg(F.sum("size")).first()[0] or 1) / layout.shard_keys
        )

    def __enter__(self) -> "WordBlocks":
        return self

    def __exit__(self, *_) -> None:
        for table in self._tables:
            table.remove()

    def counted_totals(self) -> tuple[int, int]:
        """Return the number of documents flagged as `counted` and their total word count."""
        documents = self._blocks.select(
            inline(arrays_zip("counted", "lengths"))
        ).filter("counted")
        return tuple(
            documents.agg(F.count("*"), coalesce(F.sum("lengths"), lit(0))).first()
        )

    def count(
        self, count_fn: Callable[[Block], tuple[np.ndarray, np.ndarray]]
    ) -> DataFrame:
        """Sum per-block counts across the corpus, for use with `apply` and `count_distinct_keys`.

        `count_fn` must return a block's distinct key hashes in ascending order, and a count for each.
        """
        num_shards = self._shards

        def emit_partial_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row, block_id in enumerate(batch["block"].to_pylist()):
                    keys, counts = count_fn(Block.read(batch, row))
                    shard_ids, lengths = tally(
                        (((keys >> 32) * num_shards) >> 32).view(np.int64)
                    )
                    payload = {
                        "keys": pack_binary(keys, lengths),
                        "counts": pack_varints(counts, lengths),
                    }
                    yield pa.record_batch(
                        {
                            "block": np.full(len(shard_ids), block_id),
                            "shard": shard_ids,
                            **payload,
                        }
                    )

        by_shard = self._blocks.mapInArrow(
            emit_partial_counts, "block long, shard long, keys binary, counts binary"
        ).groupBy("shard")
        totals = by_shard.applyInArrow(
            _sum_shard_counts,
            "block long, shard long, counts binary, keys_in_shard long",
        )
        self._tables.append(ScratchTable(totals, "zstd"))
        return self._tables[-1].rows

    def apply(
        self,
        func: Callable[[Block, list[np.ndarray]], pa.Table],
        totals: Sequence[DataFrame],
        schema: str,
    ) -> ScratchTable:
        """Apply `func` to each block and the corpus-wide counts of its keys, one array per DataFrame in `totals`."""
        kinds = range(len(totals))

        def apply_to_block(block_table: pa.Table, block_totals: pa.Table) -> pa.Table:
            totals_by_kind = (
                block_totals.filter(pc.equal(block_totals["kind"], kind)).sort_by(
                    "shard"
                )
                for kind in kinds
            )
            return func(
                Block.read(block_table, 0),
                [unpack_varints(table["counts"]) for table in totals_by_kind],
            )

        tagged = (
            totals[kind].select("block", lit(kind).alias("kind"), "shard", "counts")
            for kind in kinds
        )
        cogrouped = self._blocks.groupBy("block").cogroup(
            reduce(DataFrame.union, tagged).groupBy("block")
        )
        return ScratchTable(cogrouped.applyInArrow(apply_to_block, schema))


def count_distinct_keys(totals: DataFrame) -> int:
    """Return the number of distinct keys whose total count is above zero."""
    keys_per_shard = totals.groupBy("shard").agg(F.max("keys_in_shard").alias("keys"))
    return keys_per_shard.agg(F.sum("keys")).first()[0] or 0
