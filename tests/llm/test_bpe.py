"""Test byte-pair encoding against a naive merge implementation and the `tokenizers` library."""

import itertools
import os
import random
import struct
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    write_data_dir,
)
from txrisk.llm import bpe, queries
from txrisk.llm.merges import MergeTable


@pytest.fixture(scope="module")
def codec() -> bpe.BytePairCodec:
    return queries.load_tokenizer()


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    )


def reference_token_ids(
    tokenizer: Tokenizer, texts: list[str | None]
) -> list[list[int]]:
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def reference_merge(piece: bytes, merges: list[tuple[bytes, bytes]]) -> list[bytes]:
    tokens = [bytes([byte]) for byte in piece]
    while candidates := [
        (merges.index(pair), pos)
        for pos, pair in enumerate(itertools.pairwise(tokens))
        if pair in merges
    ]:
        _, pos = min(candidates)
        tokens[pos : pos + 2] = [tokens[pos] + tokens[pos + 1]]
    return tokens


@pytest.mark.parametrize("seed", range(20))
def test_merge_table_encoding_matches_reference(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 25:
        pair = rng.choice(tokens[: rng.randint(2, 12)]), rng.choice(
            tokens[: rng.randint(2, 12)]
        )
        if b"".join(pair) not in tokens:
            merges.append(pair)
            tokens.append(b"".join(pair))
    table = MergeTable(merges)
    for _ in range(100):
        piece = bytes(rng.choices(b"ab", (seed + 1, 5), k=rng.randint(1, 40)))
        assert [
            table.spellings[token] for token in table.encode([piece], [0])[0]
        ] == reference_merge(piece, merges)


def test_edge_case_token_ids_match_library(codec, library):
    rng = random.Random(1)
    fragments = [
        *"'''stmdlrve  \n\t \x85\x1cS1²!-中é́😀",
        "'re",
        "'ll",
        " the",
        "<|endoftext|>",
        "<|endof",
        "text|>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(20_000)
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        library, texts
    )


def test_pretokenisation_matches_library_for_every_character(codec, library):
    characters = [
        chr(code_point)
        for code_point in range(0x34000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(f"{character}'s " for character in batch)
        for batch in itertools.batched(characters, 5000)
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        library, texts
    )


def test_edge_case_and_duplicate_texts_round_trip(spark, codec, library):
    docs = create_documents_df(spark, EDGE_CASE_TEXTS * 2).withColumns(
        {"token_ids": lit("old"), "decoded": lit(0)}
    )
    actual = collect_sorted_by_id(
        bpe.decode_texts(bpe.encode_texts(docs, codec), codec)
    )
    assert [row["token_ids"] for row in actual] == reference_token_ids(
        library, EDGE_CASE_TEXTS
    ) * 2
    assert all(row["decoded"] == (row["text"] or "") for row in actual)
    assert codec.encode(pa.array(["", None])).to_pylist() == [[], []]


def test_decoding_arbitrary_ids_matches_library(codec, library):
    rng = random.Random(2)
    id_lists = [
        [rng.randrange(rng.choice([256, 50_300])) for _ in range(rng.randrange(9))]
        for _ in range(2000)
    ]
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert bpe.decode(
        codec.spellings, pa.array([*id_lists, None, [None, -1]])
    ).to_pylist() == [*expected, "", ""]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BytePairCodec.from_file(
            Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_plan_encodes_texts_once_when_token_ids_are_reused(
    spark, codec, sample_dir, capsys
):
    round_trip_df = bpe.decode_texts(
        bpe.encode_texts(create_documents_df(spark, ["a"]), codec), codec
    )
    for df in (queries.token_digests(spark, sample_dir), round_trip_df):
        df.explain()
        assert capsys.readouterr().out.count("of_texts(") == 1


def test_digests_match_library_token_ids_and_source_texts(
    spark, library, sample_dir, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            row["text"]
            for row in collect_sorted_by_id(
                queries.read(spark, sample_dir, "documents")
            )[:100]
        ),
    ]
    data_dir = write_data_dir(
        tmp_path,
        [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)],
    )
    expected = [
        (
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            sha256((text or "").encode()).hexdigest(),
        )
        for text, ids in zip(texts, reference_token_ids(library, texts))
    ]
    assert [
        tuple(row.values())[1:]
        for row in collect_sorted_by_id(queries.token_digests(spark, data_dir))
    ] == expected
