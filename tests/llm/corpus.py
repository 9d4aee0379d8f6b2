"""Helpers for building small test corpora. All languages, texts and insults are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "aa": "ka lo mi nu pe ra si to vu wa".split(),
    "bb": "sch ber ung ein keit ach öl ür zei pf".split(),
    "cc": "жи ло ве ст ра ны ко ду ша ми".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "x",
    "12 345 !?",
    "one two three four",
    "ÀB àb c d \x00 é 😀😀 中文",
    "same line\nsame line\r\n \nsame line\n \n",
    "w" * 70_000,
    "to be or not " * 20_000,
    "a\n" * 30_000,
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text: str | None) -> list[str]:
    return words((text or "").encode().lower().decode())


def prose(rng: random.Random, lang: str = "aa", lines: int = 6) -> str:
    def generate_sentence() -> str:
        random_words = (
            "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
            for _ in range(rng.randint(6, 12))
        )
        return " ".join(random_words).capitalize() + "."

    return "\n".join(
        f"{generate_sentence()} {generate_sentence()}" for _ in range(lines)
    )


def junk(rng: random.Random, lang: str = "aa", lines: int = 6) -> str:
    text = prose(rng, lang, lines)
    return rng.choice(
        [
            text.upper().replace(" ", "!! "),
            text.replace(" ", " | "),
            text.replace(" ", "### "),
        ]
    )


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def labels(spark: SparkSession, values: Iterable[int | None]) -> DataFrame:
    return spark.createDataFrame(list(enumerate(values)), "doc_id long, label int")


def collect_sorted_by_id(df: DataFrame) -> list[dict]:
    return df.toArrow().sort_by("doc_id").to_pylist()


def write_data_dir(
    data_dir: Path, documents: Sequence[dict] = (), labels: Sequence[dict] = ()
) -> str:
    """Write `documents` and `labels` to `data_dir` and return its path. The other tables are written empty."""
    string_type, long_type = pa.string(), pa.int64()
    tables = {
        "documents": (
            documents,
            {
                "doc_id": long_type,
                "text": string_type,
                "lang": string_type,
                "source": string_type,
                "n_chars": long_type,
            },
        ),
        "labels": (
            labels,
            {"doc_id": long_type, "quality": pa.int32(), "toxic": pa.int32()},
        ),
        "embeddings": ((), {"vec_id": long_type, "embedding": pa.list_(pa.float32())}),
        "conversations": (
            (),
            {
                "conv_id": long_type,
                "turn": long_type,
                "role": string_type,
                "text": string_type,
            },
        ),
    }
    for name, (rows, columns) in tables.items():
        pq.write_table(
            pa.Table.from_pylist(list(rows), pa.schema(columns)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
