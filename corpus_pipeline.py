"""Pipeline that turns raw documents into a shuffled, tokenised training mix.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage takes the session, the previous stage's output and the data directory, whose `documents` and `labels`
tables are used to train the classifiers. Every stage except the last preserves its input columns, including
any extra ones. All stages accept empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from txrisk.llm import bpe, jaccard, language, line_quality, mixing, queries
from txrisk.session import build_session
from txrisk.storage import ScratchTable


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with less than 70% good-quality lines, and those with null, empty or blank text."""
    return line_quality.filter_by_quality(docs, queries.fit_quality_crf(spark, sf_dir))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match no trained language profile better than chance."""
    return language.filter_by_language(
        docs, queries.fit_language_profiles(spark, sf_dir)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest id per group. Rows with no id or no words are kept."""
    return jaccard.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample so that each source's share is proportional to the square root of its size. Null counts as a source."""
    return mixing.mix_sources(docs, numbered=False)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and `n_tokens`. Null or empty text yields no tokens."""
    return (
        bpe.encode_texts(docs, queries.load_tokenizer())
        .withColumn("n_tokens", size("token_ids"))
        .drop("text")
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_known_languages),
    ("ngram_jaccard_join", drop_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`. Each is written as Parquet below `spark.checkpoint.dir` and read again."""
    (_, first_stage), *remaining_stages = STAGES
    table = ScratchTable(
        first_stage(spark, queries.read(spark, sf_dir, "documents"), sf_dir)
    )
    for _, stage in remaining_stages:
        table = table.replaced_by(stage(spark, table.rows, sf_dir))
    return table.rows


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a shuffled, tokenised training mix."
    )
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the tokenised documents")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
