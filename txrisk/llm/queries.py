"""Queries that run the operators with production parameters on the tables in a data directory.

The directory contains `documents` (doc_id, text, lang, source), `labels` (doc_id, quality, toxic; each 0 or 1),
`embeddings` (vec_id, embedding) and `conversations` (conv_id, turn, role, text) as `NAME.parquet`. Rows marked
`held_out` are excluded from training, so their results show model performance on unseen text.
"""

import os
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from txrisk.llm import (
    backoff,
    bpe,
    chat,
    jaccard,
    language,
    line_quality,
    mixing,
    neighbours,
    quality_rules,
    toxicity,
)
from txrisk.llm.arrays import to_struct_array
from txrisk.llm.training import in_fold
from txrisk.sources.tables import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
TOXICITY_THRESHOLD = 0.3

# Held-out folds, as (fold index, number of folds).
_LABEL_FOLD = (2, 4)
_LANGUAGE_FOLD = (0, 5)
_MODEL_FOLD = (2, 7)


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "documents").select("doc_id", "text")


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    return (
        read(spark, data_dir, "labels")
        .filter(~in_fold(*_LABEL_FOLD))
        .select("doc_id", col(label_col).alias("label"))
    )


def _is_held_out(fold: tuple[int, int]) -> Column:
    return in_fold(*fold).alias("held_out")


def _predict_label(threshold: float) -> Column:
    return (col("score") >= threshold).cast("int").alias("predicted")


def fit_quality_crf(spark: SparkSession, data_dir: str) -> line_quality.LineField:
    return line_quality.fit_crf(
        _read_texts(spark, data_dir), _read_training_labels(spark, data_dir, "quality")
    )


def fit_language_profiles(
    spark: SparkSession, data_dir: str
) -> language.LanguageProfiles:
    return language.fit_profiles(
        read(spark, data_dir, "documents").filter(~in_fold(*_LANGUAGE_FOLD))
    )


def load_tokenizer(tokenizer_dir: str | None = None) -> bpe.BytePairCodec:
    """Load the 50,000-merge tokenizer from `tokenizer_dir`, defaulting to the TOKENIZER_DIR environment variable."""
    return bpe.BytePairCodec.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts and whether it passes the heuristic rules and the n-gram classifier."""
    texts_df = _read_texts(spark, data_dir)
    model = quality_rules.fit_regression(
        texts_df, _read_training_labels(spark, data_dir, "quality")
    )
    return quality_rules.apply_rules(texts_df, model).select(
        "doc_id",
        *quality_rules.COUNT_COLUMNS,
        "base_failed",
        "kept",
        "probability",
        "grade",
        _is_held_out(_LABEL_FOLD)
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the stored conversations with the chat template, including the spans to train on."""
    return chat.format_conversations(
        chat.events_from_turns(read(spark, data_dir, "conversations"))
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours by cosine similarity for each vector whose id is divisible by 50."""
    vectors_df = read(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors_df, vectors_df.filter(col("vec_id") % 50 == 0), k=5
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of each document that the line-level CRF rates as good; `predicted` is 1 at 0.7 or above."""
    scored_df = line_quality.score_quality(
        _read_texts(spark, data_dir), fit_quality_crf(spark, data_dir)
    )
    return scored_df.select(
        "doc_id",
        _is_held_out(_LABEL_FOLD),
        "score",
        _predict_label(line_quality.QUALITY_THRESHOLD),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its cosine similarity to that language's profile."""
    predictions_df = language.identify_language(
        _read_texts(spark, data_dir), fit_language_profiles(spark, data_dir)
    )
    return predictions_df.select(
        "doc_id", _is_held_out(_LANGUAGE_FOLD), "lang_pred", "score"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a word trigram model of the corpus and a unigram baseline."""
    scored_df = backoff.score_texts(
        _read_texts(spark, data_dir), train=~in_fold(*_MODEL_FOLD)
    )
    return scored_df.select(
        "doc_id",
        _is_held_out(_MODEL_FOLD),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs whose five-word shingles have Jaccard similarity >= 0.8."""
    return jaccard.find_similar_groups(_read_texts(spark, data_dir))


NEAR_COPY_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n >= 80 * (x.n_shingles + y.n_shingles - n)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document contains an abusive clause; `predicted` is 1 at 0.3 or above."""
    texts_df = _read_texts(spark, data_dir)
    scored_df = toxicity.score_toxicity(
        texts_df,
        toxicity.fit_lexicon(texts_df, _read_training_labels(spark, data_dir, "toxic")),
    )
    return scored_df.select(
        "doc_id",
        _is_held_out(_LABEL_FOLD),
        "score",
        _predict_label(TOXICITY_THRESHOLD),
        "n_clauses",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a shuffled, corpus-sized mix with each source's share proportional to the square root of its size."""
    return mixing.mix_sources(read(spark, data_dir, "documents"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and of the decoded text."""
    codec = load_tokenizer()
    vocab = codec.spellings

    @arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def compute_digests(ids: pa.Array) -> pa.Array:
        return to_struct_array(
            n_tokens=ids.value_lengths().cast(pa.int64()),
            ids_sha256=pa.array(
                [sha256(row.values.to_numpy().astype("<u4")).hexdigest() for row in ids]
            ),
            decoded_sha256=pa.array(
                [
                    sha256(text.as_buffer()).hexdigest()
                    for text in bpe.decode(vocab, ids)
                ]
            ),
        )

    digests_df = _read_texts(spark, data_dir).select(
        "doc_id", compute_digests(bpe.token_ids(spark, codec)).alias("digests")
    )
    return digests_df.select("doc_id", "digests.*")
