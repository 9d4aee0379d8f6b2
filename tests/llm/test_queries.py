"""End-to-end tests for the named queries and the corpus pipeline, run against data directories."""

import random
import zlib

import duckdb
import pytest
from pyspark.sql.functions import avg, expr, lit

import corpus_pipeline
from tests.compare import assert_tables_equal, collect_column, collect_dicts
from tests.llm.corpus import collect_sorted_by_id, junk, prose, write_data_dir
from txrisk.llm import bpe, queries
from txrisk.sources.tables import table_path
from txrisk.storage import materialize

QUERIES = (
    queries.quality_verdicts,
    queries.formatted_conversations,
    queries.nearest_embeddings,
    queries.quality_scores,
    queries.document_languages,
    queries.language_model_scores,
    queries.near_copy_groups,
    queries.toxicity_scores,
    queries.source_mix,
    queries.token_digests,
    corpus_pipeline.run,
)
CLEAN_DOC_IDS = range(20, 100)


def small_corpus() -> tuple[list[dict], list[dict]]:
    """Return document and label rows for a small corpus of junk and clean texts.

    Ids from 100 on are unlabelled edge cases: duplicates, an unknown script, and null or empty texts.
    """
    rng = random.Random(1)
    langs = [("aa", "bb")[doc_id % 2] for doc_id in range(100)]
    texts = [
        prose(rng, lang) if doc_id in CLEAN_DOC_IDS else junk(rng, lang)
        for doc_id, lang in enumerate(langs)
    ]
    texts += [texts[20], texts[21] + " Kalo mi.", prose(rng, "cc"), None, ""]
    docs = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": lang,
            "source": rng.choice(["hot", "hot", "other", None]),
        }
        for doc_id, (text, lang) in enumerate(zip(texts, langs + [None] * 5))
    ]
    return docs, [
        {"doc_id": doc_id, "quality": int(doc_id in CLEAN_DOC_IDS), "toxic": 0}
        for doc_id in range(100)
    ]


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_data_dir(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("query", "table", "is_right", "least"),
    [
        (
            queries.quality_verdicts,
            "labels",
            "base_failed OR int(kept) = quality",
            0.97,
        ),
        (queries.quality_scores, "labels", "predicted = quality", 0.97),
        (queries.document_languages, "documents", "lang_pred = lang", 0.98),
        (queries.toxicity_scores, "labels", "predicted = toxic", 0.93),
        (queries.language_model_scores, "documents", "score > base_score", 0.9),
    ],
)
def test_held_out_accuracy_on_sample_tables(
    spark, sample_dir, query, table, is_right, least
):
    held_out_df = (
        query(spark, sample_dir)
        .where("held_out")
        .join(queries.read(spark, sample_dir, table), "doc_id")
    )
    assert held_out_df.agg(avg(expr(is_right).cast("int"))).first()[0] >= least


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_verdicts,
        queries.quality_scores,
        queries.toxicity_scores,
        queries.document_languages,
    ],
)
def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory, query):
    docs, labels = small_corpus()
    baseline = collect_sorted_by_id(
        query(spark, write_data_dir(tmp_path_factory.mktemp("before"), docs, labels))
    )
    for doc, label in zip(docs, labels):
        checksum = zlib.crc32(str(doc["doc_id"]).encode())
        if checksum % 4 == 2:
            label.update(quality=1 - label["quality"], toxic=1)
        if checksum % 5 == 0:
            doc["lang"] = "zz"
    assert (
        collect_sorted_by_id(
            query(spark, write_data_dir(tmp_path_factory.mktemp("after"), docs, labels))
        )
        == baseline
    )


def test_near_duplicate_groups_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{table_path(sample_dir, 'documents')}'"
        )
        expected = connection.sql(queries.NEAR_COPY_GROUPS_SQL).to_arrow_table()
    assert_tables_equal(queries.near_copy_groups(spark, sample_dir), expected)


@pytest.mark.parametrize("query", [queries.formatted_conversations, queries.source_mix])
def test_chat_formatting_and_mixing_use_no_python_udfs(
    spark, sample_dir, capsys, query
):
    query(spark, sample_dir).explain()
    plan = capsys.readouterr().out
    assert "Exchange" in plan and not any(
        keyword in plan for keyword in ("Python", "Pandas", "Arrow", "RDD")
    )


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, tmp_path):
    data_dir = write_data_dir(tmp_path, *small_corpus())
    docs = queries.read(spark, data_dir, "documents").withColumns(
        {"score": lit("old"), "copy": lit("old")}
    )
    stage_dfs = [docs.union(docs.where("doc_id = 30"))]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))

    (
        _,
        high_quality_ids,
        known_language_ids,
        deduplicated_ids,
        mixed_ids,
        tokenised_ids,
    ) = (collect_column(df, "doc_id") for df in stage_dfs)
    assert high_quality_ids == sorted([*CLEAN_DOC_IDS, 30, 100, 101, 102])
    assert known_language_ids == high_quality_ids[:-1] and deduplicated_ids == list(
        CLEAN_DOC_IDS
    )
    assert (
        set(mixed_ids) < set(CLEAN_DOC_IDS)
        and len(mixed_ids) > len(set(mixed_ids))
        and tokenised_ids == mixed_ids
    )
    assert all(df.dtypes == docs.dtypes for df in stage_dfs[:-1])

    decoded_df = bpe.decode_texts(
        corpus_pipeline.run(spark, data_dir), queries.load_tokenizer()
    )
    rows = collect_dicts(decoded_df.join(docs.select("doc_id", "text"), "doc_id"))
    assert sorted(row["doc_id"] for row in rows) == mixed_ids and all(
        row["decoded"] == row["text"] for row in rows
    )
