"""The corpus pipeline and the helpers of its stages, on made-up documents."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from candlewick.llm import digests, mixing
from candlewick.session import scratch_path
from tests.llm.test_documents import ENGLISH, GERMAN, prose

SCHEMA = "doc_id long, text string, lang string, source string, times string, rows string"


@pytest.fixture(scope="module")
def tables(spark):
    """Texts of two languages with exact copies, near copies, a repeated row, and texts without letters."""
    texts = [(prose(i, 120, GERMAN if i % 2 else ENGLISH), "de" if i % 2 else "en") for i in range(40)]
    near = texts[4][0] + " end"
    texts += [texts[2], texts[2], (near, "en"), (None, None), ("", "en"), ("123 456", None)]
    rows = [(i, text, lang, "ab"[i % 2] if i % 5 else None, "x", "y") for i, (text, lang) in enumerate(texts)]
    folder = scratch_path(spark, "tables")
    spark.createDataFrame([*rows, rows[7]], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return folder


def test_each_stage_keeps_what_it_should(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    known = corpus_pipeline.known_language(spark, docs, tables)
    assert {r.doc_id for r in known.collect()} == set(range(43))
    single = corpus_pipeline.without_copies(spark, known, tables)
    assert sorted(r.doc_id for r in single.collect()) == sorted(set(range(43)) - {2, 40})
    distinct = corpus_pipeline.without_near_copies(spark, single, tables)
    assert sorted(r.doc_id for r in distinct.collect()) == sorted(set(range(42)) - {2, 40})
    assert distinct.columns == docs.columns


def test_all_stages_pack_every_document_that_stays(spark, tables):
    rows = corpus_pipeline.run(spark, tables).collect()
    assert {r.doc_id for r in rows} <= set(range(42)) - {2, 40}
    assert len({r.doc_id for r in rows}) > 30


def test_copies_go_by_text_where_ids_repeat(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, "a"), (None, "c"), (None, "c")], "doc_id long, text string")
    kept = digests.drop_copies(docs, digests.new_index(spark)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, "c"), (1, "b"), (2, "a")]


def test_texts_move_once_when_copies_are_dropped(spark):
    docs = spark.range(400).selectExpr("id AS doc_id", "concat('text ', id % 300) AS text")
    docs.write.parquet(path := scratch_path(spark, "texts"))
    kept = digests.drop_copies(spark.read.parquet(path), digests.new_index(spark))
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") == 1
    assert sorted(r.doc_id for r in kept.collect()) == list(range(100, 400))


def test_mix_repeats_rows_whatever_their_columns_are_called(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").dropDuplicates(["doc_id"])
    used = {r.doc_id: r.taken // r.size for r in mixing.mix_sources(docs).where("taken > 0").collect()}
    counts = {r.doc_id: r.n for r in mixing.repeat_by_mix(docs).groupBy("doc_id", "times").agg(F.count("*").alias("n")).collect()}
    assert counts == used


def test_mix_leaves_texts_where_they_are(spark):
    """Texts too large to be sent to every task; sources that are used once, twice and in part, and one without a name."""
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "repeat(concat('w', id, ' '), 10 + id % 90) AS text", "element_at(array('a', 'b', 'c', null), int(1 + id % 4)) AS source"
    )
    docs.write.parquet(path := scratch_path(spark, "texts"))
    docs = spark.read.parquet(path)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    try:
        repeated = mixing.repeat_by_mix(docs)
        plan = repeated._jdf.queryExecution().executedPlan().toString()
        counts = {r.doc_id: r["count"] for r in repeated.groupBy("doc_id").count().collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert counts == {r.doc_id: r.taken // r.size for r in mixing.mix_sources(docs).where("taken > 0").collect()}
