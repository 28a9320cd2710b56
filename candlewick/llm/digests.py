"""Exact de-duplication against a stored index of text digests.

The index is a Parquet table bucketed and sorted by SHA-256 digest.  A batch of
documents is reduced to one row per digest, anti-joined with the index by a
sort-merge join that reads the index bucket by bucket without moving it, and
only unseen digests are appended.  The index names the document that owns each
text, so repeating an interrupted batch gives the same answer.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.common import written
from candlewick.session import scratch_path

INDEX_BUCKETS = 64

EXACT_COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def text_digest(text: Column | str = "text") -> Column:
    return F.unhex(F.sha2(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), 256))


def open_index(spark: SparkSession, path: str, buckets: int = INDEX_BUCKETS) -> str:
    """Register the digest index stored at ``path`` (empty when new) and return its table name.

    ``buckets`` belongs to the stored files: open an index with the count it was created with.
    """
    name = "digest_index_" + hashlib.sha256(path.encode()).hexdigest()[:16]
    location = path.replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}'"
    )
    return name


def mark_copies(docs: DataFrame, index: str, buckets: int = INDEX_BUCKETS) -> DataFrame:
    """Decide for every row of ``docs`` (doc_id, text) whether it stays, and extend ``index``.

    Texts are equal when identical byte for byte; a NULL text counts as empty.
    A text already in the index belongs to the document recorded there, so all
    rows of the batch that repeat it go, save that document itself.  Of equal
    new texts the row with the largest doc_id stays.  ``group_size`` counts the
    batch's rows with that text.  Rows that repeat a doc_id and its text share
    one decision; a NULL doc_id stays only if no row of its text has an id.
    Other columns are ignored.  An empty batch gives an empty result.
    """
    spark = docs.sparkSession
    rows = written(docs.select("doc_id", text_digest().alias("digest")), "digests")
    groups = written(
        rows.groupBy("digest").agg(F.max("doc_id").alias("newest"), F.count(F.lit(1)).alias("group_size")),
        "digest-groups",
    )
    seen = spark.table(index)
    unseen = groups.join(seen.select("digest").hint("merge"), "digest", "left_anti")
    unseen.select("digest", F.col("newest").alias("keep_id")).repartition(buckets, "digest").write.insertInto(index)
    spark.catalog.refreshTable(index)
    owners = written(
        groups.join(spark.table(index).hint("merge"), "digest").select("digest", "keep_id", "group_size"),
        "digest-owners",
    )
    return rows.join(owners, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, index: str) -> DataFrame:
    """The rows of ``docs`` that :func:`mark_copies` keeps, each once, with all their columns.

    Of rows that repeat both doc_id and text one stays; rows that share only the
    doc_id are judged by their own texts.  Columns may have any names, and an
    empty table gives no rows.
    """
    marks = mark_copies(docs, index).groupBy("doc_id", "text_sha256").agg(F.first("kept").alias("kept"), F.count(F.lit(1)).alias("rows"))
    others = written(marks.where("NOT kept OR rows > 1"), "copies")
    repeated = written(others.where("kept"), "repeated-rows")

    def same(marked: DataFrame) -> Column:
        text = F.sha2(F.coalesce(docs["text"], F.lit("")), 256)
        return docs["doc_id"].eqNullSafe(marked["doc_id"]) & (text == marked["text_sha256"])

    # A merge join moves every text once; a broadcast of the copies would grow with the corpus.
    single = docs.join(others.hint("merge"), same(others), "left_anti")
    return single.unionByName(docs.join(repeated, same(repeated), "left_semi").dropDuplicates(["doc_id", "text"]))


def new_index(spark: SparkSession) -> str:
    """An empty index of its own in the shared checkpoint folder, for a run that starts afresh."""
    return open_index(spark, scratch_path(spark, "digest-index"))
