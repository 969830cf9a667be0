"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest.  A new batch is reduced to
one row per digest, joined against the index by a sort-merge anti-join that
reads the index without a shuffle, and the digests that were missing are
appended.  The first batch to bring a text thus decides which document stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chequered.session import new_work_dir

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_digest(text: str | Column) -> Column:
    """SHA-256 of a text in which every run of ASCII white space is one blank; NULL is empty."""
    text = F.coalesce(text, F.lit(""))
    return F.unhex(F.sha2(F.regexp_replace(text, WHITE_SPACE, " ").cast("binary"), 256))


class DigestIndex:
    """Digests of all texts seen so far, each with the document that stays for it.

    ``path`` is a folder on shared storage.  It may hold an index from earlier
    runs, which then must have been made with the same number of ``buckets``
    and type of id; choose buckets for the size the index is to reach.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int, id_type: str = "bigint"):
        self._spark = spark
        self.table = "digest_index_" + "".join(c if c.isalnum() else "_" for c in path.lower())
        self._layout = (buckets, path)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id {id_type}) "
                  f"USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS "
                  f"LOCATION '{path}'")

    def read(self) -> DataFrame:
        return self._spark.table(self.table)

    def add(self, groups: DataFrame) -> None:
        """Append ``groups`` (digest, keep_id) whose digests the index lacks."""
        buckets, path = self._layout
        missing = groups.join(self.read().hint("merge"), "digest", "left_anti")
        (missing.select("digest", "keep_id").repartition(buckets, "digest")
         .write.bucketBy(buckets, "digest").sortBy("digest").format("parquet")
         .option("path", path).mode("append").saveAsTable(self.table))


def deduplicate(documents: DataFrame, index: DigestIndex) -> DataFrame:
    """Mark the documents whose text is new to ``index``, and add these texts to it.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.
    Returns a row per row: ``doc_id``, ``keep_id`` (the document that stays for
    this text: the least doc_id of the batch that brought it first),
    ``group_size`` (rows of this batch with the text), ``kept`` and
    ``text_sha256``.  NULL counts as an empty text; rows that repeat both
    doc_id and text are all marked alike.
    """
    spark = documents.sparkSession
    work = new_work_dir(spark, "exact-dedup")
    documents.select("doc_id", text_digest("text").alias("digest")).write.parquet(work)
    digests = spark.read.schema(f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, "
                                "digest binary").parquet(work)
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    index.add(groups)
    stays = groups.select("digest", "group_size").join(index.read(), "digest")
    return digests.join(stays, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def deduplicate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the table ``documents`` against an index that starts empty."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return deduplicate(documents, DigestIndex(spark, new_work_dir(spark, "digest-index"), buckets))
