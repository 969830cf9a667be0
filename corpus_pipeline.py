"""From raw documents to training tokens in five stages.

``STAGES`` lists them in order.  Each takes ``(spark, docs, sf_dir)``, works on
all documents that the stage before kept, and returns a DataFrame; all but the
last return the columns of ``documents``.  ``run`` stores every stage's result
on the cluster's shared folder, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chequered.llm import byte_bpe, exact_dedup, language_id, mixing, near_dedup
from chequered.session import new_work_dir

# A text must have this share of its n-grams in common with some learned language.
LEAST_COVERAGE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and those that resemble no language learned from ``lang``."""
    found = language_id.language("text", language_id.learn(docs), spark)
    return docs.where((found["lang_pred"] != language_id.UNKNOWN) & (found["coverage"] >= LEAST_COVERAGE))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of least doc_id of every text, and one of rows that repeat."""
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    index = exact_dedup.DigestIndex(spark, new_work_dir(spark, "digest-index"), buckets, id_type)
    marked = exact_dedup.deduplicate(docs, index)
    kept = _without_dropped(docs, marked, "text_sha256", F.lower(F.hex(exact_dedup.text_digest("text"))))
    return kept.dropDuplicates(["doc_id", "text"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every class of near-duplicates."""
    return _without_dropped(docs, near_dedup.near_duplicates(docs), "text_md5", F.md5(F.coalesce("text", F.lit(""))))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of smaller languages until all reach their targets; none is dropped."""
    classifier = mixing.learn_domains(docs.withColumn("domain", F.col("lang")))
    mixture = mixing.fit_mixture(mixing.measure_documents(docs, classifier), classifier, least_rate=1.0)
    return mixing.repeat_by_rate(docs, mixture)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, with a digest of what they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    both = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)
    return both.select("doc_id", "ids", F.size("ids").alias("n_tokens"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("language ID", keep_known_languages),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix_languages),
    ("byte-level BPE", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns the last one's stored result."""
    root = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _without_dropped(docs: DataFrame, marked: DataFrame, digest: str, digest_of_text: Column) -> DataFrame:
    """Documents without those that ``marked`` drops, each row by its own id and text."""
    dropped = marked.where(~F.col("kept")).select(F.col("doc_id").alias("__id"), F.col(digest).alias("__digest"))
    same = docs["doc_id"].eqNullSafe(F.col("__id")) & (digest_of_text == F.col("__digest"))
    return docs.join(dropped, same, "left_anti")
