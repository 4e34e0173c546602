"""The corpus jobs: each takes (spark, source_dir) and reads whole tables.

``source_dir`` holds ``documents``, ``benchmark``, ``labels``, ``pages`` and
``conversations`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthlake.llm import chosen_path, decontaminate, licences, mixing, quality, rules, simhash, substrings, toxicity, warc
from healthlake.llm.common import saved, scratch_path


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def mix_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words the weighted mix takes of every document."""
    sizes = saved(mixing.sized(_table(spark, source_dir, "documents")), "mix-sizes")
    return mixing.mix(sizes)


def scan_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licences named in every document."""
    return licences.scan_licences(_table(spark, source_dir, "documents"))


def judge_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text counts and the quality verdict of every document."""
    return rules.judge_quality(_table(spark, source_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(_table(spark, source_dir, "documents").select("doc_id", "text"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def similar_document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group of every document by the similarity of its shingles, and whether it is the one to keep."""
    groups = chosen_path.similar_documents(_table(spark, source_dir, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def find_benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document repeat benchmark passages, and of which items."""
    found = decontaminate.find_contamination(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"),
    )


def _learnable(labels: DataFrame, buckets: int, held_out: int) -> DataFrame:
    """Labels outside the held-out fold."""
    return labels.where(_fold(buckets) != held_out)


def _fold(buckets: int):
    """Fold of a document by a checksum of its id; rows without id are in fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % buckets, F.lit(0))


def score_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, learned outside the held-out third."""
    docs, labels = _table(spark, source_dir, "documents"), _table(spark, source_dir, "labels")
    model = spark.sparkContext.broadcast(quality.train_quality(docs, _learnable(labels, 3, 1)))
    scored = docs.select("doc_id", (_fold(3) == 1).alias("held_out"), quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def score_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document, learned outside the held-out quarter, and the sentences that offend."""
    docs, labels = _table(spark, source_dir, "documents"), _table(spark, source_dir, "labels")
    model = spark.sparkContext.broadcast(toxicity.train_toxicity(docs, _learnable(labels, 4, 2)))
    judged = docs.select("doc_id", (_fold(4) == 2).alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("judged"))
    return judged.select("doc_id", "held_out", "judged.score", (F.col("judged.score") >= 0.3).cast("int").alias("predicted"), "judged.sentences")


def remove_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the passages that repeat earlier ones, and where they stood."""
    cleaned = substrings.without_repeats(_table(spark, source_dir, "documents"))
    return cleaned.select("doc.doc_id", "new.text", "new.removed", F.length("doc.text").cast("long").alias("original_chars"))


def archive_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archives all pages as WARC files and lists the records as read back from them."""
    path = scratch_path(spark, "archive")
    warc.write_archive(_table(spark, source_dir, "pages"), path)
    records = warc.read_archive(spark, path)
    page = lambda name: F.regexp_extract(name, "^<urn:page:([^:]+):", 1).try_cast("long")
    revisit = F.col("kind") == "revisit"
    return records.select(
        page(F.col("record_id")).alias("page_id"),
        F.when(revisit, F.col("payload_length").cast("long")).otherwise(F.octet_length("payload")).alias("payload_bytes"),
        F.when(revisit, F.regexp_replace("digest", "^sha1:", "")).otherwise(F.sha1("payload")).alias("payload_digest"),
        F.col("kind").alias("record_type"), page(F.col("refers_to")).alias("refers_to"),
    )
