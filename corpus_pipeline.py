"""From raw documents to token ids: rules, near-duplicates, benchmark leaks, personal data, encoding.

Each stage takes the documents that the one before it kept.  A stage's result
is written to the shared folder before the next one reads it, so a lost
executor costs at most the stage at work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.llm import decontamination, personal_data, piece_encoding, quality_ledger, simhash_dedup
from chainlens.llm.components import written
from chainlens.llm.queries import read_corpus


def quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that meet the full quality policy."""
    return quality_ledger.accepted(docs, "web-1")


def with_text_key(docs: DataFrame) -> DataFrame:
    """The documents as one column each (row), beside doc_id, text and a hash of the text (key).

    Rows are told apart by id and text, so repeated, clashing and missing ids
    do no harm, and columns of any name may come along.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    return docs.select(row, "doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("key"))


def near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: that of least id, NULL last, ties by text.

    Of several equal rows one stays.
    """
    rows = with_text_key(docs)
    groups = simhash_dedup.group_near_duplicates(rows.select(F.col("key").alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias("key"), F.col("component_id").alias("group")).distinct()
    copies = rows.groupBy("doc_id", "key").agg(F.count("*").alias("copies"))
    chosen = copies.join(groups, "key").groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key", "copies")).alias("first"))
    chosen = written(chosen.select(F.col("first.doc_id").alias("id"), F.col("first.key").alias("chosen"), "first.copies"), "chosen")
    kept = rows.join(chosen, (F.col("key") == F.col("chosen")) & F.col("doc_id").eqNullSafe(F.col("id")))
    once = kept.where("copies > 1").dropDuplicates(["doc_id", "key"])
    return kept.where("copies = 1").select("row.*").unionByName(once.select("row.*"))


def benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without passages of the benchmark, whatever their ids."""
    rows = with_text_key(docs)
    leaks = decontamination.find_items(rows.select(F.col("key").alias("doc_id"), "text"), read_corpus(spark, source_dir, "benchmark"))
    return rows.join(leaks.select(F.col("doc_id").alias("key")).distinct(), "key", "left_anti").select("row.*")


def personal_spans(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with marks in place of personal data and their length brought up to date."""
    rows = with_text_key(docs)
    found = personal_data.find_personal_data(rows.select(F.col("key").alias("doc_id"), "text"))
    found = found.select(F.col("text_key").alias("key"), F.array_sort(F.concat("base", "more")).alias("spans"))
    marked = rows.join(found.where(F.size("spans") > 0).dropDuplicates(["key"]), "key", "left")
    text = F.when(F.col("spans").isNotNull(), personal_data.masked(F.col("text"), F.col("spans"))).otherwise(F.col("text"))
    length = F.when(F.col("spans").isNotNull(), F.length("new_text").cast("long")).otherwise(F.col("row.n_chars"))
    changed = {"text": F.col("new_text"), "n_chars": length}
    return marked.withColumn("new_text", text).select(*[changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def encoding(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of each document; the model lies in the folder that TOKENIZER_DIR names."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_encoding.encode_and_decode(docs, model).select("doc_id", "ids")


STAGES = [
    ("quality rules", quality),
    ("near-duplicates", near_duplicates),
    ("benchmark leaks", benchmark_leaks),
    ("personal data", personal_spans),
    ("encoding", encoding),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of ``source_dir``: doc_id and ids of those that stay."""
    docs = read_corpus(spark, source_dir)
    for _, stage in STAGES:
        docs = written(stage(spark, docs, source_dir), "pipeline")
    return docs
