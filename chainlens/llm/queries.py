"""Corpus jobs over a folder of source tables: each reads its table, applies one operator and returns its digest."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.llm import (
    decontamination,
    ngram_model,
    personal_data,
    piece_encoding,
    quality_ledger,
    simhash_dedup,
    suffix_array_dedup,
    suffix_tree_dedup,
    token_alignment,
    url_filters,
)
from chainlens.sources.tables import table_path


def read_corpus(spark: SparkSession, source_dir: str, table: str = "documents") -> DataFrame:
    """Reads a corpus table; tasks on this machine import the package from where it lies now."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).parents[2]))
    return spark.read.parquet(table_path(source_dir, table))


def passage_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, the words left when 13-word passages of earlier documents are removed."""
    kept = suffix_tree_dedup.remove_repeated_passages(read_corpus(spark, source_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def byte_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, the bytes left when 100-byte strings that stand earlier are removed."""
    kept = suffix_array_dedup.remove_repeated_bytes(read_corpus(spark, source_dir))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def piece_round_trip(spark: SparkSession, source_dir: str, model_file: str | None = None) -> DataFrame:
    """Per document, the number and digest of its SentencePiece ids and the digest of the text decoded from them.

    ``model_file`` defaults to the BPE model in the folder that TOKENIZER_DIR names.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = piece_encoding.encode_and_decode(read_corpus(spark, source_dir), model_file)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, its SimHash fingerprint and the least id among its near-duplicates."""
    grouped = simhash_dedup.group_near_duplicates(read_corpus(spark, source_dir))
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, its measurements and whether it passes the basic and the full quality policy."""
    entries = quality_ledger.ledger(read_corpus(spark, source_dir))
    return entries.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_ledger.passes(F.col("failed"), "base-1")).alias("base_failed"),
        quality_ledger.passes(F.col("failed"), "web-1").alias("kept"),
        "failed",
    )


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per page, its host, path and whether the URL rules allow it, under this or another address."""
    return url_filters.judge_pages(read_corpus(spark, source_dir, "pages"))


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, counts and places of its personal data."""
    found = personal_data.find_personal_data(read_corpus(spark, source_dir))

    def of_kind(kind: int) -> Column:
        return F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long")

    counts = [of_kind(kind).alias(f"n_{name}") for kind, (name, *_) in enumerate(personal_data.KINDS)]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(personal_data.listed(F.col("base")), 256).alias("base_sha256"),
        personal_data.listed(F.array_sort(F.concat("base", "more"))).alias("spans"),
    )


def held_out_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, its probability under a model of six sevenths of the corpus, chosen by the id's checksum."""
    documents = read_corpus(spark, source_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    model = ngram_model.fit(documents.where(~held_out))
    scored = ngram_model.score(documents, model)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.words.total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the fewest edits for each."""
    found = decontamination.find_items(read_corpus(spark, source_dir), read_corpus(spark, source_dir, "benchmark"))
    return found.select("doc_id", "item_id", "edits", "stop")


def aligned_tokens(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document, how its tokens under two public tokenizers line up and how common the pairings are.

    ``tokenizer_dir`` defaults to the folder that TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = token_alignment.align_tokens(read_corpus(spark, source_dir), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.select("doc_id", *token_alignment.FIGURES, digest.alias("groups_sha256"))
