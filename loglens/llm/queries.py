"""Corpus jobs over a folder of tables; each returns one row per document unless it says otherwise."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.decontaminate import benchmark_overlap
from loglens.llm.fill_in_middle import fill_in_middle, restore_documents
from loglens.llm.host_rules import apply_host_rules
from loglens.llm.language import fit_language_model, identify_language
from loglens.llm.licenses import scan_licenses
from loglens.llm.line_dedup import repeated_lines
from loglens.llm.line_quality import fit_quality_model, score_quality
from loglens.llm.mixture import mix_sources
from loglens.llm.near_dedup import near_duplicate_groups
from loglens.llm.passages import remove_repeated_passages
from loglens.llm.toxicity import fit_toxicity_model, score_toxicity
from loglens.sources.files import read_table


def _fold(folds: int) -> Column:
    """Which of so many parts a document belongs to, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in benchmark items, and in which."""
    found = benchmark_overlap(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts of each document, and whether it and its source pass."""
    return apply_host_rules(read_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which near-duplicate group each document belongs to, and which document of the group stays."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix of all sources."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def repeated_line_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of each document that repeat an earlier line; documents without any are absent."""
    return (repeated_lines(read_table(spark, data_dir, "documents")).groupBy("doc_id")
            .agg(F.count("*").alias("n_removed"), F.array_sort(F.collect_set("line_no")).alias("line_numbers")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs.where(_fold(3) != 1))
    return identify_language(docs, model).select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score", "rejected")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(docs, read_table(spark, data_dir, "labels").where(_fold(5) != 0))
    return score_toxicity(docs, model).select("doc_id", (_fold(5) == 0).alias("held_out"), "score",
                                              (F.col("score") >= 0.5).cast("int").alias("predicted"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices in each document, with coverage and place."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select("doc_id", F.size("licenses").alias("n_licenses"), "licenses")


def repeated_passage_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of each document stand in passages that occur earlier, and a checksum of the rest."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                          F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def fill_in_middle_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is cut for fill-in-the-middle training, with checksums of the result and of the text restored from it."""
    restored = restore_documents(fill_in_middle(read_table(spark, data_dir, "documents")))
    return restored.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model(docs, read_table(spark, data_dir, "labels").where(_fold(4) != 2))
    return score_quality(docs, model).select("doc_id", (_fold(4) == 2).alias("held_out"), "score",
                                             (F.col("score") >= 0.7).cast("int").alias("predicted"))
