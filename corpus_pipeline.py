"""From raw documents to a training mix: clean, deduplicate, decontaminate and weigh the sources.

Each stage takes (spark, documents, folder of tables) and returns the documents it keeps with the columns
that it was given; the last one adds how many words the mix takes from each. Empty tables give empty results. Texts are
judged apart also where they share an id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.decontaminate import drop_contaminated
from loglens.llm.language import fit_language_model, identify_language
from loglens.llm.line_dedup import drop_repeated_lines
from loglens.llm.mixture import mix_sources
from loglens.llm.near_dedup import drop_near_duplicates
from loglens.session import fresh_path
from loglens.sources.files import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without letters, null and empty ones too, and texts unlike every language of the labelled documents."""
    return identify_language(docs, fit_language_model(docs)).where("NOT rejected").select(docs.columns)


def keep_first_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that repeat an earlier one, and documents that had no other; of repeated rows one stays."""
    kept = drop_repeated_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group; texts without words and rows without an id stay."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share a passage with the benchmark; texts without words stay."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def weigh_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents in the mix, with the words taken from each; texts without words give none and go."""
    return mix_sources(docs).where("taken > 0")


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", keep_first_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark passages", keep_uncontaminated),
    ("source mix", weigh_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each on the stored result of the one before."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        path = fresh_path(spark, "corpus")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
