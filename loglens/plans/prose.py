"""Text-line jobs: line counts and lengths, word and line frequencies.

Words are split at every character that is not an ASCII letter, digit or
underscore, as a JVM `split("\\\\W")` does: accented letters split a word
('año' gives 'a' and 'o'), consecutive separators give '' tokens and case is
kept. Frequencies are hash aggregates with map-side combining, so very common
words are pre-counted in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.text import index_words, unicode_words, words
from loglens.operators.relational import count_rows, top_k
from loglens.session import fresh_path
from loglens.sources.files import read_table, scan_parquet, sink_parquet

PROSE_TABLE = "prose_lines"


def word_counts(lines: DataFrame, keys: tuple[str, ...] = (), unicode: bool = False) -> DataFrame:
    """Occurrences of every token, optionally per key (such as a file name).

    With `unicode`, words are runs of letters and digits in any script and no
    empty tokens are counted.
    """
    split = unicode_words if unicode else words
    tokens = lines.select(*keys, F.explode(split("value")).alias("word"))
    return tokens.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("occurrences"))


def top_words(lines: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent words, the empty token left out, ties by word."""
    counts = word_counts(lines).where(F.col("word") != "")
    return top_k(counts, [F.desc("occurrences"), F.asc("word")], k)


def line_lengths(lines: DataFrame) -> DataFrame:
    """Characters (Unicode code points) of every line."""
    return lines.select("doc_id", "line_no", F.length("value").alias("length"))


def line_value_counts(lines: DataFrame) -> DataFrame:
    """How often each distinct line occurs, compared exactly."""
    return lines.groupBy("value").agg(F.count(F.lit(1)).alias("occurrences"))


def build_search_index(lines: DataFrame, out: str) -> DataFrame:
    """Store which documents hold a word, how often, from which line on, and how much it marks them.

    `weight` is the number of occurrences times ln(all documents / documents with the word). The index lies in order
    of its words, so that a look-up reads only the file parts that can hold the word. A word that very many documents
    hold is spread over several files.
    """
    found = (lines.select("doc_id", "line_no", F.explode(index_words("value")).alias("word"))
             .groupBy("word", "doc_id").agg(F.count(F.lit(1)).alias("occurrences"), F.min("line_no").alias("first_line")))
    spread = found.groupBy("word").agg(F.count(F.lit(1)).alias("documents"))
    total = lines.agg(F.count_distinct("doc_id")).first()[0]
    index = found.join(spread, "word").withColumn("weight", F.col("occurrences") * F.log(F.lit(float(total)) / F.col("documents")))
    sink_parquet(index.repartitionByRange("word", "doc_id").sortWithinPartitions("word", "doc_id"), out)
    return scan_parquet(lines.sparkSession, out)


def look_up(index: DataFrame, word: str) -> DataFrame:
    """The documents that hold a word, those that it marks most first."""
    return index.where(F.col("word") == word.lower()).orderBy(F.desc("weight"), "doc_id")


# --- jobs over a data folder -----------------------------------------------

def prose_search_index(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return build_search_index(read_table(spark, data_dir, PROSE_TABLE), out or fresh_path(spark, "search-index"))


def prose_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_rows(read_table(spark, data_dir, PROSE_TABLE), "lines")


def prose_line_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_lengths(read_table(spark, data_dir, PROSE_TABLE))


def prose_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_counts(read_table(spark, data_dir, PROSE_TABLE))


def prose_top_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return top_words(read_table(spark, data_dir, PROSE_TABLE), k)


def prose_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_value_counts(read_table(spark, data_dir, PROSE_TABLE))


# --- the same results stated in SQL (DuckDB dialect), over the `prose_lines` table ---------------------

_TOKENS = """CASE WHEN value = '' THEN ['']
     WHEN regexp_replace(value, '[^A-Za-z0-9_]+$', '') = '' THEN []::VARCHAR[]
     ELSE regexp_split_to_array(regexp_replace(value, '[^A-Za-z0-9_]+$', ''), '[^A-Za-z0-9_]') END"""

LINE_COUNT_SQL = "SELECT count(*) AS lines FROM prose_lines"

LINE_LENGTHS_SQL = "SELECT doc_id, line_no, CAST(length(value) AS INTEGER) AS length FROM prose_lines"

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS occurrences FROM (SELECT unnest({_TOKENS}) AS word FROM prose_lines) GROUP BY word"""

TOP_WORDS_SQL = f"""
SELECT word, count(*) AS occurrences FROM (SELECT unnest({_TOKENS}) AS word FROM prose_lines)
WHERE word <> '' GROUP BY word ORDER BY occurrences DESC, word LIMIT 20"""

VALUE_COUNTS_SQL = "SELECT value, count(*) AS occurrences FROM prose_lines GROUP BY value"

BATCH_WORD_COUNT_SQL = f"""
SELECT file_name, word, count(*) AS occurrences
FROM (SELECT file_name, unnest({_TOKENS}) AS word FROM prose_lines) GROUP BY file_name, word"""

SPOOL_LINES_SQL = "SELECT file_name, value FROM prose_lines"

SEARCH_INDEX_SQL = r"""
WITH words AS (
  SELECT doc_id, line_no, lower(unnest(regexp_extract_all(value, '[\pL\pM\pN]+'))) AS word FROM prose_lines
), found AS (
  SELECT word, doc_id, count(*) AS occurrences, min(line_no) AS first_line FROM words WHERE regexp_matches(word, '[\pL\pN]') GROUP BY ALL)
SELECT word, doc_id, occurrences, first_line, count(*) OVER (PARTITION BY word) AS documents,
       round(occurrences * ln((SELECT count(DISTINCT doc_id) FROM prose_lines) / count(*) OVER (PARTITION BY word)), 9) AS weight
FROM found"""
