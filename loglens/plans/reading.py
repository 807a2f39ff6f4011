"""What web users read together: related articles, and the orders in which they come to pages."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions.text import contains_text
from loglens.plans.access_log import PARSED_LOG_SQL, parse_log
from loglens.plans.journeys import known_visits
from loglens.plans.visitors import WEB_TABLE, user_id
from loglens.session import use_log_clock
from loglens.sources.files import read_table

ARTICLES_PER_BLOCK = 2000
READS_PER_BLOCK = 50_000  # for each block there is: the number of blocks grows with the root of the reads


def article_readers(lines: DataFrame, text: str = "KBDOC") -> DataFrame:
    """The distinct (article, user_id) of requests for endpoints that contain `text`, anonymous users left out."""
    named = lines.where(contains_text("value", text)).withColumn("user_id", user_id()).where("user_id <> '-'")
    return (parse_log(named, keep=("user_id",)).where(contains_text("endpoint", text))
            .select(F.col("endpoint").alias("article"), "user_id").distinct())


def shared_readers(reads: DataFrame, articles_per_block: int = ARTICLES_PER_BLOCK, reads_per_block: int = READS_PER_BLOCK,
                   k: int | None = None) -> DataFrame:
    """(article, related, shared_readers) of every two articles with a reader in common, in both directions.

    Articles are dealt into blocks, and a user becomes one row for every two blocks that they read in. A task gets all such
    rows of two blocks, so its counts are final. With `k` it returns only those that can be among an article's first k (most
    shared readers first, then by name), so that a reader of very many articles does not make a row for each pair of them.
    """
    articles, n = reads.agg(F.approx_count_distinct("article"), F.count(F.lit(1))).first()
    blocks = max(articles // articles_per_block, math.isqrt(n // reads_per_block)) + 1
    own = (reads.groupBy("user_id", F.pmod(F.xxhash64("article"), F.lit(blocks)).alias("block"))
           .agg(F.collect_list("article").alias("articles")))
    low, high = (own.select("user_id", F.col("block").alias(side), F.col("articles").alias(f"{side}_articles")) for side in ("low", "high"))
    both = low.join(high, "user_id").where("low < high OR low = high AND size(low_articles) > 1").drop("user_id")

    def count(group: pa.Table) -> pa.Table:
        names, places, sizes = zip(*(_numbered(group[f"{side}_articles"]) for side in ("low", "high")), strict=True)
        counts = np.zeros((len(names[0]), len(names[1])), dtype=np.int64)
        each = [np.split(place, np.cumsum(size)[:-1]) for place, size in zip(places, sizes, strict=True)]
        many = sizes[0] * sizes[1] > counts.size / 100  # for these, a product of tables is faster
        for i in np.flatnonzero(~many):
            counts[each[0][i][:, None], each[1][i]] += 1
        many = np.flatnonzero(many)
        for start in range(0, len(many), 1000):
            tables = [np.zeros((1000, len(name)), dtype=np.float32) for name in names]
            for row, i in enumerate(many[start:start + 1000]):
                tables[0][row, each[0][i]] = tables[1][row, each[1][i]] = 1
            counts += (tables[0].T @ tables[1]).astype(np.int64)
        if group["low"][0] == group["high"][0]:  # both directions are there already
            np.fill_diagonal(counts, 0)
            return _best(names[0], names[1], counts, k)
        return pa.concat_tables([_best(names[0], names[1], counts, k), _best(names[1], names[0], counts.T, k)])

    return both.groupBy("low", "high").applyInArrow(count, "article string, related string, shared_readers long")


def _numbered(lists: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The different texts of all lists in order, the place there of each text, and the length of each list."""
    lists = lists.combine_chunks()
    texts = lists.flatten().dictionary_encode()
    order = pc.sort_indices(texts.dictionary).to_numpy()
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(len(order))
    return texts.dictionary.take(pa.array(order)), place[texts.indices.to_numpy()], pc.list_value_length(lists).to_numpy().astype(np.int64)


def _best(articles: pa.Array, related: pa.Array, counts: np.ndarray, k: int | None) -> pa.Table:
    """A row for each count above 0, or for the k highest of each article, of equal ones those with the first names."""
    width = len(related)
    if k is None or k >= width:
        row, column = np.nonzero(counts)
    else:
        column = np.argpartition(np.arange(width) - counts * width, k, axis=1)[:, :k].ravel()
        row = np.repeat(np.arange(len(articles)), k)
        found = counts[row, column] > 0
        row, column = row[found], column[found]
    return pa.table({"article": articles.take(pa.array(row)), "related": related.take(pa.array(column)), "shared_readers": counts[row, column]})


def related_articles(lines: DataFrame, k: int = 5, text: str = "KBDOC") -> DataFrame:
    """For each article, the k articles that most of its readers read too, with position and both numbers of readers."""
    reads = article_readers(lines, text)
    readers = reads.groupBy("article").agg(F.count(F.lit(1)).alias("readers"))
    best_first = Window.partitionBy("article").orderBy(F.desc("shared_readers"), "related")
    ranked = shared_readers(reads, k=k).withColumn("position", F.row_number().over(best_first)).where(F.col("position") <= k)
    return ranked.join(readers, "article").select("article", "position", "related", "shared_readers", "readers")


def reading_paths(lines: DataFrame, percent: float = 5, text: str = ".html") -> DataFrame:
    """Sequences of pages that at least `percent` of the readers come to in that order, other pages between them or not.

    A page counts once for each user, at their first request for it. Spark's PrefixSpan grows the paths page by page, each
    time on what is left of the users' sequences.
    """
    page = known_visits(lines).where(contains_text("endpoint", text))
    first = page.groupBy("user_id", "endpoint").agg(F.min(F.struct("datetime", "line_id")).alias("at"))
    sequences = (first.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("at", "endpoint"))).alias("pages"))
                 .select(F.transform("pages", lambda page: F.array(page["endpoint"])).alias("sequence")).cache())
    users = sequences.count()
    # The bound is set a little lower and then applied exactly, as a share is rarely a round binary number.
    miner = PrefixSpan(minSupport=max(percent / 100 - 1e-9, 0.0), maxPatternLength=2**31 - 1)
    found = miner.findFrequentSequentialPatterns(sequences).where(F.col("freq") * 100 >= F.lit(percent) * users)
    return found.select(F.array_join(F.flatten("sequence"), " ").alias("path"), F.size("sequence").alias("pages"),
                        F.col("freq").alias("users"))


# --- jobs over a data folder -----------------------------------------------

def kbdoc_related_articles(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return related_articles(read_table(spark, data_dir, WEB_TABLE), k)


def web_reading_paths(spark: SparkSession, data_dir: str, percent: float = 5) -> DataFrame:
    use_log_clock(spark)
    return reading_paths(read_table(spark, data_dir, WEB_TABLE), percent)


# --- the related articles stated in SQL (DuckDB dialect), over the raw `web_lines` table ------------

RELATED_ARTICLES_SQL = PARSED_LOG_SQL.replace("FROM access_lines", "FROM web_lines") + """
, reads AS (
  SELECT DISTINCT endpoint AS article, string_split(rtrim(value, ' '), ' ')[3] AS user_id
  FROM log WHERE contains(endpoint, 'KBDOC') AND string_split(rtrim(value, ' '), ' ')[3] <> '-'
), readers AS (SELECT article, count(*) AS readers FROM reads GROUP BY article
), shared AS (
  SELECT a.article, b.article AS related, count(*) AS shared_readers
  FROM reads a JOIN reads b ON a.user_id = b.user_id AND a.article <> b.article GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY article ORDER BY shared_readers DESC, related) AS position FROM shared)
SELECT article, position, related, shared_readers, readers FROM ranked JOIN readers USING (article) WHERE position <= 5"""
