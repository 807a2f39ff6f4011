"""Mix sources to target weights: a reproducible random share of every source.

Each document gets a random key from a hash. Within a source, documents are
taken in key order until the source's budget of words is used up; a budget above
the source's size repeats the source as often as needed. Only per-source totals
and one key range per source are ever sorted, so one source may hold most rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
RANGE_ROWS = 50_000
MAX_EPOCHS = 3
MAX_BROADCAST_SOURCES = 100_000
_KEY_SPACE = 2**62


def text_size(text: Column) -> Column:
    """Number of words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add `target`, the words to take, to a table of (source, source_size).

    Sources in code-point order (null last) weigh 1, 2, 3, 1, 2, 3, ... and share
    the sum of all sizes. No target exceeds max_epochs times the source's size;
    what a source cannot take goes to the others by weight. The shares that
    result are min(cap, level * weight) for one common level, which is read off
    the running sums of the sources in order of cap / weight. The table has one
    row per source.
    """
    weighted = (totals.withColumn("weight", 1 + (F.row_number().over(
                    Window.orderBy(F.col("source").asc_nulls_last())) - 1) % 3)
                .withColumn("cap", F.col("source_size") * float(max_epochs)))
    before = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    return (weighted.withColumn("level", left / open_weight)
            .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level")))
                        .over(everything))
            .withColumn("target", F.least("cap", F.col("level") * F.col("weight")))
            .drop("weight", "cap", "level"))


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    max_epochs: int = MAX_EPOCHS, seed: int = 1,
) -> DataFrame:
    """The documents with size, source_size, target and taken added.

    `taken` is the number of words that the mix takes from a document, repeats
    counted: whole epochs of its source, plus the document once more if it comes
    before the cut, or a part of it if it is the one that the cut goes through. The sum
    over a source equals its target, rounded. Reruns take the same words.

    A null or empty text has size 0 and gives nothing; a null source is a source
    of its own. Rows that share an id have the same key and share a cut in
    proportion to their sizes. Columns of docs that have one of the four names
    are replaced. An empty table gives an empty result.

    The cuts have one row per source. They go to every task, so that no text is moved, unless there are more than
    MAX_BROADCAST_SOURCES; then both sides are shuffled by source and Spark splits large ones.
    """
    keyed = docs.select(
        "*", text_size(F.col(text_col)).alias("__size"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 2).alias("__key"))
    rows = keyed.select(F.col(source_col).alias("source"), F.col("__size").alias("size"),
                        F.col("__key").alias("key")).checkpoint()
    cuts = _per_source(_cuts(rows, max_epochs))

    extra = F.when(F.col("__key") < F.col("__cut"), F.col("__size")).when(
        F.col("__key") == F.col("__cut"),
        F.floor(F.col("__part") * (F.col("__size") / F.col("__cut_size")))).otherwise(0)
    kept = [F.col(c) for c in docs.columns if c not in ("size", "source_size", "target", "taken")]
    return keyed.join(cuts, keyed[source_col].eqNullSafe(cuts["__source"])).select(
        *kept, F.col("__size").alias("size"), F.col("__source_size").alias("source_size"),
        F.col("__target").alias("target"), (F.col("__epochs") * F.col("__size") + extra).cast("long").alias("taken"))


def _per_source(table: DataFrame) -> DataFrame:
    """A stored table of one row per source, to be sent to every task if it is small."""
    table = table.checkpoint()
    return F.broadcast(table) if table.count() <= MAX_BROADCAST_SOURCES else table


def _cuts(rows: DataFrame, max_epochs: int) -> DataFrame:
    """Per source: whole epochs to take, and the key at which the last, partial epoch ends."""
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    budgets = (source_targets(totals, max_epochs)
               .withColumn("budget", F.round("target").cast("long"))
               .withColumn("epochs", F.when(F.col("source_size") > 0, F.expr("budget div source_size")).otherwise(0))
               .withColumn("rest", F.col("budget") - F.col("epochs") * F.col("source_size"))
               .withColumn("width", F.expr(f"{_KEY_SPACE} div (n div {RANGE_ROWS} + 1) + 1")))
    budgets = _per_source(budgets)

    in_ranges = (rows.join(budgets.select(F.col("source").alias("s"), "width", "rest"),
                           F.col("source").eqNullSafe(F.col("s")))
                 .select("source", "size", "key", "rest", F.expr("key div width").alias("range")))
    ranges = in_ranges.groupBy("source", "range", "rest").agg(F.sum("size").alias("range_size"))
    up_to = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    cut_ranges = (ranges.withColumn("start", F.sum("range_size").over(up_to) - F.col("range_size"))
                  .where("start <= rest AND rest < start + range_size")
                  .select(F.col("source").alias("s"), F.col("range").alias("r"), "start"))

    peers = (in_ranges.join(cut_ranges, F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r")))
             .groupBy("source", "key", "rest", "start").agg(F.sum("size").alias("cut_size")))
    in_range = Window.partitionBy("source").orderBy("key").rowsBetween(Window.unboundedPreceding, 0)
    cut_rows = (peers.withColumn("before", F.col("start") + F.sum("cut_size").over(in_range) - F.col("cut_size"))
                .where("before <= rest AND rest < before + cut_size")
                .select(F.col("source").alias("s"), F.col("key").alias("__cut"),
                        (F.col("rest") - F.col("before")).alias("__part"), F.col("cut_size").alias("__cut_size")))
    return (budgets.join(cut_rows, F.col("source").eqNullSafe(F.col("s")), "left")
            .select(F.col("source").alias("__source"), F.col("source_size").alias("__source_size"),
                    F.col("target").alias("__target"), F.col("epochs").alias("__epochs"),
                    "__cut", "__part", "__cut_size"))
