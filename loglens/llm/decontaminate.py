"""Find benchmark passages in documents by winnowing.

Every run of `SPAN` words that a document shares with a benchmark item is found.
Texts are fingerprinted by the smallest hash of their 4-word runs in each window
of 7 such runs. Two equal runs of 10 words have the same window, so they choose
the same fingerprint. Equal fingerprints are then extended word by word to the
10-word runs around them. Only about a quarter of the positions is joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = 10
MAX_BROADCAST_ROWS = 500_000
GRAM = 4
_REACH = SPAN - GRAM
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """Per document: id, n_words, n_hit, item_ids (sorted as strings) and contaminated.

    Words are runs of ASCII letters, digits and all characters beyond ASCII, with
    A-Z in lower case. A word is hit if it lies in 10 consecutive words that also
    stand in a benchmark item; an item of fewer words counts as a whole. Null,
    empty and wordless texts have no words and no hits; wordless items match
    nothing. Documents that share an id, or have none, are judged together and
    each return a row. Equal items are all listed, items without an id are not.

    The items are joined by hash: Spark sends them to every task if they are under its
    broadcast threshold and shuffles both sides otherwise.
    """
    hits = _hits(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), benchmark, item_col, item_text_col)
    positions = F.array_distinct(F.flatten(F.transform(
        "runs", lambda run: F.sequence(run["start"], run["start"] + run["length"] - 1))))
    found = (hits.groupBy(F.col("id").alias("__id"))
             .agg(F.collect_set(F.struct("start", "length")).alias("runs"), F.collect_set("item").alias("items"))
             .select("__id", F.size(positions).cast("long").alias("n_hit"), F.array_sort("items").alias("item_ids")))
    counted = docs.select(F.col(id_col).alias("id"), F.coalesce(
        F.regexp_count(F.col(text_col), F.lit(_WORD)), F.lit(0)).cast("long").alias("n_words"))
    return counted.join(found, F.col("id").eqNullSafe(F.col("__id")), "left").select(
        F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.col("n_hit").isNotNull().alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that share no passage with the benchmark; columns as given.

    Every text is judged on its own, also if it shares its id with another or has none; equal rows stay or go together.
    The rows to drop are counted first: few of them go to every task, so that no text is moved, many are joined by shuffling.
    """
    keyed = docs.withColumn("__row", F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text")))
    rows = keyed.select(F.col("__row").alias("id"), F.col(text_col).alias("text"))
    bad = _hits(rows, benchmark, "item_id", "text").select(F.col("id").alias("__row")).distinct().checkpoint()
    few = bad.count() <= MAX_BROADCAST_ROWS
    return keyed.join(F.broadcast(bad) if few else bad, "__row", "left_anti").select(docs.columns)


def _hits(docs: DataFrame, benchmark: DataFrame, item_col: str, item_text_col: str) -> DataFrame:
    """(id, item, start, length) of the runs of words in documents (id, text) that also stand in items."""
    rows = docs.select("id", _word_hashes(F.col("text")).alias("words"))
    items = (benchmark.select(F.col(item_col).cast("string").alias("item"), _word_hashes(F.col(item_text_col)).alias("words"))
             .where("size(words) > 0"))
    hits = _long_hits(rows, items.where(F.size("words") >= SPAN))
    short = items.where(F.size("words") < SPAN)
    lengths = [row[0] for row in short.select(F.size("words")).distinct().collect()]  # 9 values at most
    return hits.unionByName(_short_hits(rows, short, sorted(lengths))) if lengths else hits


def _word_hashes(text: Column) -> Column:
    # lower() would also change letters beyond ASCII.
    folded = F.when(text.rlike(r"[^\x00-\x7F]"), F.translate(text, _UPPER, _LOWER)).otherwise(F.lower(text))
    hashes = F.transform(F.split(folded, _SEPARATORS), lambda word: F.xxhash64(word))
    return F.array_remove(hashes, F.xxhash64(F.lit("")))


def _let(value: Column, body) -> Column:
    """body(value), with the value computed once."""
    return F.transform(F.array(value), body)[0]


def _from(values: Column, start: int) -> Column:
    return F.slice(values, start + 1, F.size(values))


def _fingerprints(rows: DataFrame, key: str) -> DataFrame:
    """(key, hash, start, around): each chosen run with its position and the words around it.

    `around` has the words from `_REACH` before the run (or from the start of the text) to as many after it.
    Hashes and minima of longer runs are made from those of shorter ones, array by array. Runs are ordered
    by the upper half of their hash, then by position, so that both texts of a pair choose alike.
    """
    def smallest(ordered: Column, count: Column) -> Column:
        def least(values: Column, step: int) -> Column:
            return F.zip_with(values, _from(values, step), lambda x, y: F.least(x, y))
        return _let(least(ordered, 1), lambda two: _let(least(two, 2), lambda four: F.array_distinct(
            F.slice(least(four, 3), 1, count))))

    def chosen(words: Column, runs: Column) -> Column:
        ordered = F.transform(runs, lambda h, i: h.bitwiseAND(F.lit(0x7FFFFFFF00000000)).bitwiseOR(i.cast("long")))
        starts = _let(ordered, lambda values: smallest(values, F.size(words) - (SPAN - 1)))
        return F.transform(starts, lambda value: _let(value.bitwiseAND(F.lit(0xFFFFFFFF)).cast("int"), lambda i: F.struct(
            F.get(runs, i).alias("hash"), i.alias("start"),
            F.slice(words, F.greatest(i - _REACH, F.lit(0)) + 1, F.least(i, F.lit(_REACH)) + SPAN).alias("around"))))

    def runs(words: Column) -> Column:
        def joined(hashes: Column, step: int) -> Column:
            return F.zip_with(hashes, _from(hashes, step), lambda x, y: F.xxhash64(x, y))
        return _let(joined(words, 1), lambda pairs: joined(pairs, 2))

    found = _let(F.col("words"), lambda words: _let(runs(words), lambda hashes: chosen(words, hashes)))
    return rows.where(F.size("words") >= SPAN).select(key, F.explode(found).alias("f")).select(key, "f.*")


def _long_hits(rows: DataFrame, items: DataFrame) -> DataFrame:
    theirs = _fingerprints(items, "item").select(
        "item", "hash", F.least("start", F.lit(_REACH)).alias("item_lead"), F.col("around").alias("item_around"))
    equal_runs = F.expr(f"""
        filter(sequence(0, least(start, item_lead, {_REACH})), back ->
          size(slice(around, least(start, {_REACH}) - back + 1, {SPAN})) = {SPAN}
          AND slice(around, least(start, {_REACH}) - back + 1, {SPAN}) = slice(item_around, item_lead - back + 1, {SPAN}))""")
    return (_fingerprints(rows, "id").join(theirs, "hash")
            .select("id", "item", "start", F.explode(equal_runs).alias("back"))
            .select("id", "item", (F.col("start") - F.col("back")).alias("start"), F.lit(SPAN).alias("length")))


def _short_hits(rows: DataFrame, items: DataFrame, lengths: list[int]) -> DataFrame:
    """Occurrences of whole items of fewer words, looked up by the hash of all their words."""
    runs = F.expr(f"""
        flatten(transform(array(words), w -> transform(array({', '.join(map(str, lengths))}), n ->
          if(size(w) < n, array(), transform(sequence(0, size(w) - n),
            i -> named_struct('hash', xxhash64(slice(w, i + 1, n)), 'start', i, 'length', n)))))[0])""")
    theirs = items.select("item", F.xxhash64("words").alias("hash"), F.size("words").alias("length"))
    return (rows.where("size(words) > 0").select("id", F.explode(runs).alias("r")).select("id", "r.*")
            .join(theirs, ["hash", "length"]).select("id", "item", "start", "length"))
