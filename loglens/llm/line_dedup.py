"""Drop lines that repeat an earlier line of the corpus, exactly or but for one word.

Lines are compared as sequences of words, without regard to case and spacing.
Equal lines are merged first. The rest is a join over deletion neighbourhoods:
a line is emitted once for every word left out, under a hash of what remains.

- Two lines of equal length that differ in one word agree once that word is left
  out at the same place. All lines under such a key are within one edit of each
  other, so each needs comparing with the earliest only.
- A line with one word more agrees, without it, with the whole shorter line.
  There is one such shorter line under a key, so the links form a star.

No key therefore needs its lines compared pair by pair, however many share it.

Two lines within one edit also share their first or their last half. Only lines
that share a half with another line are expanded, which loses no pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.tables import stored

MIN_WORDS = 8
_BLANKS = r"[\x20\x09-\x0D]+"
_BLOCK = 64


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """The lines to drop: (id, line_no), with line_no counted from 0.

    A line goes if a line before it, in order of (id, line_no), has the same
    words, or if a line before it differs from it in one added, missing or
    different word and both have at least `min_words` words. Every line is judged against
    the input, not against what is left of it. Blank lines stay, null texts have
    no lines. Texts that share an id, or have none, are told apart and ordered by their hash;
    rows that are equal in both are taken for one.
    """
    return _repeats(docs, id_col, text_col, min_words).select(F.col("id.id").alias(id_col), "line_no")


def _row_key(id_col: str, text_col: str) -> Column:
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))


def _repeats(docs: DataFrame, id_col: str, text_col: str, min_words: int) -> DataFrame:
    rows = docs.select(_row_key(id_col, text_col).alias("id"), F.col(text_col).alias("text"))
    lines = stored(_lines(rows), "lines")
    firsts = stored(lines.groupBy("line").agg(
        F.min(F.struct("id", "line_no")).alias("first"), F.first("n_words").alias("n_words"),
        F.first("halves").alias("halves")), "first-lines")
    exact = (lines.join(firsts.select("line", "first"), "line")
             .where("NOT (id = first.id AND line_no = first.line_no)").select("id", "line_no"))

    halves = firsts.where(F.col("n_words") >= min_words).select("first", F.posexplode("halves").alias("which", "half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1").select("half")
    candidates = (halves.join(shared, "half", "left_semi").groupBy("first")
                  .agg(F.bool_or(F.col("which") % 2 == 0).alias("starts_alike"), F.bool_or(F.col("which") % 2 == 1).alias("ends_alike")))
    near = _near_repeats(_candidate_words(rows, candidates).checkpoint(), min_words)
    return exact.unionByName(near).distinct()


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """The documents without their repeated lines; columns as given.

    A document that loses all lines that have a word is dropped, one that had none stays as it is. Of rows that are
    equal in id and text one stays. An empty table gives an empty result.
    """
    dropped = (_repeats(docs, id_col, text_col, min_words)
               .groupBy(F.col("id").alias("__id")).agg(F.collect_set("line_no").alias("__dropped")))
    kept = F.array_join(F.filter(F.split(text_col, "\n"), lambda line, i: ~F.array_contains("__dropped", i)), "\n")
    changed = F.when(F.col("__dropped").isNull(), F.col(text_col)).otherwise(kept)
    # The join has brought equal rows together, so that numbering them moves nothing.
    copy = F.row_number().over(Window.partitionBy("__row").orderBy("__row"))
    return (docs.withColumn("__row", _row_key(id_col, text_col)).join(dropped, F.col("__row") == F.col("__id"), "left")
            .withColumn("__copy", copy).where("__copy = 1").withColumn(text_col, changed)
            .where(F.col("__dropped").isNull() | F.col(text_col).rlike(r"[^\x20\x09-\x0D]"))
            .select(docs.columns))


def _spaced(line: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(line), _BLANKS, " "))


def _lines(rows: DataFrame) -> DataFrame:
    """(id, line_no, line hash, n_words, halves) of every line that has a word."""
    exploded = (rows.select("id", F.posexplode(F.split("text", "\n")).alias("line_no", "value"))
                .select("id", "line_no", _spaced(F.col("value")).alias("value")).where("value <> ''")
                .withColumn("n", F.length("value") - F.length(F.replace("value", F.lit(" "))) + 1))
    # Both lines of a pair have the halves of the shorter one, which has n or n - 1 words.
    halves = [f"xxhash64({m}, {side}, substring_index(value, ' ', {side} * int(({m} - 1) div 2)))"
              for m in ("n", "(n - 1)") for side in (1, -1)]
    return exploded.select("id", "line_no", F.xxhash64("value").alias("line"), F.col("n").alias("n_words"),
                           F.expr(f"array({', '.join(halves)})").alias("halves"))


def _candidate_words(rows: DataFrame, candidates: DataFrame) -> DataFrame:
    """The candidate lines with their words as hashes, and which half they share with another line."""
    wanted = (candidates.groupBy(F.col("first.id").alias("__id"))
              .agg(F.collect_set(F.struct("first.line_no", "starts_alike", "ends_alike")).alias("__lines")))
    found = rows.join(wanted, F.col("id") == F.col("__id"))
    picked = found.select("id", F.split("text", "\n").alias("all"), F.explode("__lines").alias("line"))
    return (picked.select("id", "line.*", _spaced(F.get("all", F.col("line.line_no"))).alias("value"))
            .where("value <> ''")
            .select("id", "line_no", "starts_alike", "ends_alike", F.transform(F.split("value", " "), lambda w: F.xxhash64(w)).alias("words")))


def _near_repeats(candidates: DataFrame, min_words: int) -> DataFrame:
    """(id, line_no) of the candidate lines that have an earlier line within one edit."""
    here = F.struct("id", "line_no")
    emitted = candidates.select(here.alias("line"), F.explode(_neighbourhood()).alias("variant")).select("line", "variant.*")
    firsts = (emitted.groupBy("key")
              .agg(*[F.min(F.when(F.col("kind") == kind, F.col("line"))).alias(kind) for kind in ("equal", "longer", "whole")],
                   F.count("*").alias("n")).where("n > 1").drop("n"))
    earlier = F.when(F.col("kind") == "equal", F.col("equal")).when(
        F.col("kind") == "longer", F.col("whole")).otherwise(F.col("longer"))
    pairs = (emitted.join(firsts, "key").select("line", earlier.alias("earlier")).where("earlier < line").distinct())

    words = candidates.select(here.alias("at"), "words")
    both = (pairs.join(words.select(F.col("at").alias("line"), F.col("words").alias("a")), "line")
            .join(words.select(F.col("at").alias("earlier"), F.col("words").alias("b")), "earlier"))
    return both.where(_within_one_edit(F.col("a"), F.col("b"))).select("line.id", "line.line_no").distinct()


def _neighbourhood() -> Column:
    """A key for the whole line and two for each word left out of the half that may differ.

    A line's key is the exclusive or of its words' hashes, each taken with the place of the word, so lines agree
    only in the same words in the same order. Words behind the one left out count one place further left.
    """
    return F.expr(f"""
        transform(array(named_struct('n', size(words), 'here', transform(words, (x, i) -> xxhash64(x, i)),
                                     'left', transform(words, (x, i) -> xxhash64(x, i - 1)))),
          s -> transform(array(named_struct(
                   'here', {_xor("s.here")}, 'left', {_xor("s.left")},
                   'before', {_xor_before("zip_with(s.here, s.left, (x, y) -> x ^ y)")})),
            t -> concat(
              array(named_struct('key', xxhash64(t.here, s.n), 'kind', 'whole')),
              flatten(transform(filter(sequence(0, s.n - 1), i -> starts_alike AND i >= int((s.n - 2) div 2)
                                       OR ends_alike AND i < s.n - int((s.n - 2) div 2)), i ->
                array(named_struct('key', xxhash64(t.left ^ get(s.left, i) ^ get(t.before, i), s.n - 1), 'kind', 'longer'),
                      named_struct('key', xxhash64(t.here ^ get(s.here, i), s.n, i), 'kind', 'equal')))))
          )[0])[0]""")


def _xor(values: str) -> str:
    return f"aggregate({values}, 0L, (sum, x) -> sum ^ x)"


def _xor_before(values: str) -> str:
    """For each place, the exclusive or of the values before it; in blocks, as adding to an array copies it."""
    def running(part: str, start: str) -> str:
        return (f"aggregate({part}, named_struct('sum', {start}, 'list', cast(array() AS array<bigint>)), "
                "(run, x) -> named_struct('sum', run.sum ^ x, 'list', concat(run.list, array(run.sum))), run -> run.list)")

    return f"""transform(array(transform(array({values}), v ->
        transform(sequence(0, (size(v) - 1) div {_BLOCK}), b -> slice(v, int(b * {_BLOCK} + 1), {_BLOCK})))[0]), blocks ->
          flatten(zip_with(blocks, {running(f"transform(blocks, block -> {_xor('block')})", "0L")},
                           (block, start) -> {running("block", "start")})))[0]"""


def _within_one_edit(a: Column, b: Column) -> Column:
    longer, shorter = F.when(F.size(a) >= F.size(b), a).otherwise(b), F.when(F.size(a) >= F.size(b), b).otherwise(a)
    differs = F.array_position(F.zip_with(longer, shorter, lambda x, y: ~x.eqNullSafe(y)), True).cast("int")
    rest = F.slice(longer, differs + 1, F.size(longer))
    return (differs == 0) | (F.size(a) == F.size(b)) & (rest == F.slice(shorter, differs + 1, F.size(longer))) | (
        F.size(longer) == F.size(shorter) + 1) & (rest == F.slice(shorter, differs, F.size(longer)))
