"""Quality rules for documents, and for the hosts that deliver them.

Each document is held against simple rules. A host's rate of failures says more about its
next document than a single text does, but a small host's rate is mostly chance. Rates are
therefore shrunk towards the corpus-wide rate with a beta prior that is fitted to all hosts.
Documents of a host whose shrunk rate is too high go as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.hashing import window_hashes, word_hashes

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_HOST_RATE = 0.5
_SYMBOLS = b"#*$%&|<>"
_BLANKS = b" \t\n\v\f\r"
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of one text."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    seen, repeated_lines = set(), 0
    for line in data.split(b"\n"):
        if line in seen:
            repeated_lines += 1
        elif line and not line.isspace():
            seen.add(line)

    covered = np.zeros(len(words) + 1, dtype=np.int64)
    if len(words) > 3:
        _, which, times = np.unique(window_hashes(word_hashes(words), 3), return_inverse=True, return_counts=True)
        starts = np.flatnonzero(times[which] > 1)
        np.add.at(covered, starts, 1)
        np.add.at(covered, starts + 3, -1)
    return (len(words), len(text or "") - sum(map(data.count, (bytes([b]) for b in _BLANKS))),
            sum(map(data.count, (bytes([b]) for b in _SYMBOLS))), repeated_lines, int((np.cumsum(covered) > 0).sum()))


def measure_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """(id, host, the five counts, base_failed) for every document; a null text counts as empty.

    A document fails if it has fewer than 50 words, or if more than half of its words lie in
    3-word runs that occur again in it.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(host_col).alias("host"), F.col(text_col).alias("text"))
    types = [(f.name, f.dataType.simpleString()) for f in rows.schema][:2] + [(c, "bigint") for c in _COUNTS]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.array([text_counts(text.as_py()) for text in batch.column(2)], dtype=np.int64).reshape(-1, 5)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *(pa.array(counts[:, i]) for i in range(5))], [n for n, _ in types])

    failed = F.expr(f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words")
    return rows.mapInArrow(measure, ", ".join(f"{n} {t}" for n, t in types)).withColumn("base_failed", failed)


def host_verdicts(measured: DataFrame, max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """(host, n_docs, failure_rate, host_failed): rates shrunk with a beta prior fitted to all hosts.

    The prior has the mean of all documents and the strength that explains how far the
    hosts' rates lie apart beyond chance (method of moments). A null host is a host of its own.
    """
    hosts = measured.groupBy("host").agg(F.count("*").alias("n_docs"), F.count_if("base_failed").alias("failed"))
    p = F.col("failed") / F.col("n_docs")
    moments = (hosts.agg(F.sum("n_docs").alias("n"), F.sum("failed").alias("f"), F.count("*").alias("k"),
                         F.sum(F.col("n_docs") * F.col("n_docs")).alias("n2"), F.sum(F.col("n_docs") * p * p).alias("p2"))
               .selectExpr("k", "n", "n2", "f / n AS mean", "p2 - f * f / n AS spread"))
    # spread is expected to be (k - 1) * mean * (1 - mean) by chance alone; what is above it comes from the hosts.
    excess = "(spread - (k - 1) * mean * (1 - mean)) / nullif(n - n2 / n - (k - 1), 0)"
    prior = (moments.withColumn("between", F.expr(f"greatest(coalesce({excess}, 0D), 1e-6D)"))
             .selectExpr("mean", "greatest(mean * (1 - mean) / between - 1, 1D) AS strength"))
    rate = (F.col("failed") + F.col("mean") * F.col("strength")) / (F.col("n_docs") + F.col("strength"))
    return (hosts.join(F.broadcast(prior))  # one row
            .select("host", "n_docs", rate.alias("failure_rate"), (rate > max_rate).alias("host_failed")))


def apply_host_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                     max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Per document: id, the five counts, base_failed, the host's failure_rate and kept.

    `kept` is false if the document fails itself or if its host fails. Null and empty texts fail. Repeated rows each count
    and each return a row, also where they share an id. An empty table gives an empty result.
    """
    measured = measure_documents(docs, id_col, text_col, host_col).checkpoint()
    hosts = host_verdicts(measured, max_rate).withColumnRenamed("host", "of")
    return measured.join(hosts, F.col("host").eqNullSafe(F.col("of"))).select(
        F.col("id").alias(id_col), *_COUNTS, "base_failed", "failure_rate", (~F.col("base_failed") & ~F.col("host_failed")).alias("kept"))
