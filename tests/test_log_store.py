"""The request store while and after its small files are merged. All log lines are made up for the test."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from loglens.plans import log_store as ls
from loglens.streaming import jobs
from loglens.streaming.spool import spool_lines
from tests.test_streaming import spool


def lines(day, n):
    return [f'h{i % 7} - - [{day:02d}/Jun/2025:00:{i % 60:02d}:00 -0400] "GET /{i % 50} HTTP/1.0" 200 {i}' for i in range(n)]


def stream_into(spark, tmp_path, files):
    """Let a stream add the files, one micro-batch for each."""
    spool(str(tmp_path / "spool"), files)
    source = spool_lines(spark, str(tmp_path / "spool"), files_per_batch=1).select("value")
    jobs.ingest_access_logs(source, str(tmp_path / "store" / "streamed"), str(tmp_path / "checkpoint"), by_day=True)
    return str(tmp_path / "store")


def rows(spark, store):
    return Counter(tuple(row) for row in ls.read_log_store(spark, store).collect())


def report(spark, store):
    return {row["day"]: (row["requests"], row["files"]) for row in ls.files_per_day(spark, store).collect()}


def test_each_day_ends_up_in_one_file(spark, tmp_path):
    store = stream_into(spark, tmp_path, [("a", lines(1, 30) + lines(2, 5) + ["", "no date"]), ("b", lines(1, 30)), ("c", lines(2, 1) + [""])])
    before = rows(spark, store)
    assert report(spark, store) == {"2025/06/01": (60, 2), "2025/06/02": (6, 2), None: (3, 2)}
    assert ls.merge_small_files(spark, store) == 6
    assert report(spark, store) == {"2025/06/01": (60, 1), "2025/06/02": (6, 1), None: (3, 1)}
    assert rows(spark, store) == before
    assert ls.merge_small_files(spark, store) == 0

    stream_into(spark, tmp_path, [("d", lines(2, 4))])
    before = rows(spark, store)
    assert ls.merge_small_files(spark, store) == 2  # the merged file of that day and the new one
    assert report(spark, store) == {"2025/06/01": (60, 1), "2025/06/02": (10, 1), None: (3, 1)}
    assert rows(spark, store) == before


def test_a_large_day_is_cut_into_several_files(spark, tmp_path):
    store = stream_into(spark, tmp_path, [(name, lines(1, 3000)) for name in "abcd"])
    before = rows(spark, store)
    size = spark.read.parquet(f"{store}/streamed").selectExpr("_metadata.file_size AS s").first()["s"]
    ls.merge_small_files(spark, store, target_bytes=int(size * 2.1))
    assert 1 <= report(spark, store)["2025/06/01"][1] < 4
    assert rows(spark, store) == before
    assert ls.merge_small_files(spark, store, target_bytes=int(size * 2.1)) == 0


def test_readers_find_every_row_once_at_any_moment(spark, tmp_path, monkeypatch):
    store = stream_into(spark, tmp_path, [("a", lines(1, 20)), ("b", lines(1, 20))])
    before = rows(spark, store)
    write = DataFrameWriter.json

    def break_off(self, path, *args, **kwargs):
        assert rows(spark, store) == before  # the merged rows are written, the record is not
        raise OSError("lost")

    monkeypatch.setattr(DataFrameWriter, "json", break_off)
    with pytest.raises(OSError):
        ls.merge_small_files(spark, store)
    monkeypatch.setattr(DataFrameWriter, "json", write)
    assert rows(spark, store) == before
    assert report(spark, store) == {"2025/06/01": (40, 2)}
    assert ls.merge_small_files(spark, store) == 2
    assert rows(spark, store) == before
    assert report(spark, store) == {"2025/06/01": (40, 1)}


def test_replaced_files_are_not_read(spark, tmp_path):
    store = stream_into(spark, tmp_path, [("a", lines(1, 20)), ("b", lines(1, 20))])
    before = rows(spark, store)
    ls.merge_small_files(spark, store)
    for path in (tmp_path / "store" / "streamed").glob("day=*/*.parquet"):
        path.write_bytes(b"unreadable")
        (path.parent / f".{path.name}.crc").unlink(missing_ok=True)
    assert rows(spark, store) == before
