"""Streams over small spool folders: per-batch results, running totals, restarts."""

from __future__ import annotations

import datetime as dt
import json
import os
import time

from loglens.plans import streams
from loglens.streaming import jobs
from loglens.streaming.spool import spool_events, spool_lines


def spool(folder, files):
    """Write files in order, each with a later modification time than the last."""
    os.makedirs(folder, exist_ok=True)
    start = time.time() - 100
    for i, (name, lines) in enumerate(files):
        path = os.path.join(folder, name)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            for line in lines:
                fh.write(line + "\n")
        os.utime(path, (start + i, start + i))
    return folder


# Made-up web-log lines for the test.
WEB = [
    ("2025-06-01.log", ['10.0.0.1 - 7 [01/Jun/2025:00:00:01 +0100] "GET /KBDOC-1.html HTTP/1.0" 200 5 "-" "A B"',
                        '10.0.0.2 - 8 [01/Jun/2025:00:00:02 +0100] "GET /x.jpg HTTP/1.0" 200 5 "-" "A B"',
                        '10.0.0.1 - 7 [01/Jun/2025:00:00:01 +0100] "GET /KBDOC-1.html HTTP/1.0" 200 5 "-" "A B"']),
    ("2025-06-02.log", ['10.0.0.3 - 9 [02/Jun/2025:00:00:01 +0100] "GET /a.html HTTP/1.0" 200 5 "-" "A B"', ""]),
    ("2025-06-03.log", ['10.0.0.3 - 9 [03/Jun/2025:00:00:01 +0100] "GET /b HTTP/1.0" 200 5 "KBDOC-2" "A B"']),
]


def test_filter_counts_and_text_sink(spark, tmp_path):
    folder = spool(str(tmp_path / "web"), WEB)
    kept = streams.stream_kbdoc_filter(spark, folder, out=str(tmp_path / "o1"), checkpoint=str(tmp_path / "c1"))
    assert sorted(tuple(r) for r in kept.collect()) == sorted(
        [("2025-06-01.log", WEB[0][1][0]), ("2025-06-01.log", WEB[0][1][2]), ("2025-06-03.log", WEB[2][1][0])])
    counts = streams.stream_kbdoc_batch_counts(spark, folder, out=str(tmp_path / "o2"),
                                               checkpoint=str(tmp_path / "c2"))
    assert sorted(tuple(r) for r in counts.collect()) == [
        ("2025-06-01.log", 2), ("2025-06-02.log", 0), ("2025-06-03.log", 1)]
    text = streams.stream_kbdoc_text_sink(spark, folder, out=str(tmp_path / "o3"), checkpoint=str(tmp_path / "c3"))
    assert sorted(r["value"] for r in text.collect()) == sorted([WEB[0][1][0], WEB[0][1][2], WEB[2][1][0]])


def test_word_counts_are_per_batch(spark, tmp_path):
    folder = spool(str(tmp_path / "prose"), [("story_0.txt", ["the cat", "The"]), ("story_1.txt", ["the", ""])])
    got = streams.stream_word_count(spark, folder, out=str(tmp_path / "o"), checkpoint=str(tmp_path / "c"))
    assert sorted(tuple(r) for r in got.collect()) == [
        ("story_0.txt", "The", 1), ("story_0.txt", "cat", 1), ("story_0.txt", "the", 1),
        ("story_1.txt", "", 1), ("story_1.txt", "the", 1)]


# Made-up access-log lines for the test.
LOG_A = ['h1 - - [01/Jun/2025:00:01:00 -0400] "GET / HTTP/1.0" 200 10',
         'h2 - - [01/Jun/2025:00:12:00 -0400] "GET /a HTTP/1.0" 404 -']
LOG_B = ['h1 - - [01/Jun/2025:00:05:00 -0400] "GET / HTTP/1.0" 200 5', "garbage"]


def test_running_totals_and_windows_survive_a_restart(spark, tmp_path):
    folder = str(tmp_path / "logs")
    spool(folder, [("access_2025-06-01.log", LOG_A)])
    out, ck = str(tmp_path / "totals"), str(tmp_path / "ck")
    wout, wck = str(tmp_path / "windows"), str(tmp_path / "wck")
    streams.stream_log_status_totals(spark, folder, out=out, checkpoint=ck)
    streams.stream_log_window_counts(spark, folder, out=wout, checkpoint=wck)
    time.sleep(1)
    spool(folder, [("access_2025-06-02.log", LOG_B)])
    totals = streams.stream_log_status_totals(spark, folder, out=out, checkpoint=ck)
    assert {r["status"]: r["requests"] for r in totals.collect()} == {200: 2, 404: 1, None: 1}
    windows = streams.stream_log_window_counts(spark, folder, out=wout, checkpoint=wck)
    got = sorted((r["window_start"].strftime("%H:%M"), r["requests"], r["total_bytes"]) for r in windows.collect())
    assert got == [("00:00", 2, 15), ("00:10", 1, None)]


def test_restart_neither_loses_nor_repeats(spark, tmp_path):
    folder = str(tmp_path / "spool")
    out, ck = str(tmp_path / "archive"), str(tmp_path / "ck")
    spool(folder, [("access_a.log", LOG_A)])
    streams.spool_to_archive(spark, folder, out, ck)
    streams.spool_to_archive(spark, folder, out, ck)
    time.sleep(1)
    spool(folder, [("access_b.log", LOG_B + LOG_B)])
    streams.spool_to_archive(spark, folder, out, ck)
    got = sorted(tuple(r) for r in streams.read_archive(spark, out).collect())
    assert got == sorted([("access_a.log", v) for v in LOG_A] + [("access_b.log", v) for v in LOG_B + LOG_B])


def test_replayed_batch_is_written_once(spark, tmp_path):
    from loglens.streaming.batches import parquet_writer, read_batches, write_batch_once

    out = str(tmp_path / "per-batch")
    handle = write_batch_once(out, parquet_writer(lambda b: b))
    batch = spark.createDataFrame([("a", 1)], "k string, n bigint")
    handle(batch, 0)
    handle(batch, 0)
    handle(batch, 1)
    assert sorted(tuple(r) for r in read_batches(spark, out, "k string, n bigint").collect()) == [
        ("a", 1, 0), ("a", 1, 1)]


def test_bucketed_archive_folders(spark, tmp_path):
    folder = str(tmp_path / "events")
    os.makedirs(folder)
    with open(os.path.join(folder, "e.json"), "w") as fh:
        fh.write('{"value": "l1", "arrived_at": "2024-01-02T00:19:59Z"}\n')
        fh.write('{"value": "l2", "arrived_at": "2024-01-02T00:20:00Z"}\n')
        fh.write('{"value": "l1", "arrived_at": "2024-01-02T23:05:00Z"}\n')
    got = streams.stream_bucketed_archive(spark, folder, out=str(tmp_path / "a"), checkpoint=str(tmp_path / "c"))
    assert sorted(tuple(r) for r in got.collect()) == [
        ("l1", "24-01-02", "0010", "00"), ("l1", "24-01-02", "2300", "00"), ("l2", "24-01-02", "0020", "00")]


def test_sequence_archive_round_trip(spark, tmp_path):
    folder = spool(str(tmp_path / "s"), [("f.log", ["ñ line", "", "ñ line"])])
    got = streams.stream_sequence_archive(spark, folder, out=str(tmp_path / "o"), checkpoint=str(tmp_path / "c"))
    assert sorted(r["body"] for r in got.collect()) == sorted([b"", "ñ line".encode(), "ñ line".encode()])


def test_spool_lines_tag_file_names(spark, tmp_path):
    folder = spool(str(tmp_path / "p"), [("story_0.txt", ["a", "a"]), ("story_1.txt", ["b"])])
    got = streams.spool_with_file_header(spark, folder, out=str(tmp_path / "o"), checkpoint=str(tmp_path / "c"))
    assert sorted(tuple(r) for r in got.collect()) == [("story_0.txt", "a"), ("story_0.txt", "a"),
                                                      ("story_1.txt", "b")]
    assert spool_lines(spark, folder).isStreaming
    assert jobs.interval_seconds("10 minutes") == 600


def test_interval_trigger_keeps_running_until_stopped(spark, tmp_path):
    folder = spool(str(tmp_path / "spool"), [("access_a.log", LOG_A)])
    out, ck = str(tmp_path / "archive"), str(tmp_path / "ck")
    query = streams.spool_to_archive(spark, folder, out, ck, trigger="1 second")
    query.processAllAvailable()
    assert query.isActive
    spool(folder, [("access_b.log", LOG_B)])
    jobs.drain_and_stop(query)
    assert not query.isActive
    got = sorted(tuple(r) for r in streams.read_archive(spark, out).collect())
    assert got == sorted([("access_a.log", v) for v in LOG_A] + [("access_b.log", v) for v in LOG_B])


def test_console_prints_every_line_once_and_whole(spark, tmp_path, capsys):
    lines = [f"  line {i} " + "x" * 300 for i in range(60)] + ["", "", "tab\tand \\n"]
    folder, out, ck = spool(str(tmp_path / "spool"), [("story_0.txt", lines)]), str(tmp_path / "out"), str(tmp_path / "ck")
    assert streams.stream_console_lines(spark, folder, "1 second", out, ck).count() == len(lines)
    spool(folder, [("story_1.txt", ["late"])])
    printed = streams.stream_console_lines(spark, folder, "1 second", out, ck)
    expected = sorted([("story_0.txt", line) for line in lines] + [("story_1.txt", "late")])
    assert sorted(tuple(row) for row in printed.collect()) == expected
    assert sorted(capsys.readouterr().out.splitlines()) == sorted(f"{name}: {line}" for name, line in expected)


def test_console_gets_lines_compressed(spark, tmp_path, capsys, monkeypatch):
    frame, sent = type(spark.range(0)), []
    fetch = frame.toLocalIterator

    def counted(self, *args, **kwargs):
        for row in fetch(self, *args, **kwargs):
            sent.append(sum(len(value) for value in row))
            yield row

    monkeypatch.setattr(frame, "toLocalIterator", counted)
    lines = [f"café {i} of a longer text, {i * i} words" for i in range(5000)]
    folder = spool(str(tmp_path / "spool"), [("story_0.txt", lines)])
    with open(os.path.join(folder, "story_1.txt"), "wb") as fh:
        fh.write(b"caf\xe9\n")  # made up for the test: a line that is not UTF-8
    streams.stream_console_lines(spark, folder, "1 second", str(tmp_path / "out"), str(tmp_path / "ck"))
    expected = [f"story_0.txt: {line}" for line in lines] + ["story_1.txt: caf\ufffd"]
    assert sorted(capsys.readouterr().out.splitlines()) == sorted(expected)
    assert 0 < sum(sent) < sum(map(len, expected)) / 2


def _events(rows):
    return [json.dumps(row) for row in rows]


def test_late_lines_join_visits_also_after_a_restart(spark, tmp_path):
    def line(number, minute):
        return {"line_id": number, "value": f'10.0.0.1 - 7 [01/Jun/2025:10:{minute:02d}:00 +0100] "GET /{number} HTTP/1.0" 200 5 "-" "A B"'}

    folder = spool(str(tmp_path / "visits"), [("a.json", _events([line(1, 0), line(2, 45), line(3, 45)]))])
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def visits():
        found = streams.stream_web_visits(spark, folder, out=out, checkpoint=ck).orderBy("session_start").collect()
        return [(row["session_start"].minute, row["session_end"].minute, row["requests"], row["entry_page"], row["exit_page"]) for row in found]

    assert visits() == [(0, 0, 1, "/1", "/1"), (45, 45, 2, "/2", "/3")]
    spool(folder, [("b.json", _events([line(4, 20)]))])
    assert visits() == [(0, 45, 4, "/1", "/3")]
    assert visits() == [(0, 45, 4, "/1", "/3")]


def test_requests_meet_accounts_that_arrive_before_or_after_them(spark, tmp_path):
    def requests(*rows):
        return _events({"line_id": number, "value": f"10.0.0.1 - {user} rest"} for number, user in rows)

    def accounts(*rows):
        return _events({"user_id": user, "first_name": first, "last_name": "L"} for user, first in rows)

    for wait, late in (("1 day", [(2, "8", "Bo", "L")]), ("0 seconds", [])):
        base = tmp_path / wait.replace(" ", "")
        schema = "user_id string, first_name string, last_name string"
        lines = spool(str(base / "lines"), [("a.json", requests((1, "7"), (2, "8"), (3, "-")))])
        holders = spool(str(base / "holders"), [("a.json", accounts(("7", "Al"), ("7", "Al"), ("7", None)))])
        for step in range(2):
            named = streams.stream_requests_with_accounts(spark, lines, holders, schema, wait, str(base / "out"), str(base / "ck"))
            if step == 0:
                assert named.count() == 2
                spool(lines, [("b.json", requests((4, "7")))])
                spool(holders, [("b.json", accounts(("8", "Bo"), ("7", "Al")))])
        assert sorted(map(tuple, named.collect()), key=repr) == sorted(
            [(1, "7", "Al", "L"), (1, "7", None, "L"), (4, "7", "Al", "L"), (4, "7", None, "L"), *late], key=repr)


def test_requests_wait_for_accounts_on_disk(spark, tmp_path):
    # Made-up events for the test.
    spool(str(tmp_path / "lines"), [("a.json", _events([{"line_id": 1, "value": "10.0.0.1 - 7 rest"}]))])
    spool(str(tmp_path / "holders"), [("a.json", _events([{"user_id": "8", "first_name": "Bo", "last_name": "L"}]))])
    store = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(store)
    query = jobs.requests_with_accounts(
        spool_events(spark, str(tmp_path / "lines"), streams.WEB_EVENT_SCHEMA),
        spool_events(spark, str(tmp_path / "holders"), "user_id string, first_name string, last_name string").drop("file_name"),
        str(tmp_path / "out"), str(tmp_path / "ck"))
    states = [state for progress in query.recentProgress for state in progress["stateOperators"]]
    assert states and all("rocksdbSstFileSize" in state["customMetrics"] for state in states)
    assert spark.conf.get(store) == before


def test_attempt_without_a_marker_is_never_read(spark, tmp_path):
    from loglens.streaming.batches import parquet_writer, read_batches, write_batch_once

    out = str(tmp_path / "per-batch")
    # an attempt that died after writing its data but before its marker
    spark.createDataFrame([("lost", 9)], "k string, n bigint").write.parquet(
        f"{out}/data/batch_id=0/attempt=0000")
    assert read_batches(spark, out, "k string, n bigint").count() == 0
    write_batch_once(out, parquet_writer(lambda b: b))(spark.createDataFrame([("kept", 1)], "k string, n bigint"), 0)
    assert [tuple(r) for r in read_batches(spark, out, "k string, n bigint").collect()] == [("kept", 1, 0)]


def test_time_buckets_keep_lines_without_a_time(spark):
    df = spark.createDataFrame([("a", None), ("b", dt.datetime(2024, 1, 2, 0, 19, 59))],
                               "value string, at timestamp")
    got = sorted(tuple(r) for r in jobs.time_buckets(df, "at").collect() if r["value"] == "a")
    assert got == [("a", None, None, None)]
    assert jobs.time_buckets(df, "at").count() == 2
