"""Readers and writers keep every row and value across a round trip."""

from __future__ import annotations

import os

import pytest

from loglens.plans import campaigns as cp
from loglens.plans import football as fb
from loglens.plans import populations as pp
from loglens.plans import visitors as vs
from loglens.sources.files import scan_text, scan_text_with_file, sink_delimited, sink_text


def write_lines(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        for line in lines:
            fh.write(line + "\n")


def test_text_keeps_blank_repeated_and_carriage_return_lines(spark, tmp_path):
    lines = ["a", "", "a", "b\rc", "  ", "ñ\U0001F600"]
    write_lines(tmp_path / "in", "f1.log", lines)
    write_lines(tmp_path / "in", "f2.log", ["x"])
    got = scan_text_with_file(spark, str(tmp_path / "in")).collect()
    assert sorted((r["file_name"], r["value"]) for r in got) == sorted(
        [("f1.log", v) for v in lines] + [("f2.log", "x")])


def test_text_sink_fails_on_existing_path(spark, tmp_path):
    df = spark.createDataFrame([("a",)], "value string")
    sink_text(df, "value", str(tmp_path / "out"))
    with pytest.raises(Exception):
        sink_text(df, "value", str(tmp_path / "out"))
    assert [r["value"] for r in scan_text(spark, str(tmp_path / "out")).collect()] == ["a"]


def test_typed_tab_separated_read_and_export(spark, tmp_path):
    rows = [
        "surf\tC1\t2025-06-01\t10:00:00\tsite.example\t1\t 4\tUSA\tTOP",
        "Surf\tC2\t2025-06-02\t11:00:00\tsite.example\tyes\tn/a\tusa \t",
        "windsurf\tC3\t\t\t\t\t3.5\t\tSIDE",
        "surf wax\tC4\td\tt\ts\t 1\t99999999999\tUSA\tBOTTOM",
        "short\tC5",
    ]
    write_lines(tmp_path / "tsv", "part-0.tsv", rows)
    typed = cp.read_campaigns(spark, str(tmp_path / "tsv"))
    got = [tuple(r) for r in typed.collect()]
    assert got == [
        ("surf", "C1", "2025-06-01", "10:00:00", "site.example", 1, 4, "USA", "TOP"),
        ("Surf", "C2", "2025-06-02", "11:00:00", "site.example", None, None, "usa ", None),
        ("windsurf", "C3", None, None, None, None, None, None, "SIDE"),
        ("surf wax", "C4", "d", "t", "s", 1, None, "USA", "BOTTOM"),
        ("short", "C5", None, None, None, None, None, None, None),
    ]
    exported = cp.export_campaigns(spark, typed, str(tmp_path / "export"))
    assert [tuple(r) for r in exported.collect()] == [
        tuple(r[c] for c in cp.EXPORT_COLUMNS) for r in typed.collect()]
    with pytest.raises(Exception):
        cp.export_campaigns(spark, typed, str(tmp_path / "export"))


def test_sink_delimited_writes_null_as_empty(spark, tmp_path):
    df = spark.createDataFrame([("a", None, 1), (" b ", "c", None)], "x string, y string, z int")
    sink_delimited(df, str(tmp_path / "d"), "\t")
    assert sorted(r["value"] for r in scan_text(spark, str(tmp_path / "d")).collect()) == [" b \tc\t", "a\t\t1"]


def test_positional_fields_shift_after_a_comma_in_the_address(spark, tmp_path):
    write_lines(tmp_path / "acc", "a.csv", [
        "1,2011-01-01 00:00:00.0,,Kira,Quitorpe,1 Main St,CITY,IL,63739",
        "2,2011-01-01 00:00:00.0,,  Gala,,5 Elm St, Apt 2,CITY,TX,06609",
        "3,x",
    ])
    got = [tuple(r) for r in vs.accounts_scan_positional(spark, str(tmp_path / "acc")).collect()]
    assert got == [("1", "Kira", "Quitorpe", "63739"), ("2", "  Gala", None, "TX"), ("3", None, None, None)]


def test_double_colon_results_trim_only_the_last_field(spark, tmp_path):
    write_lines(tmp_path / "m", "m.txt", [
        "1::1979-80::1:: Real A ::CD B::2::1::01/09/1979::305078400 \r",
        "2::1979-80::2::CD B::Real A::::::02/09/1979::\t",
    ])
    got = [tuple(r) for r in fb.read_results(spark, str(tmp_path / "m")).collect()]
    assert got == [
        ("1", "1979-80", "1", " Real A ", "CD B", "2", "1", "01/09/1979", "305078400"),
        ("2", "1979-80", "2", "CD B", "Real A", "", "", "02/09/1979", ""),
    ]


def test_json_lines_with_inferred_schema(spark, tmp_path):
    write_lines(tmp_path / "z", "z.json", [
        '{"_id": "01036", "city": "TENPEKA", "loc": [-91.6, 42.4], "pop": 6705, "state": "CA"}',
        '{"_id": "01037", "city": "X ", "loc": null, "pop": null, "state": "wi"}',
    ])
    got = [tuple(r) for r in pp.read_zip_json(spark, str(tmp_path / "z")).collect()]
    assert got == [("01036", "TENPEKA", [-91.6, 42.4], 6705, "CA"), ("01037", "X ", None, None, "wi")]
    assert pp.read_zip_json(spark, str(tmp_path / "z")).schema.simpleString() == (
        "struct<_id:string,city:string,loc:array<double>,pop:bigint,state:string>")


def test_log_etl_stores_every_line_and_refuses_an_existing_target(spark, tmp_path):
    from loglens.plans import access_log as al

    # Made-up log lines for the test.
    write_lines(tmp_path / "logs", "access_2025-06-01.log", [
        'h1 - - [01/Jun/2025:00:00:01 -0400] "GET / HTTP/1.0" 200 1', "", "",
        'h2 - - [02/Jun/2025:00:00:01 -0400] "GET /a HTTP/1.0" 404 -'])
    write_lines(tmp_path / "logs", "access_2025-06-02.log", ["garbage line"])
    flat = al.log_etl(spark, str(tmp_path / "logs"), str(tmp_path / "flat"))
    by_day = al.log_etl(spark, str(tmp_path / "logs"), str(tmp_path / "by_day"), partition_by_day=True)
    assert flat.count() == 5
    assert sorted(map(repr, flat.collect())) == sorted(map(repr, by_day.collect()))
    folders = sorted(n for n in os.listdir(tmp_path / "by_day") if n.startswith("day="))
    assert folders == ["day=2025-06-01", "day=2025-06-02", "day=__HIVE_DEFAULT_PARTITION__"]
    with pytest.raises(Exception):
        al.log_etl(spark, str(tmp_path / "logs"), str(tmp_path / "flat"))


def test_sql_over_frames_drops_its_views(spark):
    from loglens.operators.relational import sql_over_frames

    df = spark.createDataFrame([(1,), (2,)], "n int")
    got = sql_over_frames(spark, "SELECT sum(n) AS s FROM numbers_view", numbers_view=df)
    assert got.first()["s"] == 3
    assert not spark.catalog.tableExists("numbers_view")


def test_fresh_paths_live_under_the_checkpoint_dir(spark):
    from loglens.session import fresh_path, shared_dir

    first, second = fresh_path(spark, "out"), fresh_path(spark, "out")
    assert first != second
    assert first.startswith(shared_dir(spark) + "/out-")


def test_command_line_runner_stores_a_job_result(spark, sf, tmp_path):
    from loglens.__main__ import main, resolve
    from loglens.plans import access_log as al

    assert resolve("plans.access_log.log_top_hosts") is al.log_top_hosts
    out = str(tmp_path / "top_hosts")
    main(["plans.access_log.log_top_hosts", sf, out, "--param", "k=3"])
    stored = [tuple(r) for r in spark.read.parquet(out).collect()]
    assert sorted(stored) == sorted(tuple(r) for r in al.log_top_hosts(spark, sf, k=3).collect())
    assert len(stored) == 3


def test_client_ip_export_keeps_every_line_and_refuses_an_existing_folder(spark, tmp_path):
    from loglens.plans import visitors as vs

    # Made-up web-log lines for the test.
    lines = spark.createDataFrame(
        [(1, "10.0.0.1 - 7 [01/Jun/2025:00:00:01 +0100] x"), (2, ""), (3, "10.0.0.1"), (4, "10.0.0.1 - 7")],
        "line_id long, value string")
    target = str(tmp_path / "ips")
    vs.export_client_ips(lines, target)
    assert sorted(r["value"] for r in scan_text(spark, target).collect()) == ["", "10.0.0.1", "10.0.0.1", "10.0.0.1"]
    with pytest.raises(Exception):
        vs.export_client_ips(lines, target)
