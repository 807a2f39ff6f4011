"""Loading delivered log files, twice and in parts. All lines are made up for the tests."""

from __future__ import annotations

from loglens.plans import deliveries
from loglens.session import use_log_clock

GOOD = 'h - - [01/Jun/2025:10:00:00 +0000] "GET /{} HTTP/1.0" 200 1'


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_every_line_has_one_fate_and_a_second_load_changes_nothing(spark, tmp_path):
    use_log_clock(spark)
    folder = str(tmp_path)
    rows = [(1, "b", GOOD.format("x")), (2, "a", GOOD.format("x")), (3, "a", GOOD.format("X")), (4, "a", ""), (5, "a", ""),
            (6, "b", 'h - - [x] "GET /x" 200 1'), (7, "c", GOOD.format("x")), (8, "c", GOOD.format("y")), (9, "d", None)]
    lines = spark.createDataFrame(rows, "line_id long, file_name string, value string")
    first = [("a", 4, 1, 1, 2), ("b", 2, 1, 0, 1)]
    assert _rows(deliveries.load_deliveries(lines.where("file_name < 'c'"), folder)) == first
    for _ in range(2):
        assert _rows(deliveries.load_deliveries(lines, folder)) == [*first, ("c", 2, 1, 1, 0), ("d", 1, 0, 0, 1)]
        store = deliveries.stored_requests(spark, folder)
        assert _rows(store.select("line_id", "file_name", "endpoint")) == [(1, "b", "/x"), (3, "a", "/X"), (8, "c", "/y")]
        assert {row["line_id"]: row["value"] for row in deliveries.quarantined_lines(spark, folder).collect()} == {
            4: "", 5: "", 6: rows[5][2], 9: None}


def test_a_load_without_a_receipt_is_ignored(spark, tmp_path):
    folder = str(tmp_path)
    lines = spark.createDataFrame([(1, "a", GOOD.format("x"))], "line_id long, file_name string, value string")
    broken = spark.createDataFrame([(0, "a", "left over")], deliveries.QUARANTINE_SCHEMA)
    broken.write.parquet(f"{folder}/quarantine/load=0")
    assert _rows(deliveries.load_deliveries(lines, folder)) == [("a", 1, 1, 0, 0)]
    assert deliveries.quarantined_lines(spark, folder).isEmpty()


def test_a_load_reads_the_store_of_its_own_days_only(spark, tmp_path):
    def delivery(name, *days):
        return spark.createDataFrame([(day, name, f'h - - [{day:02d}/Jun/2025:00:00:00 -0400] "GET / HTTP/1.0" 200 1') for day in days], "line_id long, file_name string, value string")

    folder = str(tmp_path / "requests")
    deliveries.load_deliveries(delivery("a", 1, 2), folder)
    for path in (tmp_path / "requests" / "store").glob("load=*/day=2025-06-01/*.parquet"):
        path.write_bytes(b"unreadable")
        (path.parent / f".{path.name}.crc").unlink(missing_ok=True)
    assert _rows(deliveries.load_deliveries(delivery("b", 2, 3), folder)) == [("a", 2, 2, 0, 0), ("b", 2, 1, 1, 0)]
