"""Reading raw files and writing dated tables, over a few made-up lines."""

import datetime as dt
import tempfile

import pytest

from cellflow.plans import jobs
from cellflow.sources.files import read_signal_files
from cellflow.sources.sinks import write_by_date
from tests.fixtures import grid_cells

COLUMNS = {"record_id": "n", "subscriber_id": "who", "ts": "at", "cell_id": "cell", "event_type": "kind"}
LINES = [
    ("1", " 42\t", "2024-03-04 10:00:00", "+7", 'a, "b"; ü\\'),
    ("2", "4x", "2024-02-30 10:00:00", "0x1f", " data "),
    ("3", "99999999999999999999", "2024-03-04 10:00", "", ""),
    ("4", None, " 2024-03-31 02:30:00 ", "-1", None),
]
EXPECTED = [
    (1, 42, dt.datetime(2024, 3, 4, 10), 7, 'a, "b"; ü\\'),
    (2, None, None, None, " data "),
    (3, None, None, None, None),
    (4, None, dt.datetime(2024, 3, 31, 2, 30), -1, None),
]


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_formats_give_the_same_records(spark, file_format):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/lines"
    lines = spark.createDataFrame(LINES, "n string, who string, at string, cell string, kind string")
    options = {"header": True, "quoteAll": True, "escape": '"', "ignoreLeadingWhiteSpace": False,
               "ignoreTrailingWhiteSpace": False} if file_format == "csv" else {}
    lines.write.format(file_format).options(**options).save(path)
    got = read_signal_files(spark, path, file_format, COLUMNS)
    assert sorted(map(tuple, got.collect())) == EXPECTED


def test_other_time_format(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/lines"
    rows = [("1", "1", "04.03.2024 10:00", "1", "x"), ("2", "1", "4.3.2024 10:00", "1", "x")]
    spark.createDataFrame(rows, "n string, who string, at string, cell string, kind string").write.parquet(path)
    got = read_signal_files(spark, path, "parquet", COLUMNS, "dd.MM.yyyy HH:mm").orderBy("record_id").collect()
    assert [r["ts"] for r in got] == [dt.datetime(2024, 3, 4, 10), None]


def test_rerun_of_one_date_leaves_the_others(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    rows = [(1, dt.datetime(2024, 3, 4)), (2, dt.datetime(2024, 3, 5))]
    write_by_date(spark.createDataFrame(rows, "n int, ts timestamp_ntz"), path, ts_col="ts")
    write_by_date(spark.createDataFrame([(3, dt.datetime(2024, 3, 5, 1))], "n int, ts timestamp_ntz"), path, ts_col="ts")
    assert sorted(r["n"] for r in spark.read.parquet(path).collect()) == [1, 3]


def test_rejected_lines_keep_their_text_over_later_runs(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = ("line_id bigint, src_file string, msisdn string, evt_time string, lac string, ci string, evt string, "
              "probe string")

    def run(rows):
        jobs.ingest_feed_lines(spark, spark.createDataFrame(rows, schema), grid_cells(spark), f"{base}/kept", f"{base}/bad")
        return {r["line_id"]: (r["msisdn"], r["reject_reason"]) for r in spark.read.parquet(f"{base}/bad").collect()}

    good = (1, "/a/1.gz", "5", "2024-03-04 10:00:00", "1", "7", "MOC", "p")
    first = run([good, (2, "/a/1.gz", "#ERR", "2024-03-04 10:00:00", "1", "7", "MOC", "p")])
    assert first == {2: ("#ERR", "bad_subscriber")}
    second = run([good[:1] + ("/a/2.gz",) + good[2:], (3, "/a/2.gz", "6", "x", "1", "7", "MOC", "p")])
    assert second == {2: ("#ERR", "bad_subscriber"), 3: ("6", "bad_ts")}
