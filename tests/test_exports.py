"""CSV exports stored as files in a table (all lines made up for the test)."""

import csv
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from lapsewatch.sources.exports import EXPORT_COLUMNS, export_records, parse_records, pieces, typed_export_lines

HEADER = list(EXPORT_COLUMNS.values())
RECORDS = [
    ["5001", "10001", 'FRAME 7", "OAK"', "3", "2022-03-04 10:11:12", "2.5", "17001.0", "France"],
    ["C5002", "POST", "two\nlines, one caf\xe9 ", "-1", "3/4/2022 9:05", "\x31e1", "17002", ""],
    ["5003", "10001", "", "7", "", "0", "", "EIRE"],
    ["5003", "10001", "", "7", "", "0", "", "EIRE"],
    ["5004", "D", "x" * 200_000, "1", "12/31/2021 23:59", "-.5", "17003.", " Malta"],
]
TYPED = [
    ("5001", "10001", 'FRAME 7", "OAK"', 3, dt.datetime(2022, 3, 4, 10, 11, 12), 2.5, 17001, "France"),
    ("C5002", "POST", "two\nlines, one caf\xe9 ", -1, dt.datetime(2022, 3, 4, 9, 5), 10.0, 17002, None),
    ("5003", "10001", None, 7, None, 0.0, None, "EIRE"),
    ("5003", "10001", None, 7, None, 0.0, None, "EIRE"),
    ("5004", "D", "x" * 200_000, 1, dt.datetime(2021, 12, 31, 23, 59), -0.5, 17003, " Malta"),
]


def export(records, end="\r\n", quoting=csv.QUOTE_MINIMAL) -> bytes:
    out = io.StringIO(newline="")
    csv.writer(out, lineterminator=end, quoting=quoting).writerows([HEADER, *records])
    return out.getvalue().encode("latin-1")


def files(spark, *contents):
    rows = [(i, f"part-{i}.csv", bytearray(c)) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, "file_id bigint, file_name string, content binary")


def test_lines_do_not_depend_on_files_or_quoting(spark):
    for contents in (
        [export(RECORDS)],
        [export([]), export(RECORDS[:2], "\n"), b"", export(RECORDS[2:], "\r\n", csv.QUOTE_ALL)],
    ):
        rows = [tuple(r) for r in typed_export_lines(files(spark, *contents)).collect()]
        assert sorted(rows, key=repr) == sorted(TYPED, key=repr)


@pytest.mark.parametrize("place,text", [(3, "2.5"), (3, "12d"), (4, "yesterday"), (5, "NaN"), (6, "17001.5")])
def test_unreadable_text_fails_the_job(spark, place, text):
    record = list(RECORDS[0])
    record[place] = text
    with pytest.raises(Exception, match="unreadable"):
        typed_export_lines(files(spark, export([record]))).collect()


@pytest.mark.parametrize("end,quoting", [("\r\n", csv.QUOTE_MINIMAL), ("\n", csv.QUOTE_ALL)])
def test_a_file_is_cut_at_record_ends_only(end, quoting):
    records = [r[:2] + [text] + r[3:] for r in RECORDS[:4] for text in ('a "b"\n"', "\n\n", '""', "plain", '"\r\n,')]
    whole = export(records, end, quoting)
    for size in range(1, 400, 7):
        cut = list(pieces(whole, size))
        assert cut[0][0] + b"".join(c for _, c in cut) == whole
        assert [[x or "" for x in r] for h, c in cut for r in parse_records(h, c)] == records
    assert len(list(pieces(whole, 1))) == len(records)
    assert list(pieces(export([]))) == list(pieces(b"")) == []


def test_many_tasks_parse_one_file(spark):
    exports = files(spark, export(RECORDS[:2] * 500))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = export_records(exports, piece_bytes=2000).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(r["count"] for r in tasks) == 1000 and len(tasks) > 4
