"""Readers: the spreadsheet CSV export and the run-record reader (inputs made up for the test)."""

import datetime as dt

from lapsewatch.operators import cleaning
from lapsewatch.sources.tables import read_invoice_csv

CSV = (
    "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country\n"
    "1001,A,mug,2,2011-12-09 12:00:00,5.00,1.0,France\n"
    '1003,B,"frame 7"", oak",3,2011-09-10 12:01:00,2.50,2.0,Germany\n'
    "1004,A,caf\xe9 mug,1,9/1/2011 9:05,5.00,,\n"
)


def test_csv_export_is_read_as_text_and_cast(spark, tmp_path):
    path = tmp_path / "lines.csv"
    path.write_bytes(CSV.encode("latin-1"))
    raw = read_invoice_csv(spark, str(path))
    rows = raw.orderBy("invoice").collect()
    assert [r["invoice"] for r in rows] == ["1001", "1003", "1004"]
    assert rows[1]["description"] == 'frame 7", oak'
    assert rows[2]["description"] == "caf\xe9 mug"
    assert rows[2]["customer_id"] is None and rows[2]["country"] is None
    typed = {r["invoice"]: r for r in cleaning.type_lines(raw).collect()}
    assert typed["1004"]["invoice_ts"] == dt.datetime(2011, 9, 1, 9, 5)
    assert typed["1003"]["customer_id"] == 2
