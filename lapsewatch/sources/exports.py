"""CSV exports of invoice lines, stored as whole files in a table.

Fields may hold line breaks, so a file cannot be cut at any line. A line break
ends a record when the number of quotes before it is even. Files are cut at
such places, which takes only fast searches for two characters, and the pieces
are dealt over all tasks to be parsed.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.dates import parse_invoice_ts

# Columns of the typed table and the names the export gives them.
EXPORT_COLUMNS = {
    "invoice": "Invoice",
    "stock_code": "StockCode",
    "description": "Description",
    "quantity": "Quantity",
    "invoice_date": "InvoiceDate",
    "price": "Price",
    "customer_id": "Customer ID",
    "country": "Country",
}
PIECE_BYTES = 8 << 20
_WHOLE = r"^[+-]?\d+$"
_WHOLE_FLOAT = r"^\d+(\.0*)?$"
_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _record_end(content: bytes, start: int, at: int) -> int:
    """Where the record that holds position ``at`` ends, if one starts at ``start``."""
    odd = content.count(b'"', start, at) % 2
    while (line := content.find(b"\n", at)) >= 0:
        odd ^= content.count(b'"', at, line) % 2
        at = line + 1
        if not odd:
            return at
    return len(content)


def pieces(content: bytes, size: int = PIECE_BYTES) -> Iterator[tuple[bytes, bytes]]:
    """The header of a file with whole records of about ``size`` bytes at a time.

    Fields that hold a quote must be quoted themselves. If one is not, a piece
    may start inside a record; parsing then fails, as its fields do not add up.
    """
    at = head = _record_end(content, 0, 0)
    while at < len(content):
        end = _record_end(content, at, min(at + size, len(content)))
        yield content[:head], content[at:end]
        at = end


def parse_records(header: bytes, content: bytes, encoding: str = "latin-1") -> list[list[str | None]]:
    """Records in the order of ``EXPORT_COLUMNS``; empty fields are null."""
    csv.field_size_limit(max(csv.field_size_limit(), len(content)))
    names = next(csv.reader(io.StringIO(header.decode(encoding), newline=""), strict=True))
    places = [names.index(name) for name in EXPORT_COLUMNS.values()]
    rows = []
    for record in csv.reader(io.StringIO(content.decode(encoding), newline=""), strict=True):
        if len(record) != len(names):
            raise ValueError(f"record {len(rows) + 1} has {len(record)} fields, its header {len(names)}")
        rows.append([record[i] or None for i in places])
    return rows


def export_records(exports: DataFrame, content: str = "content", piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """All records of all files as text columns."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data in batch["content"]:
                for header, records in pieces(data, piece_bytes):
                    yield pd.DataFrame({"header": [header], "records": [records]})

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for header, records in zip(batch["header"], batch["records"]):
                yield pd.DataFrame(parse_records(header, records), columns=list(EXPORT_COLUMNS), dtype=object)

    dealt = exports.select(F.col(content).alias("content")).mapInPandas(cut, "header binary, records binary").hint("repartition")
    return dealt.mapInPandas(parse, ", ".join(f"{c} string" for c in EXPORT_COLUMNS))


def _strict(name: str, pattern: str, kind: str, text: Column | None = None) -> Column:
    """A text column as a number. Text that is none fails the job."""
    number = (F.col(name) if text is None else text).try_cast(kind)
    unreadable = F.raise_error(F.concat(F.lit(f"unreadable {name}: "), F.col(name))).cast(kind)
    return F.when(F.col(name).isNull(), F.lit(None).cast(kind)).when(F.col(name).rlike(pattern) & number.isNotNull(), number).otherwise(unreadable).alias(name)


def typed_export_lines(exports: DataFrame) -> DataFrame:
    """Typed invoice lines of all files, repeats kept."""
    return export_records(exports).select(
        "invoice",
        "stock_code",
        "description",
        _strict("quantity", _WHOLE, "long"),
        parse_invoice_ts(F.col("invoice_date")).alias("invoice_ts"),
        _strict("price", _NUMBER, "double"),
        _strict("customer_id", _WHOLE_FLOAT, "long", F.regexp_replace("customer_id", r"\.0*$", "")),
        "country",
    )
