"""Round trips through the CSV, JSON payload and workbook codecs."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
from wattline.sources.workbooks import decode_workbook, read_workbooks, workbook_bytes, write_workbooks


def test_workbook_bytes_decode_back():
    data = workbook_bytes(["date", "h00", "version"], [(5, ["2024-01-02", " 1.5", None]), (4, ["2024-01-01", "n/d", "TX1"])], 3)
    assert list(decode_workbook(data, 3)) == [
        (4, {"date": "2024-01-01", "h00": "n/d", "version": "TX1"}),
        (5, {"date": "2024-01-02", "h00": " 1.5"}),
    ]


def test_workbooks_written_and_decoded_in_parallel(spark, scratch):
    rows = [
        ("book_a.xlsx", 4, "2024-01-01", "1", None),
        ("book_a.xlsx", 4, "2024-01-01", "1", None),
        ("book_a.xlsx", 5, None, None, None),
        ("book_b.xlsx", 7, "2024-01-02", "<&>", "TXR"),
    ]
    df = spark.createDataFrame(rows, "book string, sheet_row long, date string, h00 string, version string")
    folder = f"{scratch}/books"
    written = {r.file: r.rows for r in write_workbooks(df, folder, "book", "sheet_row", ["date", "h00", "version"], 3, optional=["version"]).collect()}
    assert written == {"book_a.xlsx": 2, "book_b.xlsx": 1}
    back = sorted(tuple(r) for r in read_workbooks(spark, folder, ["date", "h00", "version"], 3).collect())
    assert back == [("book_a.xlsx", 4, "2024-01-01", "1", None), ("book_b.xlsx", 7, "2024-01-02", "<&>", "TXR")]


def test_numeric_date_cells_are_serial_dates_but_text_digits_stay_text():
    import io
    import zipfile

    data = workbook_bytes(["date", "h00"], [(4, ["45000", "1"])], 3)
    # Turn the written text cell A4 into a numeric cell holding the same serial.
    buf = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(data)) as src, zipfile.ZipFile(buf, "w") as dst:
        for item in src.namelist():
            body = src.read(item)
            if item == "xl/worksheets/sheet1.xml":
                text = body.decode()
                text = text.replace(
                    '<c r="A4" t="inlineStr"><is><t xml:space="preserve">45000</t></is></c>',
                    '<c r="A4"><v>45000</v></c>',
                )
                body = text.encode()
            dst.writestr(item, body)
    assert list(decode_workbook(buf.getvalue(), 3)) == [(4, {"date": "2023-03-15", "h00": "1"})]
    assert list(decode_workbook(data, 3)) == [(4, {"date": "45000", "h00": "1"})]
