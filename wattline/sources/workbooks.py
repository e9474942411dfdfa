"""XLSX workbooks: write one per group of rows, decode many in parallel.

There is no Excel data source in Spark, so the codec works on the bytes:
an XLSX file is a zip of SpreadsheetML parts.  Writing builds the parts for one
workbook per group inside ``applyInPandas`` (a workbook is one file, written
by one task).  Decoding reads files with the ``binaryFile`` source and parses
each one in ``mapInPandas``, emitting the file name and sheet row of every
data row, so thousands of workbooks decode on as many tasks.

Supported on read: shared and inline strings, plain and formula string
cells, numbers, booleans and sparse rows; a numeric cell (not a text cell)
under the ``date`` header is taken as an Excel serial date.
"""

from __future__ import annotations

import datetime as _dt
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape

import pandas as pd
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG = "http://schemas.openxmlformats.org/package/2006/relationships"
_EXCEL_EPOCH = _dt.date(1899, 12, 30)  # day 0 of Excel's 1900 date system

# Fixed package parts of a one-sheet workbook.
_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    '<Override PartName="/xl/worksheets/sheet1.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
    "</Types>"
)
_ROOT_RELS = (
    f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><Relationships xmlns="{_PKG}">'
    f'<Relationship Id="rId1" Type="{_REL}/officeDocument" Target="xl/workbook.xml"/></Relationships>'
)
_WORKBOOK = (
    f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><workbook xmlns="{_MAIN}" xmlns:r="{_REL}">'
    '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
)
_WORKBOOK_RELS = (
    f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><Relationships xmlns="{_PKG}">'
    f'<Relationship Id="rId1" Type="{_REL}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>'
)
# Characters that XML forbids or rewrites are stored as _xHHHH_, as spreadsheets do.
_TO_ESCAPE = re.compile("[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4}_)")
_ESCAPED = re.compile("_x([0-9A-Fa-f]{4})_")


def _arrow_uri(folder: str) -> str:
    """Hadoop-style ``file:/x`` to the ``file:///x`` form Arrow expects; others unchanged."""
    if folder.startswith("file:") and not folder.startswith("file://"):
        return "file://" + folder[len("file:"):]
    if folder.startswith("/"):
        return "file://" + folder
    return folder


def column_letters(index: int) -> str:
    """0 -> A, 25 -> Z, 26 -> AA."""
    letters = ""
    index += 1
    while index:
        index, rem = divmod(index - 1, 26)
        letters = chr(65 + rem) + letters
    return letters


def column_index(letters: str) -> int:
    """A -> 0, Z -> 25, AA -> 26."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _cell(ref: str, text: str) -> str:
    value = escape(_TO_ESCAPE.sub(lambda m: f"_x{ord(m[0]):04X}_", text))
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{value}</t></is></c>'


def workbook_bytes(header: Sequence[str], rows: Sequence[tuple[int, Sequence[str | None]]], header_row: int) -> bytes:
    """An XLSX holding ``header`` on ``header_row`` and each (sheet_row, cells) row.

    Cells are written as text; ``None`` leaves the cell out.
    """
    lines = [f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><worksheet xmlns="{_MAIN}"><sheetData>']
    head = "".join(_cell(f"{column_letters(i)}{header_row}", h) for i, h in enumerate(header))
    lines.append(f'<row r="{header_row}">{head}</row>')
    for sheet_row, cells in sorted(rows, key=lambda r: r[0]):
        body = "".join(
            _cell(f"{column_letters(i)}{sheet_row}", v) for i, v in enumerate(cells) if v is not None
        )
        if body:
            lines.append(f'<row r="{sheet_row}">{body}</row>')
    lines.append("</sheetData></worksheet>")
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("[Content_Types].xml", _CONTENT_TYPES)
        z.writestr("_rels/.rels", _ROOT_RELS)
        z.writestr("xl/workbook.xml", _WORKBOOK)
        z.writestr("xl/_rels/workbook.xml.rels", _WORKBOOK_RELS)
        z.writestr("xl/worksheets/sheet1.xml", "".join(lines))
    return buf.getvalue()


def _first_sheet(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find(f"{{{_MAIN}}}sheets/{{{_MAIN}}}sheet")
    rid = sheet.get(f"{{{_REL}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels:
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(f"xl/{target}")
    raise ValueError("workbook has no first sheet")


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return [_unescape("".join(t.text or "" for t in si.iter(f"{{{_MAIN}}}t"))) for si in root.iter(f"{{{_MAIN}}}si")]


def _unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: chr(int(m[1], 16)), text)


def _cell_text(c: ET.Element, shared: list[str]) -> str | None:
    kind = c.get("t")
    if kind == "inlineStr":
        return _unescape("".join(t.text or "" for t in c.iter(f"{{{_MAIN}}}t")))
    v = c.find(f"{{{_MAIN}}}v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind == "b":
        return "TRUE" if v.text == "1" else "FALSE"
    return v.text


def decode_workbook(data: bytes, header_row: int) -> Iterator[tuple[int, dict[str, str]]]:
    """(sheet_row, {header: text}) for each row below ``header_row`` with a non-empty cell."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        shared = _shared_strings(z)
        sheet = z.read(_first_sheet(z))
    header: dict[int, str] = {}
    next_row = 0
    for _, row in ET.iterparse(io.BytesIO(sheet)):
        if row.tag != f"{{{_MAIN}}}row":
            continue
        r = int(row.get("r") or next_row + 1)
        next_row = r
        cells: dict[int, str] = {}
        numeric: set[int] = set()
        pos = -1
        for c in row.findall(f"{{{_MAIN}}}c"):
            ref = c.get("r")
            pos = column_index(re.match(r"[A-Z]+", ref).group(0)) if ref else pos + 1
            text = _cell_text(c, shared)
            if text is not None and text != "":
                cells[pos] = text
                if c.get("t") in (None, "n"):
                    numeric.add(pos)
        row.clear()
        if r == header_row:
            header = {i: h.strip() for i, h in cells.items()}
        elif r > header_row and cells:
            named = {header[i]: v for i, v in cells.items() if i in header}
            date_col = next((i for i, h in header.items() if h == "date"), None)
            if date_col in numeric and re.fullmatch(r"[0-9]+(\.[0-9]+)?", named.get("date", "")):
                serial = int(float(named["date"]))
                named["date"] = (_EXCEL_EPOCH + _dt.timedelta(days=serial)).isoformat()
            yield r, named


def write_workbooks(
    df: DataFrame, folder: str, file_col: str, row_col: str, columns: Sequence[str], header_row: int = 3,
    optional: Sequence[str] = (),
) -> DataFrame:
    """Write one workbook per value of ``file_col`` into ``folder``.

    Each distinct (file, row) lands at sheet row ``row_col``; an ``optional``
    column is written only in files where it has a value.  Returns one row per
    written file with its row count.
    """
    cols = list(columns)

    def write_group(pdf: pd.DataFrame) -> pd.DataFrame:
        name = pdf[file_col].iloc[0]
        pdf = pdf.drop_duplicates(subset=[row_col])
        keep = [c for c in cols if c not in optional or pdf[c].notna().any()]
        rows = [
            (int(r[row_col]), [None if pd.isna(r[c]) else str(r[c]) for c in keep])
            for _, r in pdf.iterrows()
        ]
        data = workbook_bytes(keep, rows, header_row)
        filesystem, root = pafs.FileSystem.from_uri(_arrow_uri(folder))
        filesystem.create_dir(root, recursive=True)
        with filesystem.open_output_stream(f"{root}/{name}") as out:
            out.write(data)
        return pd.DataFrame({"file": [name], "rows": [len(rows)]})

    # Copies are removed before grouping, so a workbook's group holds at most
    # its distinct sheet rows however many times rows were repeated.
    return (
        df.select(file_col, row_col, *cols)
        .distinct()
        .groupBy(file_col)
        .applyInPandas(write_group, "file string, rows long")
    )


def read_workbooks(
    spark: SparkSession, folder: str, columns: Sequence[str], header_row: int = 3, glob: str = "*.xlsx"
) -> DataFrame:
    """Decode every workbook under ``folder``: file name, sheet row and named columns as text."""
    out_schema = StructType(
        [StructField("file", StringType()), StructField("sheet_row", LongType())]
        + [StructField(c, StringType()) for c in columns]
    )
    cols = list(columns)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                name = posixpath.basename(path)
                rows = decode_workbook(bytes(content), header_row)
                out = [[name, r, *[named.get(c) for c in cols]] for r, named in rows]
                yield pd.DataFrame(out, columns=out_schema.fieldNames())

    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
    return files.select("path", "content").mapInPandas(decode, out_schema)

