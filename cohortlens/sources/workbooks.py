"""Rows of one sheet from .xlsx workbooks.

Spark has no Excel source, so files are decoded on the executors by
``mapInArrow``: each task opens its files with ``zipfile`` and streams the
sheet XML.  Work is spread per file and nothing passes through the driver.

Decoded: shared strings (rich text joined), inline strings, formula results
(the stored value), booleans and numbers as written; error values are listed
apart and absent cells are left out.  Row 1 names the columns.
"""

from __future__ import annotations

import io
import re
import zipfile
import zlib
from collections.abc import Iterator
from itertools import chain, islice
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.numbers import parse_double, whole_number_parts
from cohortlens.schema import CONTRACT_COLUMNS, INTEGER_COLUMNS, NUMBER_COLUMNS
from cohortlens.sources.ingest import MissingColumnsError, type_fact_rows

SHEET = "Combined"

_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"([A-Z]+)([0-9]*)")

# What a damaged, cut off or encrypted file raises while it is decoded.
_DAMAGED = (zipfile.BadZipFile, zlib.error, ET.ParseError, LookupError, ValueError, EOFError, OSError, RuntimeError)

_ROWS_PER_BATCH = 5_000
_DECODED = pa.schema(
    [
        ("workbook", pa.string()),
        ("file_modified_at", pa.timestamp("us", tz="UTC")),
        ("problem", pa.string()),
        ("headers", pa.list_(pa.string())),
        ("sheet_row", pa.int64()),
        ("cells", pa.map_(pa.string(), pa.string())),
        ("errors", pa.list_(pa.string())),
    ]
)
DECODED_SCHEMA = (
    "workbook string, file_modified_at timestamp, problem string, headers array<string>, "
    "sheet_row bigint, cells map<string,string>, errors array<string>"
)


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    """Text of a string item: its own or that of its runs, without reading aids."""
    return "".join(t.text or "" for path in (f"{_NS}t", f"{_NS}r/{_NS}t") for t in node.findall(path))


def _sheet_path(zf: zipfile.ZipFile, sheet: str) -> str | None:
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    rel_id = next((s.get(f"{_REL_NS}id") for s in book.iter(f"{_NS}sheet") if s.get("name") == sheet), None)
    if rel_id is None:
        return None
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    target = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL_NS}Relationship")}[rel_id].lstrip("/")
    return target if target.startswith("xl/") else f"xl/{target}"


def _row_cells(row, shared: list[str]) -> dict[int, tuple[str, bool]]:
    """{column index: (text, whether it is an error value)} of the cells that hold a value."""
    cells, position = {}, 0
    for c in row.iter(f"{_NS}c"):
        ref = _CELL_REF.match(c.get("r") or "")
        index = _column_index(ref.group(1)) if ref else position
        position = index + 1
        kind, v, inline = c.get("t"), c.find(f"{_NS}v"), c.find(f"{_NS}is")
        text = "" if v is None else v.text or ""
        if kind == "inlineStr":
            text = "" if inline is None else _text(inline)
        elif kind == "s" and text:
            text = shared[int(text)]
        elif kind == "b" and text:
            text = "TRUE" if text == "1" else "FALSE"
        if text:
            cells[index] = (text, kind == "e")
    return cells


def decode_sheet(content: bytes, sheet: str = SHEET) -> tuple[list[str], dict[int, tuple[dict[str, str], list[str]]]] | None:
    """The names in row 1 and, by row number, ({column: text}, columns with an
    error value) of each later row that holds a value; None without the sheet.
    Of columns with the same name the first counts."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    path = _sheet_path(zf, sheet)
    if path is None:
        return None
    shared: list[str] = []
    if "xl/sharedStrings.xml" in zf.namelist():
        shared = [_text(si) for si in ET.fromstring(zf.read("xl/sharedStrings.xml")).iter(f"{_NS}si")]
    names: dict[int, str] = {}
    rows: dict[int, tuple[dict[str, str], list[str]]] = {}
    number = 0
    with zf.open(path) as fh:
        for _, row in ET.iterparse(fh, events=("end",)):
            if row.tag != f"{_NS}row":
                continue
            number = int(row.get("r") or number + 1)
            cells = _row_cells(row, shared)
            row.clear()
            if number == 1:
                for index, (text, _) in sorted(cells.items()):
                    if text not in names.values():
                        names[index] = text
            elif cells:
                named = {names[i]: cell for i, cell in cells.items() if i in names}
                rows[number] = (
                    {name: text for name, (text, error) in named.items() if not error},
                    [name for name, (_, error) in named.items() if error],
                )
    return list(names.values()), rows


def _file_rows(workbook: str, when, content: bytes | None, sheet: str) -> Iterator[tuple]:
    """One row about the file, without a row number, then one for each sheet row."""
    problem, names, rows = None, None, {}
    try:
        found = decode_sheet(content or b"", sheet)
    except _DAMAGED:
        problem = "not a readable workbook"
    else:
        if found is None:
            problem = f"no sheet named {sheet}"
        else:
            names, rows = found
    yield workbook, when, problem, names, None, None, None
    for number in range(2, max(rows, default=1) + 1):
        cells, errors = rows.get(number, ({}, []))
        yield workbook, when, None, None, number, list(cells.items()), errors


def decode_workbooks(files: DataFrame, sheet: str = SHEET) -> DataFrame:
    """Decoded rows of workbook files (workbook, file_modified_at, content).

    Each file gives one row without ``sheet_row`` that carries its column
    names or its problem, and one row per sheet row from 2 to the last that
    holds a value.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files_of_batch = (tuple(column[i].as_py() for column in batch.columns) for i in range(batch.num_rows))
            rows = chain.from_iterable(_file_rows(*file, sheet) for file in files_of_batch)
            while part := list(islice(rows, _ROWS_PER_BATCH)):
                arrays = [pa.array(values, field.type) for values, field in zip(zip(*part), _DECODED)]
                yield pa.RecordBatch.from_arrays(arrays, schema=_DECODED)

    return files.select("workbook", "file_modified_at", "content").mapInArrow(decode, DECODED_SCHEMA)


def _rejected(column: str) -> Column:
    """Whether a number cell holds an error value or text that gives no value."""
    text = F.col("cells").getItem(column)
    unread = parse_double(text).isNull()
    if column in INTEGER_COLUMNS:
        readable, fraction, value = whole_number_parts(text)
        unread = ~readable | fraction | value.isNull()
    visible = text.rlike(r"(?U)\S")
    return F.array_contains("errors", column) | F.coalesce(visible & F.coalesce(unread, F.lit(True)), F.lit(False))


def _fraction(column: str) -> Column:
    readable, fraction, _ = whole_number_parts(F.col("cells").getItem(column))
    return F.when(readable & fraction, F.lit(column))


def check_workbooks(decoded: DataFrame) -> DataFrame:
    """One row per file: n_rows, n_rejected_rows, missing_columns and, for a
    refused file, the reason.

    A file is refused when it cannot be read, lacks the sheet or a contract
    column, or holds a fraction where a whole number belongs.  Counts and
    columns of a file that cannot be read are NULL.
    """
    rejected = F.lit(False)
    for c in NUMBER_COLUMNS:
        rejected = rejected | _rejected(c)
    fractions = F.array_compact(F.array(*[_fraction(c) for c in INTEGER_COLUMNS]))
    marked = decoded.select(
        "workbook", "problem", "headers", "sheet_row", rejected.alias("rejected"), fractions.alias("fractions")
    )
    files = marked.groupBy("workbook").agg(
        F.max("problem").alias("problem"),
        F.max("headers").alias("headers"),
        F.count("sheet_row").alias("n"),
        F.count_if(F.col("sheet_row").isNotNull() & F.col("rejected")).alias("n_rejected"),
        F.min(F.when(F.size("fractions") > 0, F.struct("sheet_row", "fractions"))).alias("fraction"),
    )
    missing = F.array_except(F.array(*[F.lit(c) for c in CONTRACT_COLUMNS]), F.col("headers"))
    reason = F.coalesce(
        F.col("problem"),
        F.when(F.size(missing) > 0, F.concat(F.lit("missing contract columns: "), F.array_join(missing, ", "))),
        F.concat(
            F.lit("not a whole number in row "), F.col("fraction.sheet_row").cast("string"),
            F.lit(": "), F.array_join("fraction.fractions", ", "),
        ),
    )
    readable = F.col("problem").isNull()
    return files.select(
        "workbook",
        F.when(readable, F.col("n")).alias("n_rows"),
        F.when(readable, F.col("n_rejected")).alias("n_rejected_rows"),
        missing.alias("missing_columns"),
        reason.alias("reason"),
    )


def _raw_rows(decoded: DataFrame) -> DataFrame:
    cells = [F.col("cells").getItem(c).alias(c) for c in CONTRACT_COLUMNS]
    return decoded.filter("sheet_row is not null").select("workbook", "sheet_row", "file_modified_at", *cells)


def accepted_rows(decoded: DataFrame, checked: DataFrame) -> DataFrame:
    """Typed fact rows, with their file time, of the files not refused."""
    refused = checked.filter("reason is not null").select("workbook")
    return type_fact_rows(_raw_rows(decoded.join(refused, "workbook", "left_anti")), ("file_modified_at",))


def read_workbooks(spark: SparkSession, path: str, sheet: str = SHEET, glob: str = "*.xlsx") -> DataFrame:
    """Raw rows of the workbooks under ``path``: workbook, sheet_row,
    file_modified_at and every contract column as text.

    Fails naming every contract column that some workbook lacks, or a
    workbook that cannot be read; columns outside the contract are dropped.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(path)
    name = F.element_at(F.split("path", "/"), -1)
    decoded = decode_workbooks(
        files.select(name.alias("workbook"), F.col("modificationTime").alias("file_modified_at"), "content"), sheet
    )
    heads = decoded.filter("sheet_row is null")
    broken = heads.filter("problem is not null").select("workbook", "problem").first()
    if broken:
        raise ValueError(f"{broken.workbook}: {broken.problem}")
    wanted = F.array(*[F.lit(c) for c in CONTRACT_COLUMNS])
    gaps = heads.select(F.explode(F.array_except(wanted, F.col("headers"))).alias("missing")).distinct()
    missing = sorted((r.missing for r in gaps.collect()), key=CONTRACT_COLUMNS.index)
    if missing:
        raise MissingColumnsError(missing)
    return _raw_rows(decoded)
