"""Per-file parser for the workbook scan: unzip an .xlsx file and read a sheet's stored cell values.

This module runs in Python workers. It imports nothing from the package and is shipped with the job, so
the package does not need to be installed on executors.
"""

from __future__ import annotations

import io
import posixpath
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from string import digits
from xml.etree.ElementTree import Element, ParseError, iterparse

# Exceptions raised by zipfile and the XML parser for corrupt, encrypted or non-XLSX files.
CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    struct.error,
    ParseError,
    LookupError,
    ValueError,
    EOFError,
    OSError,
    RuntimeError,
)

# The IDs of Excel's built-in date and time formats.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")
_EXCEL_EPOCH = datetime(1899, 12, 30)
_DAYS_FROM_1900_TO_1904 = 1462

Cell = tuple[str, str | None, float | None]
"""Cell type (text, number, boolean or date), text value and numeric value. Dates are days since 1899-12-30."""


class Workbook:
    def __init__(self, content: bytes):
        self._zip = zipfile.ZipFile(io.BytesIO(content))
        workbook_part = {
            rel_type: part for rel_type, part in self._relations("").values()
        }["officeDocument"]
        relations = self._relations(workbook_part)
        parts = dict(relations.values())
        self.sheets = {
            sheet.attrib["name"]: relations[
                {_strip_namespace(key): value for key, value in sheet.items()}["id"]
            ][1]
            for sheet in self._elements(workbook_part, "sheet")
        }
        is_1904 = any(
            props.get("date1904") in ("1", "true")
            for props in self._elements(workbook_part, "workbookPr")
        )
        self._date_offset = _DAYS_FROM_1900_TO_1904 if is_1904 else 0
        self._strings = [
            _text(item) for item in self._elements(parts.get("sharedStrings"), "si")
        ]
        self._date_styles = self._find_date_styles(parts.get("styles"))

    def rows(self, sheet_name: str) -> Iterator[tuple[int, dict[int, Cell]]]:
        """Yield each row's number and its non-null cells, keyed by column number."""
        row_no = 0
        for row in self._elements(self.sheets[sheet_name], "row"):
            row_no = int(row.get("r", row_no + 1))
            column_no = 0
            cells = {}
            for element in row:
                column_no = (
                    _column_number(element.get("r", "").rstrip(digits)) or column_no + 1
                )
                if cell := self._cell(element):
                    cells[column_no] = cell
            yield row_no, cells

    def _cell(self, element: Element) -> Cell | None:
        namespace = element.tag.removesuffix("c")
        cell_type = element.get("t", "n")
        value = element.findtext(namespace + "v")
        if cell_type == "inlineStr":
            value = "".join(map(_text, element.findall(namespace + "is")))
        elif cell_type == "s" and value:
            value = self._strings[int(value)]
        elif cell_type == "str" and value:
            value = _unescape(value)
        if not value or cell_type == "e":
            return None
        if cell_type == "b":
            return "boolean", None, float(value.strip() in ("1", "true"))
        if cell_type == "d":
            return (
                "date",
                None,
                (datetime.fromisoformat(value).replace(tzinfo=None) - _EXCEL_EPOCH)
                / timedelta(days=1),
            )
        if cell_type != "n":
            return "text", value, None
        if int(element.get("s", 0)) in self._date_styles:
            return "date", None, float(value) + self._date_offset
        return "number", None, float(value)

    def _find_date_styles(self, part: str | None) -> set[int]:
        is_date = dict.fromkeys(_DATE_FORMAT_IDS, True)
        for formats in self._elements(part, "numFmts"):
            for custom_format in formats:
                format_code = _FORMAT_LITERALS.sub(
                    "", custom_format.attrib["formatCode"]
                )
                is_date[int(custom_format.attrib["numFmtId"])] = bool(
                    re.search("[ymdhs]", format_code, re.IGNORECASE)
                )
        format_ids = [
            int(style.get("numFmtId", 0))
            for styles in self._elements(part, "cellXfs")
            for style in styles
        ]
        return {
            style_index
            for style_index, format_id in enumerate(format_ids)
            if is_date.get(format_id)
        }

    def _relations(self, part: str) -> dict[str, tuple[str, str]]:
        """Return the type and target path of each relationship of `part`, keyed by relationship ID."""
        folder, name = posixpath.split(part)
        return {
            rel.attrib["Id"]: (
                posixpath.basename(rel.attrib["Type"]),
                posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
                    "/"
                ),
            )
            for rel in self._elements(
                posixpath.join(folder, "_rels", f"{name}.rels"), "Relationship"
            )
        }

    def _elements(self, part: str | None, tag: str) -> Iterator[Element]:
        """Stream the elements matching `tag` from an XML part, clearing each after use to free memory."""
        if part is None:
            return
        namespaced_suffix = "}" + tag
        with self._zip.open(part) as stream:
            for _, element in iterparse(stream):
                if element.tag.endswith(namespaced_suffix) or element.tag == tag:
                    yield element
                    element.clear()


def _strip_namespace(tag: str) -> str:
    return tag.rpartition("}")[2]


def _text(element: Element) -> str:
    """Return an element's plain text or concatenated rich text runs, excluding phonetic hints."""
    nodes = [
        node
        for child in element
        for node in (child if _strip_namespace(child.tag) == "r" else [child])
    ]
    return _unescape(
        "".join(node.text or "" for node in nodes if _strip_namespace(node.tag) == "t")
    )


def _unescape(text: str) -> str:
    return (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter.upper()) - ord("A") + 1
    return number


def iter_sheet_rows(
    content: bytes, sheets: list[tuple[str, str | None]]
) -> Iterator[dict]:
    """For each (bronze table, sheet name), yield the data rows, then one row with the sheet's status and header.

    A null sheet name selects the first sheet. A corrupt workbook raises one of `CORRUPT_WORKBOOK_ERRORS`,
    possibly after some rows have been yielded.
    """
    workbook = Workbook(content)
    for bronze_table, requested_sheet in sheets:
        sheet_name = (
            next(iter(workbook.sheets), None)
            if requested_sheet is None
            else requested_sheet
        )
        header: dict[int, str] = {}
        for row_no, cells in (
            workbook.rows(sheet_name) if sheet_name in workbook.sheets else ()
        ):
            if row_no == 1:
                header = {
                    column_no: text or f"{number:.15g}"
                    for column_no, (_, text, number) in cells.items()
                }
            elif record := {
                header[column_no]: cell
                for column_no, cell in cells.items()
                if column_no in header
            }:
                yield dict(
                    bronze_table=bronze_table, row_no=row_no, cells=list(record.items())
                )
        status = "ok" if sheet_name in workbook.sheets else "no_sheet"
        yield dict(
            bronze_table=bronze_table, status=status, header=list(header.values())
        )
