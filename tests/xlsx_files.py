"""Helpers for building small .xlsx files in tests."""

import io
import zipfile
from datetime import date
from xml.sax.saxutils import escape, quoteattr

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

# Style 1 is a built-in date format, style 2 a custom one, and style 3 a number format with quoted date tokens.
STYLES_XML = (
    '<numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/>'
    '<numFmt numFmtId="165" formatCode="[Red]0.0 &quot;days&quot;"/></numFmts>'
    '<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>'
    '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
)


class RawCell(str):
    """A cell given as the XML that follows its address, such as `t="e"><v>#N/A</v>`."""


def workbook(sheets, properties=""):
    """Build .xlsx bytes from a mapping of sheet names to rows. Worksheet parts are numbered in reverse tab order."""
    shared_strings = []

    def render_cell(address, value):
        if isinstance(value, RawCell):
            return f'<c r="{address}" {value}</c>'
        if isinstance(value, str):
            shared_strings.append(
                f'<si><t xml:space="preserve">{escape(value, {chr(13): "&#13;"})}</t></si>'
            )
            return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'
        if isinstance(value, bool):
            return f'<c r="{address}" t="b"><v>{int(value)}</v></c>'
        if isinstance(value, date):
            return (
                f'<c r="{address}" s="1"><v>{(value - date(1899, 12, 30)).days}</v></c>'
            )
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def render_relationship(rel_id, rel_type, target):
        return f'<Relationship Id="{rel_id}" Type="{DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'

    parts, sheets_xml = {}, ""
    rels_xml = render_relationship(
        "styles", "styles", "styles.xml"
    ) + render_relationship("strings", "sharedStrings", "/xl/sharedStrings.xml")
    for sheet_id, (name, rows) in zip(range(len(sheets), 0, -1), sheets.items()):
        rows_xml = "".join(
            f'<row r="{n}">{"".join(render_cell(f"{chr(65 + col_idx)}{n}", value) for col_idx, value in enumerate(row))}</row>'
            for n, row in enumerate(rows, 1)
        )
        worksheet_xml = f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        parts[f"xl/worksheets/sheet{sheet_id}.xml"] = worksheet_xml
        sheets_xml += (
            f'<sheet name={quoteattr(name)} sheetId="{sheet_id}" r:id="tab{sheet_id}"/>'
        )
        rels_xml += render_relationship(
            f"tab{sheet_id}", "worksheet", f"worksheets/sheet{sheet_id}.xml"
        )
    root_rel_xml = render_relationship("a", "officeDocument", "xl/workbook.xml")
    parts |= {
        "_rels/.rels": f'<Relationships xmlns="{PACKAGE_RELS_NS}">{root_rel_xml}</Relationships>',
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELS_NS}">{properties}<sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{PACKAGE_RELS_NS}">{rels_xml}</Relationships>',
        "xl/styles.xml": f'<styleSheet xmlns="{SPREADSHEET_NS}">{STYLES_XML}</styleSheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{"".join(shared_strings)}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path, text in parts.items():
            archive.writestr(path, text)
    return buffer.getvalue()
