"""Test the Excel reader with synthetic workbooks, including corrupt ones."""

from datetime import date, datetime, timezone

import pytest

from cupel import read_excel
from cupel.sources import workbooks, xlsx
from tests.helpers import collect_sorted_values
from tests.xlsx_files import RawCell, workbook


def read_single_cell(value, properties=""):
    rows = xlsx.Workbook(workbook({"Tab": [[value]]}, properties)).rows("Tab")
    return dict(rows)[1].get(1)


@pytest.mark.parametrize(
    "value, cell",
    [
        (" 007\n", ("text", " 007\n", None)),
        ("a_x000D_b_x005F_x000D_", ("text", "a\rb_x000D_", None)),
        (
            RawCell(
                't="inlineStr"><is><r><t>ri</t></r><r><t>ch</t></r><rPh><t>hint</t></rPh></is>'
            ),
            ("text", "rich", None),
        ),
        (RawCell('t="str"><f>A2&amp;A3</f><v>joined</v>'), ("text", "joined", None)),
        (RawCell('s="3"><f>1+1</f><v>2</v>'), ("number", None, 2.0)),
        (RawCell('s="2"><v>45444.5</v>'), ("date", None, 45444.5)),
        (RawCell('t="d"><v>2024-06-01T12:00:00</v>'), ("date", None, 45444.5)),
        (False, ("boolean", None, 0.0)),
        (RawCell('t="e"><v>#DIV/0!</v>'), None),
        (RawCell("><f>1+1</f>"), None),
        ("", None),
    ],
)
def test_parses_cell_types(value, cell):
    assert read_single_cell(value) == cell


def test_converts_dates_from_1904_date_system():
    assert read_single_cell(
        RawCell('s="1"><v>0</v>'), '<workbookPr date1904="1"/>'
    ) == read_single_cell(date(1904, 1, 1))


def test_partially_corrupt_workbook_yields_no_records(frame):
    content = workbook({"Tab": [["id"], [1], [RawCell('t="s"><v>99</v>')]]})
    uploads_df = frame(
        "file_id long, delivery_date date, xlsx_bytes binary", [(1, None, content)]
    )
    scanned_df = workbooks.scan_sheets(uploads_df, workbooks.sheet_map(sites=None))
    assert collect_sorted_values(scanned_df, "bronze_table", "status", "row_no") == [
        ("sites", "unreadable", None)
    ]


def test_matches_columns_by_name_and_infers_types_across_workbooks(
    spark, write, tmp_path
):
    write(
        "up/a.xlsx",
        workbook(
            {
                "First": [
                    ["id", "area", "opened", "code"],
                    [1, 2, date(2024, 6, 1), 7],
                ],
                "Z": [],
            }
        ),
    )
    write(
        "up/b.xlsx",
        workbook({"Other name": [["code", "area", "id"], [], ["x", 2.5, 2]]}),
    )
    sites_df = read_excel(spark, f"{tmp_path}/up").select(
        "id", "area", "opened", "code"
    )
    assert [data_type for _, data_type in sites_df.dtypes] == [
        "int",
        "double",
        "timestamp",
        "string",
    ]
    assert collect_sorted_values(sites_df) == [
        (1, 2.0, datetime(2024, 6, 1, tzinfo=timezone.utc), "7"),
        (2, 2.5, None, "x"),
    ]


def test_reads_named_sheet_with_explicit_schema(spark, write):
    path = write(
        "a.xlsx",
        workbook(
            {
                "First": [["id"], [9]],
                "It's & more": [["id", "note"], [1, 5], [1.5, "five"]],
            }
        ),
    )
    assert collect_sorted_values(
        read_excel(spark, path, "It's & more", "id int, note string")
    ) == [(None, "five"), (1, None)]


def test_missing_sheet_raises_error(spark, write):
    with pytest.raises(OSError, match="no_sheet"):
        read_excel(spark, write("a.xlsx", workbook({"Devices": [["id"]]})), "devices")
