"""Tests that the CSV and Excel queries match the brute-force reference models."""

import re
from collections import Counter
from datetime import UTC, date, datetime, timedelta

from cupel.queries import deliveries, exports, jobs, streams, uploads
from tests import models
from tests.helpers import assert_rows, read_table_rows
from tests.models import (
    DECLARED_COLUMNS,
    STORED_DATASETS,
    group_rows,
    get_column_values,
    cast_records,
)


def read_file_records(data_dir, name):
    files = [
        file
        for file in read_table_rows(data_dir, "csv_files")
        if file["read_path"] == f"landing/{name}.csv"
    ]
    return [
        file | record
        for file in files
        for record in cast_records(
            models.parse_csv_records(file["csv_text"]), DECLARED_COLUMNS[name]
        )
    ]


def test_csv_scan(spark, data_dir):
    assert_rows(
        deliveries.csv_scan(spark, data_dir), read_file_records(data_dir, "accounts")
    )


def read_export_text(data_dir):
    chunks = sorted(
        read_table_rows(data_dir, "payments_export"),
        key=lambda chunk: chunk["piece_no"],
    )
    return "".join(chunk["piece_text"] for chunk in chunks)


def instant(text):
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?)?",
        text or "",
    ):
        return None
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    timestamp = timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    return (
        timestamp.astimezone(UTC)
        if abs(timestamp.utcoffset()) <= timedelta(hours=18)
        else None
    )


def test_large_csv_scan(spark, data_dir):
    expected = cast_records(
        models.parse_csv_records(read_export_text(data_dir)),
        DECLARED_COLUMNS["payments"],
    )
    assert_rows(exports.large_csv_scan(spark, data_dir), expected)


def test_iso_time_inference(spark, data_dir):
    (header, _), records, expected = (
        models.parse_csv(text := read_export_text(data_dir)),
        models.parse_csv_records(text),
        [],
    )
    for column in header:
        raw_values = [record.get(column) for record in records]
        if (
            (inferred_type := models.infer_type(raw_values)) == "string"
            and any(raw_values)
            and all(map(instant, filter(None, raw_values)))
        ):
            inferred_type = "timestamp"
        timestamps = [
            instant(text) if inferred_type == "timestamp" else None
            for text in raw_values
        ]
        for day, n_cells in Counter(
            timestamp and timestamp.date() for timestamp in timestamps
        ).items():
            day_timestamps = [
                timestamp
                for timestamp in timestamps
                if timestamp and timestamp.date() == day
            ]
            expected.append(
                (
                    column,
                    day,
                    inferred_type,
                    n_cells,
                    min(day_timestamps, default=None),
                    max(day_timestamps, default=None),
                )
            )
    assert_rows(exports.iso_time_inference(spark, data_dir), expected)


def test_stream_files_to_bronze(spark, data_dir):
    assert_rows(
        streams.stream_files_to_bronze(spark, data_dir),
        read_file_records(data_dir, "payments"),
    )


def test_raw_key_gate(spark, data_dir):
    expected = []
    for day, name, spec, header, records in models.read_csv_deliveries(data_dir):
        records, keys = cast_records(records, DECLARED_COLUMNS[name]), spec["keys"]
        checks = [
            ("unique", ",".join(keys), len(records) - len(group_rows(records, keys)))
        ]
        checks += [("present", key, int(key not in header)) for key in keys]
        checks += [
            ("not_null", key, sum(record[key] is None for record in records))
            for key in keys
        ]
        expected += [
            (name, day, check, column, len(records), n, n == 0)
            for check, column, n in checks
        ]
    assert_rows(deliveries.raw_key_gate(spark, data_dir), expected)


def test_duplicate_delivery_gate(spark, data_dir):
    silver = models.layer(data_dir, "silver")
    expected = []
    for day, name, _, _, records in models.read_csv_deliveries(data_dir):
        if name in STORED_DATASETS:
            records, silver_groups = cast_records(
                records, DECLARED_COLUMNS[name]
            ), group_rows(silver[name], DECLARED_COLUMNS[name])
            n_overlap = sum(
                len(silver_groups.get(tuple(r.values()), []))
                for r in records
                if None not in r.values()
            )
            n_new = len(models.new_rows(records, silver[name]))
            expected.append(
                (
                    name,
                    day,
                    len(records),
                    len(silver[name]),
                    n_overlap,
                    n_new,
                    n_new > 0,
                )
            )
    assert_rows(deliveries.duplicate_delivery_gate(spark, data_dir), expected)


def test_schema_gate(spark, data_dir):
    expected = []
    for day, name, _, header, records in models.read_csv_deliveries(data_dir):
        if name in STORED_DATASETS:
            types = [
                (
                    c,
                    models.infer_type(r.get(c) for r in records),
                    DECLARED_COLUMNS[name].get(c),
                )
                for c in header
            ]
            passed = all(
                inferred_type == declared_type
                for _, inferred_type, declared_type in types
            )
            for column, inferred_type, declared_type in types:
                status = (
                    "missing_in_table"
                    if declared_type is None
                    else "ok" if inferred_type == declared_type else "type_mismatch"
                )
                expected.append(
                    (name, day, column, inferred_type, declared_type, status, passed)
                )
    assert_rows(deliveries.schema_gate(spark, data_dir), expected)


def test_bronze_refresh(spark, data_dir):
    expected = []
    for day, name, _, header, records in models.read_csv_deliveries(data_dir):
        for position, column in enumerate(header, 1):
            raw_values = [record.get(column) for record in records]
            expected.append(
                (
                    name,
                    day,
                    column,
                    position,
                    models.infer_type(raw_values),
                    len(raw_values),
                    raw_values.count(None),
                )
            )
    assert_rows(jobs.bronze_refresh(spark, data_dir), expected)


def test_csv_bad_record_quarantine(spark, data_dir):
    dataset_by_path = {
        spec["read_path"]: name
        for name, spec in models.read_load_specs(data_dir, "csv").items()
    }
    counts = Counter()
    for file in read_table_rows(data_dir, "csv_files"):
        name = dataset_by_path.get(file["read_path"])
        header, records = models.parse_csv(file["csv_text"])
        for cells in records if name else []:
            errors = [("too_few_cells", "*")] * (len(cells) < len(header))
            errors += [("too_many_cells", "*")] * (len(cells) > len(header))
            for column, text in zip(header, cells):
                if (
                    text is not None
                    and models.parse_value(
                        text, DECLARED_COLUMNS[name].get(column, "string")
                    )
                    is None
                ):
                    errors.append(("bad_value", column))
            counts.update(
                (file["file_id"], *error, name, file["delivery_date"])
                for error in errors
            )
    assert_rows(
        deliveries.csv_bad_record_quarantine(spark, data_dir),
        [(*key, n) for key, n in counts.items()],
    )


def test_header_drift(spark, data_dir):
    files = read_table_rows(data_dir, "csv_files")
    headers = {
        get_column_values(f, ["read_path", "delivery_date"]): h
        for f in files
        if (h := models.parse_csv(f["csv_text"])[0])
    }
    latest_by_path, expected = {}, []
    for (path, day), header in sorted(headers.items()):
        new_positions = {column: position for position, column in enumerate(header, 1)}
        old_positions, latest_by_path[path] = (
            latest_by_path.get(path, new_positions),
            new_positions,
        )
        for column in old_positions | new_positions:
            if old_positions.get(column) != new_positions.get(column):
                drift = (
                    "added"
                    if column not in old_positions
                    else "dropped" if column not in new_positions else "moved"
                )
                expected.append(
                    (
                        path,
                        day,
                        column,
                        drift,
                        old_positions.get(column),
                        new_positions.get(column),
                    )
                )
    assert_rows(deliveries.header_drift(spark, data_dir), expected)


def test_excel_first_sheet_scan(spark, data_dir):
    expected = []
    for file in read_table_rows(data_dir, "workbooks"):
        if isinstance(sheet := models.read_sheet(file["xlsx_bytes"], None), tuple):
            records = cast_records(
                sheet[1].values(), DECLARED_COLUMNS["sites"], models.cast_cell_value
            )
            expected += [
                file | record | {"row_no": row_no}
                for row_no, record in zip(sheet[1], records)
            ]
    assert_rows(uploads.excel_first_sheet_scan(spark, data_dir), expected)


def test_excel_named_sheets_scan(spark, data_dir):
    def to_typed_cell(value):
        if isinstance(value, str):
            return "text", value, None, None
        if isinstance(value, date):
            return "date", None, None, value
        return (
            "boolean" if isinstance(value, bool) else "number",
            None,
            float(value),
            None,
        )

    expected = [
        (name, file_id, row_no, column, *to_typed_cell(value))
        for _, name, spec, sheets, _ in models.read_sheet_deliveries(data_dir)
        for file_id, sheet in sheets.items()
        if spec["sheet_name"] and isinstance(sheet, tuple)
        for row_no, record in sheet[1].items()
        for column, value in record.items()
    ]
    assert_rows(uploads.excel_named_sheets_scan(spark, data_dir), expected)


def test_excel_key_gate(spark, data_dir):
    expected = []
    for day, name, spec, sheets, records in models.read_sheet_deliveries(data_dir):
        sheets = list(sheets.values())
        keys = [
            get_column_values(record, spec["keys"])
            for record in cast_records(
                records, DECLARED_COLUMNS[name], models.cast_cell_value
            )
        ]
        n_without_key = sum(
            isinstance(sheet, tuple) and not set(spec["keys"]) <= set(sheet[0])
            for sheet in sheets
        )
        file_error_counts = (
            sheets.count("unreadable"),
            sheets.count("no_sheet"),
            n_without_key,
        )
        key_error_counts = sum(None in key for key in keys), len(keys) - len(set(keys))
        passed = not any(file_error_counts + key_error_counts)
        expected.append(
            (
                name,
                day,
                len(sheets),
                *file_error_counts,
                len(keys),
                *key_error_counts,
                passed,
            )
        )
    assert_rows(uploads.excel_key_gate(spark, data_dir), expected)


def test_excel_bronze_job(spark, data_dir):
    expected = []
    for day, name, _, sheets, records in models.read_sheet_deliveries(data_dir):
        headers = [sheet[0] for sheet in sheets.values() if isinstance(sheet, tuple)]
        for column in {column for header in headers for column in header}:
            cells = [record[column] for record in records if column in record]
            candidate_types = (
                ("int", "bigint", "double", "boolean", "timestamp") if cells else ()
            )
            inferred_type = next(
                (
                    dtype
                    for dtype in candidate_types
                    if all(
                        models.cast_cell_value(cell, dtype) is not None
                        for cell in cells
                    )
                ),
                "string",
            )
            expected.append(
                (
                    name,
                    day,
                    column,
                    inferred_type,
                    len(headers),
                    len(records),
                    len(records) - len(cells),
                )
            )
    assert_rows(uploads.excel_bronze_job(spark, data_dir), expected)


def test_excel_silver_job(spark, data_dir):
    silver, expected = {}, []
    for day, name, spec, _, records in models.read_sheet_deliveries(data_dir):
        batch = cast_records(records, DECLARED_COLUMNS[name], models.cast_cell_value)
        silver[name], _, _ = models.merge(
            silver.get(name), batch, spec["load_strategy"], spec["keys"], day
        )
    for name, spec in models.read_load_specs(data_dir, "excel").items():
        for row in silver.get(name, []):
            if name == "sites":
                end_date = models.parse_value(row["end_date"], "date")
                output_values = (
                    row["site_name"],
                    row["floor_area"],
                    row["start_date"],
                    end_date,
                    row["iscurrent"],
                )
            elif name == "devices":
                output_values = (
                    row["model_code"],
                    row["watts"],
                    row["created_date"].date(),
                    row["updated_date"].date(),
                    None,
                )
            else:
                output_values = (
                    row["remarks"],
                    None,
                    row["start_date"].date(),
                    None,
                    None,
                )
            expected.append(
                (
                    spec["target_table"],
                    models.format_key(row, spec["keys"]),
                    *output_values,
                    row["jobrunid"],
                )
            )
    assert_rows(uploads.excel_silver_job(spark, data_dir), expected)
