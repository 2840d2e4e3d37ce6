"""Naive reference implementations of the Spark readers, validation checks and merges, operating on lists of dicts."""

import io
import re
import zipfile
from collections import defaultdict
from datetime import date, datetime, time, timedelta, timezone
from xml.etree import ElementTree

from tests.helpers import read_table_rows

DECLARED_COLUMNS = {
    "accounts": dict(
        account_id="bigint",
        account_name="string",
        tier="string",
        country="string",
        address="string",
        credit_limit="double",
        opened_on="date",
    ),
    "subscriptions": dict(
        account_id="bigint",
        line_no="int",
        plan_code="string",
        seats="int",
        monthly_fee="double",
        auto_renew="boolean",
        renews_on="date",
    ),
    "payments": dict(
        payment_id="bigint",
        account_id="bigint",
        paid_at="timestamp",
        amount="double",
        currency="string",
        pay_channel="string",
        memo="string",
    ),
    "tariffs": {
        "Unit Price": "double",
        "zone_no": "int",
        "currency": "string",
        "product_id": "bigint",
    },
    "sites": dict(
        site_id="bigint",
        site_name="string",
        floor_area="double",
        opened_on="date",
        staffed="boolean",
    ),
    "devices": dict(
        site_id="bigint", slot_no="int", model_code="string", watts="double"
    ),
    "visits": dict(
        visit_id="bigint", site_id="bigint", visited_on="date", remarks="string"
    ),
}
STORED_DATASETS = ("accounts", "subscriptions", "payments")
RUN_DATE = date(2024, 6, 1)
INTEGER_RANGES = {
    "int": range(-(2**31), 2**31),
    "bigint": range(-(2**63), 2**63),
    "decimal": range(1 - 10**38, 10**38),
}


def to_utc_midnight(day):
    return datetime.combine(day, time(), timezone.utc)


def job_id(run_date):
    return int(run_date.strftime("%Y%m%d"))


def get_column_values(row, columns):
    return tuple(row[column] for column in columns)


def group_rows(rows, columns):
    groups = defaultdict(list)
    for row in rows:
        groups[get_column_values(row, columns)].append(row)
    return dict(groups)


def complete(rows, columns):
    """Return the distinct value tuples for `columns` that contain no nulls."""
    return {values for values in group_rows(rows, columns) if None not in values}


def format_key(row, keys):
    return "|".join("" if row[key] is None else str(row[key]) for key in keys)


def read_load_specs(data_dir, file_type=None):
    rows = [
        row
        for row in read_table_rows(data_dir, "load_manifest")
        if file_type in (None, row["file_type"])
    ]
    return {
        row["bronze_table"]: row
        | {"keys": [k.strip() for k in row["primary_keys"].split(",")]}
        for row in rows
    }


def layer(data_dir, name):
    return {
        table: read_table_rows(data_dir, f"{name}_{table}") for table in STORED_DATASETS
    }


def parse_csv(text):
    """Parse CSV text into (header, records), where the header and each record are lists of fields."""
    records, fields, raw, state = [], [], "", "before"
    for character in text.removeprefix("\N{BYTE ORDER MARK}") + "\n":
        if state == "quoted" or character not in ",\n":
            if character == '"':
                state = {
                    "before": "quoted",
                    "quoted": "closed",
                    "closed": "quoted",
                }.get(state, state)
            elif state == "closed" or (state == "before" and character not in " \t"):
                state = "plain"
            raw += character
            continue
        fields.append(
            (raw.removesuffix("\r") if character == "\n" else raw).strip(" \t")
        )
        raw, state = "", "before"
        if character == "\n":
            if fields != [""]:
                records.append(
                    [
                        (f[1:-1].replace('""', '"') if f[:1] == f[-1:] == '"' else f)
                        or None
                        for f in fields
                    ]
                )
            fields = []
    return (records[0], records[1:]) if records else ([], [])


def parse_value(text, kind):
    if text is None or kind == "string":
        return text
    if kind in INTEGER_RANGES:
        return (
            int(text)
            if re.fullmatch("[+-]?[0-9]+", text) and int(text) in INTEGER_RANGES[kind]
            else None
        )
    if kind == "double":
        return (
            float(text)
            if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text)
            else None
        )
    if kind == "boolean":
        return {"true": True, "false": False}.get(text.lower())
    try:
        value = datetime.fromisoformat(text)
    except ValueError:
        return None
    if kind == "date":
        return value.date() if text == str(value.date()) else None
    return (
        value.replace(tzinfo=timezone.utc)
        if text in (str(value.date()), f"{value:%Y-%m-%d %H:%M:%S}")
        else None
    )


def infer_type(texts):
    texts = [text for text in texts if text is not None]
    candidate_types = (
        ("int", "bigint", "decimal", "double", "boolean", "date", "timestamp")
        if texts
        else ()
    )
    return next(
        (
            kind
            for kind in candidate_types
            if all(parse_value(text, kind) is not None for text in texts)
        ),
        "string",
    )


def parse_csv_records(text):
    header, records = parse_csv(text)
    return [dict(zip(header, record)) for record in records]


def cast_records(records, schema, convert=parse_value):
    return [
        {name: convert(record.get(name), kind) for name, kind in schema.items()}
        for record in records
    ]


def read_csv_deliveries(data_dir):
    """Yield (delivery date, table name, load spec, header, raw records) for each CSV delivery in date order."""
    files = group_rows(
        read_table_rows(data_dir, "csv_files"), ["delivery_date", "read_path"]
    )
    for (delivery_date, path), parts in sorted(files.items()):
        for name, spec in read_load_specs(data_dir, "csv").items():
            if spec["read_path"] == path:
                header = max(parse_csv(part["csv_text"])[0] for part in parts)
                yield delivery_date, name, spec, header, [
                    record
                    for part in parts
                    for record in parse_csv_records(part["csv_text"])
                ]


def read_sheet(content, sheet_name):
    """Return the sheet's header and records keyed by row number, or 'unreadable' or 'no_sheet' on failure."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return "unreadable"

    def read_xml_part(path):
        return ElementTree.fromstring(
            archive.read(f"xl/{path}")
            if f"xl/{path}" in archive.namelist()
            else "<none/>"
        )

    sheets = [
        sheet
        for sheet in read_xml_part("workbook.xml").findall(".//{*}sheet")
        if sheet_name in (None, sheet.get("name"))
    ]
    if not sheets:
        return "no_sheet"
    relationships = read_xml_part("_rels/workbook.xml.rels")
    target = next(
        rel.get("Target")
        for rel in relationships
        if rel.get("Id") in sheets[0].attrib.values()
    )
    shared_strings = [
        "".join(item.itertext()) for item in read_xml_part("sharedStrings.xml")
    ]
    rows = defaultdict(dict)
    for cell in read_xml_part(target).findall(".//{*}c"):
        cell_type = cell.get("t")
        text = cell.findtext("{*}v")
        if cell_type in ("s", "inlineStr"):
            value = (
                shared_strings[int(text)]
                if cell_type == "s"
                else "".join(cell.itertext())
            ) or None
        elif text is None or cell_type == "e":
            value = None
        elif cell_type == "b":
            value = text == "1"
        else:
            value = (
                date(1899, 12, 30) + timedelta(float(text))
                if cell.get("s") in ("1", "2")
                else float(text)
            )
        if value is not None:
            rows[int(cell.get("r")[1:])][cell.get("r")[0]] = value
    header = rows.pop(1, {})
    records = {
        n: {header[c]: value for c, value in row.items() if c in header}
        for n, row in rows.items()
    }
    return list(header.values()), {n: record for n, record in records.items() if record}


def cast_cell_value(value, kind):
    if kind in INTEGER_RANGES:
        return (
            int(value)
            if isinstance(value, float)
            and value % 1 == 0
            and int(value) in INTEGER_RANGES[kind]
            else None
        )
    expected_type = {
        "double": float,
        "boolean": bool,
        "string": str,
        "date": date,
        "timestamp": date,
    }[kind]
    return value if isinstance(value, expected_type) else None


def read_sheet_deliveries(data_dir):
    """Yield (date, table name, load spec, `read_sheet` results by file ID, all records) per delivery in date order."""
    uploads = group_rows(
        read_table_rows(data_dir, "workbooks"), ["delivery_date", "read_path"]
    )
    for (delivery_date, path), files in sorted(uploads.items()):
        for name, spec in read_load_specs(data_dir, "excel").items():
            if spec["read_path"] == path:
                sheets = {
                    file["file_id"]: read_sheet(file["xlsx_bytes"], spec["sheet_name"])
                    for file in files
                }
                records = [
                    r
                    for sheet in sheets.values()
                    if isinstance(sheet, tuple)
                    for r in sheet[1].values()
                ]
                yield delivery_date, name, spec, sheets, records


def verdict(header, records, keys, silver):
    if not set(keys) <= set(header):
        return "missing_key_column"
    if any(None in get_column_values(record, keys) for record in records):
        return "null_key"
    if len(group_rows(records, keys)) < len(records):
        return "duplicate_key"
    return (
        "nothing_new" if silver is not None and not new_rows(records, silver) else "ok"
    )


def new_rows(batch, table):
    columns = list(batch[0]) if batch else []
    existing_values = complete(table, columns)
    return [
        rows[0]
        for values, rows in group_rows(batch, columns).items()
        if values not in existing_values
    ]


def add_audit_columns(row, strategy, run_date):
    audit_columns = {
        "SCD-Type2": dict(start_date=run_date, end_date="null", iscurrent=1),
        "Upsert": dict(
            created_date=to_utc_midnight(run_date),
            updated_date=to_utc_midnight(run_date),
        ),
        "Insertsonly": dict(start_date=to_utc_midnight(run_date)),
    }
    return row | audit_columns[strategy] | {"jobrunid": job_id(run_date)}


def merge(table, batch, strategy, keys, run_date, untracked=()):
    """Merge a batch with default load options and return (table, changed target row count, rejected batch row count)."""
    existing_keys = complete(table or [], keys)
    if table is None or strategy == "Insertsonly":
        return (
            (table or [])
            + [
                add_audit_columns(row, strategy, run_date)
                for row in batch
                if get_column_values(row, keys) not in existing_keys
            ],
            0,
            0,
        )
    pending = group_rows(new_rows(batch, table), keys)
    result = [
        add_audit_columns(row, strategy, run_date)
        for key, rows in pending.items()
        if key not in existing_keys
        for row in rows
    ]
    n_rejected = sum(
        len(rows)
        for key, rows in pending.items()
        if key in existing_keys and len(rows) > 1
    )
    updates = {
        key: rows[0]
        for key, rows in pending.items()
        if key in existing_keys and len(rows) == 1
    }
    n_changed = 0
    for target_row in table:
        row = updates.get(get_column_values(target_row, keys), {})
        changed_columns = {
            name
            for name, value in row.items()
            if None not in (value, target_row[name]) and value != target_row[name]
        }
        if not changed_columns or target_row.get("iscurrent", 1) != 1:
            result.append(target_row)
            continue
        n_changed += 1
        if strategy == "Upsert":
            result.append(
                target_row | row | {"updated_date": to_utc_midnight(run_date)}
            )
        elif changed_columns <= set(untracked):
            result.append(target_row | {name: row[name] for name in untracked})
        else:
            result += [
                target_row
                | dict(end_date=str(run_date), iscurrent=0, jobrunid=job_id(run_date)),
                add_audit_columns(row, strategy, run_date),
            ]
    return result, n_changed, n_rejected


def simulate_silver_run(data_dir):
    """Yield (table name, load spec, bronze rows, pre-merge silver rows, `merge` result) for the pending run."""
    bronze = layer(data_dir, "bronze")
    silver = layer(data_dir, "silver")
    for name in STORED_DATASETS:
        spec = read_load_specs(data_dir)[name]
        merged = merge(
            silver[name], bronze[name], spec["load_strategy"], spec["keys"], RUN_DATE
        )
        yield name, spec, bronze[name], silver[name], merged
