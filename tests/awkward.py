"""Small edge-case tables. All content, including the corrupted files, is synthetic test data.

Values are drawn from small pools, so that duplicates, conflicting rows, null-only changes, reverts to earlier states
and overlapping versions all occur frequently.
"""

import random
from datetime import date, datetime, time, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from tests.models import DECLARED_COLUMNS
from tests.xlsx_files import RawCell, workbook

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "binary": pa.binary(),
}
MANIFEST_FIELDS = "bronze_table read_path file_type load_strategy primary_keys sheet_name target_table".split()
MANIFEST = [
    ("accounts", "landing/accounts.csv", "csv", "SCD-Type2", "account_id", None, None),
    (
        "subscriptions",
        "landing/subscriptions.csv",
        "csv",
        "Upsert",
        "account_id, line_no",
        None,
        None,
    ),
    (
        "payments",
        "landing/payments.csv",
        "csv",
        "Insertsonly",
        "payment_id",
        None,
        None,
    ),
    (
        "tariffs",
        "landing/tariffs.csv",
        "csv",
        "SCD-Type2",
        "zone_no,product_id",
        None,
        None,
    ),
    (
        "sites",
        "uploads/field.xlsx",
        "excel",
        "SCD-Type2",
        "site_id",
        None,
        "silver.dim_site",
    ),
    (
        "devices",
        "uploads/field.xlsx",
        "excel",
        "Upsert",
        "site_id ,slot_no",
        "Devices",
        "silver.device_state",
    ),
    (
        "visits",
        "uploads/field.xlsx",
        "excel",
        "Insertsonly",
        "visit_id",
        "Site Visits",
        "silver.fact_visit",
    ),
]
KEYS = {entry[0]: [key.strip() for key in entry[4].split(",")] for entry in MANIFEST}
FILE_COLUMNS = {"file_id": "bigint", "read_path": "string", "delivery_date": "date"}
COLUMNS = {
    "load_manifest": dict.fromkeys(MANIFEST_FIELDS, "string"),
    "csv_files": FILE_COLUMNS | {"arrived_at": "timestamp", "csv_text": "string"},
    "workbooks": FILE_COLUMNS | {"xlsx_bytes": "binary"},
    "bronze_accounts": DECLARED_COLUMNS["accounts"],
    "bronze_subscriptions": DECLARED_COLUMNS["subscriptions"],
    "bronze_payments": DECLARED_COLUMNS["payments"],
    "silver_accounts": DECLARED_COLUMNS["accounts"]
    | dict(start_date="date", end_date="string", iscurrent="int", jobrunid="int"),
    "silver_subscriptions": DECLARED_COLUMNS["subscriptions"]
    | dict(created_date="timestamp", updated_date="timestamp", jobrunid="int"),
    "silver_payments": DECLARED_COLUMNS["payments"]
    | dict(start_date="timestamp", jobrunid="int"),
    "subscription_followups": DECLARED_COLUMNS["subscriptions"]
    | dict(batch_date="date"),
    "subscription_corrections": DECLARED_COLUMNS["subscriptions"],
    "payments_export": dict(piece_no="bigint", piece_text="string"),
    "stock_extracts": dict(
        record_id="bigint",
        extract_date="date",
        arrived_at="timestamp",
        bin_code="string",
        depot_id="bigint",
        on_hand="int",
        product_id="bigint",
        unit_cost="double",
    ),
}

TEXTS = ["a", "A", " a ", "", "null", 'say "x", \\', "two\r\nlines\n"]
TEXTS += ["\N{MUSICAL SYMBOL G CLEF}", "\N{FULLWIDTH TILDE}"]
DAYS = [
    date.fromisoformat(day)
    for day in "2023-02-01 2023-06-30 2023-12-31 2024-03-01 2024-03-31 2024-05-31".split()
]
ODD_END_DATES = ["null"] * 4 + ["2024", "2024-02-30", "2024-4-1", ""]
TYPE_MISMATCH_VALUES = [
    "n/a",
    "1.5",
    "yes",
    "2024-02-30",
    "2024-1-1",
    "1e3",
    "1d",
    "NaN",
    " 7",
    "9" * 12,
    "9" * 25,
    "9" * 40,
]


def make_timestamp(day, hours=0):
    return datetime.combine(day, time(), timezone.utc) + timedelta(hours=hours)


VALUE_POOLS = {
    "int": [1, 2, -3],
    "bigint": [*range(1, 30), 5_000_000_000],
    "double": [0.0, 1.5, -2.25, 40.0],
    "boolean": [True, False],
    "string": TEXTS,
    "date": DAYS,
    "timestamp": [make_timestamp(day, hours) for day in DAYS for hours in (-1, 0, 23)],
}


def write_empty_tables(folder):
    _write(folder, {name: [] for name in COLUMNS})


def write_tables(folder, seed=1):
    generator = _DataGenerator(seed)
    tables = {
        f"bronze_{name}": generator.batch(name, 150)
        for name in ("accounts", "subscriptions", "payments")
    }
    tables["silver_accounts"] = [
        generator.version(row) for row in generator.batch("accounts", 180)
    ]
    tables["silver_subscriptions"] = [
        row
        | dict(
            created_date=generator.value("timestamp"),
            updated_date=generator.value("timestamp"),
            jobrunid=20240101,
        )
        for row in generator.batch("subscriptions", 120)
    ]
    common_values = dict(currency="QCR", pay_channel="card")
    payments = [
        row | common_values | dict(amount=generator.uniform(9, 11))
        for row in generator.batch("payments", 40)
    ]
    tables["silver_payments"] = [
        row
        | dict(
            start_date=make_timestamp(generator.choice(DAYS[:2])),
            jobrunid=generator.choice([1, 2]),
        )
        for row in payments + generator.batch("payments", 120)
    ]
    tables["bronze_payments"] += [
        row | common_values for row in generator.batch("payments", 10)
    ]
    tables["stock_extracts"] = [
        generator.stock_row(record_id) for record_id in range(400)
    ]
    tables["subscription_followups"] = [
        row | dict(batch_date=date(2024, 6, generator.randint(1, 3)))
        for row in generator.batch("subscriptions", 60)
    ]
    tables["subscription_corrections"] = generator.batch("subscriptions", 90)
    for rows in tables.values():
        rows += generator.choices(rows, k=len(rows) // 10) + rows[:1] * 20
        generator.shuffle(rows)
    files = {
        "csv_files": generator.csv_files(),
        "workbooks": generator.workbooks(),
        "payments_export": generator.export(),
    }
    _write(folder, tables | files)


def _write(folder, tables):
    for name, rows in (
        tables
        | {"load_manifest": [dict(zip(MANIFEST_FIELDS, row)) for row in MANIFEST]}
    ).items():
        schema = pa.schema(
            {column: ARROW_TYPES[dtype] for column, dtype in COLUMNS[name].items()}
        )
        pq.write_table(pa.Table.from_pylist(rows, schema), f"{folder}/{name}.parquet")


class _DataGenerator(random.Random):
    def value(self, dtype):
        return self.choice(VALUE_POOLS[dtype])

    def row(self, name, key_index):
        """Return the baseline row for `key_index`, with up to two values randomly changed or set to null."""
        key_rng = random.Random(key_index)
        row = {
            column: key_rng.choice(VALUE_POOLS[dtype])
            for column, dtype in DECLARED_COLUMNS[name].items()
        }
        for column in self.sample(list(row), self.choice([0, 0, 1, 1, 2])):
            row[column] = self.choice(
                [None, self.value(DECLARED_COLUMNS[name][column])]
            )
        return row | dict(
            zip(
                KEYS[name],
                divmod(key_index, 12) if len(KEYS[name]) > 1 else [key_index],
            )
        )

    def batch(self, name, size):
        rows = [
            self.row(name, self.choice([1, *[self.randrange(90)] * 6]))
            for _ in range(size)
        ]
        return [
            row | {self.choice(KEYS[name]): None} if self.random() < 0.08 else row
            for row in rows
        ]

    def version(self, row):
        end_date = self.choice([*ODD_END_DATES, *map(str, DAYS), "2024-06-01"])
        is_current = (end_date in ODD_END_DATES) != (self.random() < 0.1)
        return row | dict(
            start_date=self.choice(DAYS),
            end_date=end_date,
            iscurrent=int(is_current),
            jobrunid=20230101,
        )

    def stock_row(self, record_id):
        day = date(2024, 5, 21) + timedelta(self.choice([0, 1, 2, 3, 6, 7, 10, 11]))
        return dict(
            record_id=record_id,
            extract_date=day,
            arrived_at=make_timestamp(day, self.choice([0, 0, 23, 24, 70])),
            bin_code=self.choice([*"aaaaaa", "", None, ' "b",\n']),
            depot_id=self.choice([1, 1, 1, 2, 3, 12, None]) if record_id else 99,
            on_hand=self.choice([1, 1, 1, 2, None]),
            product_id=self.choice([*range(1, 8), 23, None]) if record_id else None,
            unit_cost=self.choice([*[0.1] * 6, 1e-7, None]),
        )

    def csv_files(self):
        """Generate five deliveries: three that load, one with a different defect per entry, one of edge cases only."""
        files = []
        for name in ("accounts", "subscriptions", "payments", "tariffs"):
            for day_index, day in enumerate(
                date(2024, 6, 17) + timedelta(weeks=n) for n in range(5)
            ):
                header = self.sample(
                    list(DECLARED_COLUMNS[name]), len(DECLARED_COLUMNS[name])
                ) + ["promo_code"] * (day_index == 2)
                rows = [
                    self.row(name, n) | {"promo_code": self.value("string")}
                    for n in self.sample(range(45), 30)
                ]
                if day_index == 1 and name == "subscriptions":
                    header[header.index("line_no")] = "Line_No"
                if day_index == 1:
                    rows += {
                        "accounts": [rows[0] | {"account_id": None}] * 2,
                        "payments": rows[:2],
                    }.get(name, [])
                texts = [
                    self.csv_text(header, part, KEYS[name])
                    for part in (rows[:9], rows[9:], [])
                ] + [""]
                if day_index == 4:
                    texts = {
                        "accounts": [""],
                        "payments": texts[2:3] * 2,
                        "tariffs": [files[-3][-1]],
                    }.get(name, [])
                files += [
                    (
                        f"landing/{name}.csv",
                        day,
                        make_timestamp(day, self.choice([0, 300])),
                        text,
                    )
                    for text in texts
                ]
        for day, text in zip(DAYS, ["a,b", "\n", '"b\n",B,a\n1']):
            files.append(("landing/other.csv", day, make_timestamp(day), text))
        return [
            dict(zip(COLUMNS["csv_files"], (file_id, *file)))
            for file_id, file in enumerate(files, 2**31 - 3)
        ]

    def export(self):
        """Generate one CSV file split into chunks at random offsets. Some chunks are empty."""
        timestamps = [
            "2024-03-10T02:30:00",
            "2024-03-09 23:59:59.25-05:00",
            "2024-03-10T00:00:00.000001Z",
            "2024-03-10",
        ]
        invalid_timestamps = {
            "cleared_at": "2024-03-10T24:00:00",
            "due_at": "2024-03-10T00:00:00+18:01",
        }
        timestamp_cols = ["booked_at", *invalid_timestamps]
        rows = [
            self.row("payments", n)
            | dict.fromkeys(timestamp_cols, self.choice([*timestamps, None]))
            for n in range(90)
        ]
        text = self.csv_text(
            list(rows[0])[::-1], [*rows, rows[0] | invalid_timestamps], timestamp_cols
        )
        offsets = [
            0,
            *sorted(self.choices(range(len(text)), k=len(text) // 9)),
            len(text),
        ]
        chunks = [
            dict(piece_no=3 * n - 50, piece_text=text[start:end])
            for n, (start, end) in enumerate(zip(offsets, offsets[1:]))
        ]
        return self.sample(chunks, len(chunks))

    def csv_text(self, header, rows, keys):
        def format_field(value):
            text = "" if value is None else str(value).removesuffix("+00:00")
            if text != text.strip() or set(text) & set(',"\r\n') or self.random() < 0.2:
                text = '"' + text.replace('"', '""') + '"'
            return self.choice(["", "", " ", "\t"]) + text + self.choice(["", "", "  "])

        records = [header]
        for row in rows:
            values = [
                (
                    self.choice(TYPE_MISMATCH_VALUES)
                    if c not in keys and self.random() < 0.03
                    else row.get(c)
                )
                for c in header
            ]
            truncated = values if header[-1] in keys else values[:-1]
            records.append(
                self.choice(
                    [*[values] * 10, truncated, [*values, None], [*values, "x"]]
                )
            )
        lines = [
            ",".join(map(format_field, record))
            + self.choice(["\n", "\r\n", "\n\n", "\r\n\r\n"])
            for record in records
        ]
        text = (
            self.choice(["", "\N{BYTE ORDER MARK}"])
            + self.choice(["", "", "\r\n"])
            + "".join(lines)
        )
        return self.choice([text, text.rstrip("\r\n")])

    def workbooks(self):
        files = []
        for day in DAYS[-3:]:
            sites, devices, visits = (
                self.sheet(name) for name in ("sites", "devices", "visits")
            )
            full = workbook(
                {
                    "Sheet1": sites,
                    "Read me": [["note"]],
                    "Site Visits": visits,
                    "Devices": devices,
                }
            )
            partial = workbook(
                {
                    "Sites": self.sheet("sites"),
                    "devices": devices,
                    "Site Visits": [["Visit_ID"], [1]],
                }
            )
            contents = (
                [full, partial, full[:200], b""] if day != DAYS[-1] else [full, full]
            )
            files += [("uploads/field.xlsx", day, content) for content in contents]
        files.append(
            ("uploads/other.xlsx", DAYS[0], workbook({"Devices": self.sheet("sites")}))
        )
        return [
            dict(zip(COLUMNS["workbooks"], (file_id, *file)))
            for file_id, file in enumerate(files)
        ]

    def sheet(self, name):
        edge_case_cells = [
            "12",
            2.5,
            True,
            DAYS[0],
            3e9,
            1e19,
            RawCell('t="e"><v>#N/A</v>'),
            RawCell('s="3"><f>1+1</f><v>2</v>'),
        ]
        header = self.sample(list(DECLARED_COLUMNS[name]), len(DECLARED_COLUMNS[name]))
        rows = [self.row(name, self.randrange(25)) for _ in range(25)]
        rows = [
            [
                self.choice(edge_case_cells) if self.random() < 0.03 else row[column]
                for column in header
            ]
            for row in rows
        ]
        return [
            header,
            *rows[:5],
            [],
            [None] * len(header) + ["beside the table"],
            *rows[5:],
        ]
