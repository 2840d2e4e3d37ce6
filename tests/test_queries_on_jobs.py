"""Test end-to-end job queries against the brute-force reference models."""

from collections import defaultdict
from datetime import date, timedelta

import pytest

from cupel.queries import (
    corrections,
    extracts,
    jobs,
    merges,
    restarts,
    snapshots,
    streams,
)
from tests import models
from tests.helpers import assert_rows, collect_rows, read_table_rows
from tests.models import (
    DECLARED_COLUMNS,
    RUN_DATE,
    STORED_DATASETS,
    complete,
    group_rows,
    to_utc_midnight,
    get_column_values,
    cast_records,
)


def simulate_daily_runs(data_dir, silver):
    """Yield (day, name, spec, records, status, loaded) per delivery, validated against `silver` as of that day."""
    deliveries_by_day = defaultdict(list)
    for day, name, spec, header, records in models.read_csv_deliveries(data_dir):
        deliveries_by_day[day].append(
            (name, spec, header, cast_records(records, DECLARED_COLUMNS[name]))
        )
    for day, deliveries in deliveries_by_day.items():
        statuses = [
            models.verdict(header, rows, spec["keys"], silver.get(name))
            for name, spec, header, rows in deliveries
        ]
        for (name, spec, _, rows), status in zip(deliveries, statuses):
            yield day, name, spec, rows, status, set(statuses) == {"ok"}


def nullify_empty_strings(row):
    return {name: None if value == "" else value for name, value in row.items()}


def test_bronze_job(spark, data_dir):
    bronze = models.layer(data_dir, "bronze")
    expected = []
    for day, name, _, records, status, loaded in simulate_daily_runs(
        data_dir, models.layer(data_dir, "silver")
    ):
        n_backup = len(bronze[name]) if loaded and name in STORED_DATASETS else 0
        bronze[name] = records if loaded else bronze.get(name, [])
        expected.append(
            (name, day, status, loaded, len(records), n_backup, len(bronze[name]))
        )
    assert_rows(jobs.bronze_job(spark, data_dir), expected)


def test_bronze_job_restart(spark, data_dir):
    stored = {
        (name, "bronze"): rows
        for name, rows in models.layer(data_dir, "bronze").items()
    }
    for day, name, _, records, _, loaded in simulate_daily_runs(
        data_dir, models.layer(data_dir, "silver")
    ):
        if loaded and name in STORED_DATASETS:
            stored[name, f"RAW/{name}/{day:%Y/%B}/{day}"] = stored[name, "bronze"]
        if loaded:
            stored[name, "bronze"] = records
    specs = models.read_load_specs(data_dir)
    expected = [
        (*location, len(rows), len(complete(rows, specs[location[0]]["keys"])))
        for location, rows in stored.items()
    ]
    assert_rows(restarts.bronze_job_restart(spark, data_dir), expected)


def test_files_to_silver_job(spark, data_dir):
    silver, expected = {}, []
    for day, name, spec, records, status, loaded in simulate_daily_runs(
        data_dir, silver
    ):
        n_before, n_changed = len(silver.get(name, [])), 0
        if loaded:
            strategy = spec["load_strategy"]
            keys = spec["keys"]
            silver[name], n_changed, _ = models.merge(
                silver.get(name), records, strategy, keys, day
            )
        n_after = len(silver.get(name, []))
        expected.append(
            (name, day, status, loaded, n_after - n_before, n_changed, n_after)
        )
    assert_rows(jobs.files_to_silver_job(spark, data_dir), expected)


@pytest.mark.parametrize(
    "name, query",
    [
        ("accounts", jobs.accounts_files_to_history),
        ("tariffs", jobs.tariffs_files_to_history),
        ("subscriptions", jobs.subscriptions_files_to_silver),
        ("payments", jobs.payments_files_to_silver),
    ],
)
def test_single_dataset_from_files_to_silver(spark, data_dir, name, query):
    before = silver = models.layer(data_dir, "silver").get(name)
    for day, dataset, spec, header, records in models.read_csv_deliveries(data_dir):
        records = cast_records(records, DECLARED_COLUMNS[dataset])
        if (
            dataset == name
            and models.verdict(header, records, spec["keys"], None) == "ok"
        ):
            silver, _, _ = models.merge(
                silver, records, spec["load_strategy"], spec["keys"], day
            )
    result = query(spark, data_dir).withColumnRenamed("unit_price", "Unit Price")
    assert_rows(result, silver[len(before) :] if name == "payments" else silver or [])


def test_upsert_add_columns(spark, data_dir):
    silver = read_table_rows(data_dir, "silver_subscriptions")
    for day, name, spec, header, records in models.read_csv_deliveries(data_dir):
        records = cast_records(
            records,
            {column: DECLARED_COLUMNS[name].get(column, "string") for column in header},
        )
        if (
            name == "subscriptions"
            and models.verdict(header, records, spec["keys"], None) == "ok"
        ):
            existing_by_key = group_rows(silver, spec["keys"])
            for record in records:
                if get_column_values(record, spec["keys"]) not in existing_by_key:
                    silver.append(models.add_audit_columns(record, "Upsert", day))
                for row in existing_by_key.get(
                    get_column_values(record, spec["keys"]), []
                ):
                    if any(
                        row.get(column) != value for column, value in record.items()
                    ):
                        row.update(record, updated_date=to_utc_midnight(day))
    assert_rows(
        jobs.upsert_add_columns(spark, data_dir),
        [{"promo_code": None} | row for row in silver],
    )


def test_silver_job(spark, data_dir):
    expected = []
    for (
        name,
        spec,
        batch,
        before,
        (after, n_changed, n_rejected),
    ) in models.simulate_silver_run(data_dir):
        counts = (
            len(batch),
            len(before),
            len(after) - len(before),
            n_changed,
            n_rejected,
            len(after),
        )
        expected.append(
            (name, spec["load_strategy"], *counts, len(complete(after, spec["keys"])))
        )
    assert_rows(jobs.silver_job(spark, data_dir), expected)


def test_silver_job_restart(spark, data_dir):
    expected = []
    for name, spec, _, _, (after, _, _) in models.simulate_silver_run(data_dir):
        for (job_id,), rows in group_rows(after, ["jobrunid"]).items():
            n_null_keys = sum(
                None in get_column_values(row, spec["keys"]) for row in rows
            )
            n_current = (
                sum(row["iscurrent"] == 1 for row in rows)
                if name == "accounts"
                else None
            )
            n_updated = (
                sum(r["updated_date"] == to_utc_midnight(RUN_DATE) for r in rows)
                if name == "subscriptions"
                else None
            )
            expected.append(
                (name, job_id, len(rows), n_null_keys, n_current, n_updated)
            )
    assert_rows(restarts.silver_job_restart(spark, data_dir), expected)


def test_silver_first_load(spark, data_dir):
    specs = models.read_load_specs(data_dir)
    run_ts = to_utc_midnight(RUN_DATE)
    metadata = {
        "accounts": (run_ts, "null", 1, None, None),
        "subscriptions": (None, None, None, run_ts, run_ts),
        "payments": (run_ts, None, None, None, None),
    }
    expected = [
        (name, models.format_key(row, specs[name]["keys"]), *metadata[name], 20240601)
        for name, rows in models.layer(data_dir, "bronze").items()
        for row in rows
    ]
    assert_rows(jobs.silver_first_load(spark, data_dir), expected)


def test_load_reconciliation(spark, data_dir):
    keys_by_outcome = defaultdict(list)
    for name, spec, batch, _, (after, _, _) in models.simulate_silver_run(data_dir):
        current = [row for row in after if row.get("iscurrent", 1) == 1]
        current_by_values = group_rows(current, DECLARED_COLUMNS[name])
        current_by_key = group_rows(current, spec["keys"])
        for row in batch:
            key = get_column_values(row, spec["keys"])
            is_current = (
                get_column_values(row, DECLARED_COLUMNS[name]) in current_by_values
            )
            match_status = (
                "reflected"
                if is_current
                else "differs" if key in current_by_key else "absent"
            )
            keys_by_outcome[name, "null_key" if None in key else match_status].append(
                key
            )
    expected = [
        (*outcome, len(keys), len(set(keys)))
        for outcome, keys in keys_by_outcome.items()
    ]
    assert_rows(merges.load_reconciliation(spark, data_dir), expected)


def test_scd2_replay_equals_one_merge_per_day(spark, data_dir):
    keys = ["depot_id", "product_id"]
    columns = ["depot_id", "product_id", "bin_code", "on_hand", "unit_cost"]
    history = []
    for (day,), rows in sorted(
        group_rows(
            read_table_rows(data_dir, "stock_extracts"), ["extract_date"]
        ).items()
    ):
        groups = [
            group for key, group in group_rows(rows, keys).items() if None not in key
        ]
        latest_rows = [
            max(
                group,
                key=lambda row: get_column_values(row, ["arrived_at", "record_id"]),
            )
            for group in groups
        ]
        history, _, _ = models.merge(
            history,
            [{c: row[c] for c in columns} for row in latest_rows],
            "SCD-Type2",
            keys,
            day,
        )
    assert_rows(extracts.scd2_replay(spark, data_dir), history)


def test_bronze_snapshot(spark, data_dir):
    folder = {"folder": "RAW/accounts/2024/June/2024-06-01"}
    expected = [
        nullify_empty_strings(row) | folder
        for row in read_table_rows(data_dir, "bronze_accounts")
    ]
    assert_rows(snapshots.bronze_snapshot(spark, data_dir), expected)


def test_snapshot_restore(spark, data_dir):
    rows = read_table_rows(data_dir, "stock_extracts")
    expected = []
    for restore_date in (date(2024, 5, 25), date(2024, 6, 15)):
        day = max(
            (
                row["extract_date"]
                for row in rows
                if row["extract_date"] <= restore_date
            ),
            default=restore_date,
        )
        metadata = {
            "restore_date": restore_date,
            "folder": f"RAW/stock/{day:%Y/%B}/{day}",
        }
        expected += [
            nullify_empty_strings(row) | metadata
            for row in rows
            if row["extract_date"] == day
        ]
    assert_rows(snapshots.snapshot_restore(spark, data_dir), expected)


def test_stream_insert_only(spark, data_dir):
    batch = read_table_rows(data_dir, "bronze_payments")
    silver = read_table_rows(data_dir, "silver_payments")
    appended = collect_rows(streams.stream_insert_only(spark, data_dir))
    new_keys = complete(batch, ["payment_id"]) - complete(silver, ["payment_id"])
    assert sorted(get_column_values(row, ["payment_id"]) for row in appended) == sorted(
        new_keys
    )
    allowed = {
        tuple(models.add_audit_columns(row, "Insertsonly", RUN_DATE).values())
        for row in batch
    }
    assert {tuple(row.values()) for row in appended} <= allowed


def test_catalog_tables_job(spark, data_dir):
    silver = {
        name: merged[0]
        for name, _, _, _, merged in models.simulate_silver_run(data_dir)
    }
    for day, name, spec, records, _, loaded in simulate_daily_runs(data_dir, silver):
        if loaded:
            silver[name], _, _ = models.merge(
                silver.get(name), records, spec["load_strategy"], spec["keys"], day
            )
    output_columns = dict(
        accounts="tier credit_limit",
        subscriptions="plan_code monthly_fee",
        payments="currency amount",
    )
    specs = models.read_load_specs(data_dir)
    expected = []
    for name, rows in silver.items():
        for row in rows:
            values = get_column_values(
                row,
                (
                    output_columns[name].split()
                    if name in output_columns
                    else ["currency", "Unit Price"]
                ),
            )
            if "iscurrent" in row:
                dates = row["start_date"], models.parse_value(row["end_date"], "date")
            elif "created_date" in row:
                dates = row["created_date"].date(), row["updated_date"].date()
            else:
                dates = row["start_date"].date(), None
            key = models.format_key(row, specs[name]["keys"])
            expected.append(
                (name, key, *values, *dates, row.get("iscurrent"), row["jobrunid"])
            )
    assert_rows(jobs.catalog_tables_job(spark, data_dir), expected)


def test_late_files_job(spark, data_dir):
    specs_by_path = {
        spec["read_path"]: spec
        for spec in models.read_load_specs(data_dir, "csv").values()
    }
    files = read_table_rows(data_dir, "csv_files")
    for file in files:
        monday = file["arrived_at"].date() + timedelta(
            -file["arrived_at"].weekday() % 7
        )
        file["run_date"] = (
            max(monday, date(2024, 6, 17)) if "tariffs" in file["read_path"] else monday
        )
    silver, latest_loaded_dates, expected = {}, {}, []
    for (monday, day, path), new_files in sorted(
        group_rows(files, ["run_date", "delivery_date", "read_path"]).items()
    ):
        name, outcome, n_inserted, n_changed = None, "no_entry", 0, 0
        if spec := specs_by_path.get(path):
            name, strategy = get_column_values(spec, ["bronze_table", "load_strategy"])
            available_files = group_rows(
                [f for f in files if f["run_date"] <= monday],
                ["delivery_date", "read_path"],
            )[day, path]
            header = max(
                models.parse_csv(file["csv_text"])[0] for file in available_files
            )
            records = cast_records(
                [
                    r
                    for file in available_files
                    for r in models.parse_csv_records(file["csv_text"])
                ],
                DECLARED_COLUMNS[name],
            )
            outcome = models.verdict(header, records, spec["keys"], silver.get(name))
            if latest_loaded_dates.get(name, day) > day and strategy != "Insertsonly":
                outcome = "superseded"
        if outcome == "ok":
            n_before, latest_loaded_dates[name] = len(silver.get(name, [])), max(
                day, latest_loaded_dates.get(name, day)
            )
            silver[name], n_changed, _ = models.merge(
                silver.get(name), records, strategy, spec["keys"], monday
            )
            n_inserted = len(silver[name]) - n_before
        expected += [
            (file["file_id"], name, day, monday, outcome, n_inserted, n_changed)
            for file in new_files
        ]
    assert_rows(jobs.late_files_job(spark, data_dir), expected)


def test_type_drift_job(spark, data_dir):
    silver = models.layer(data_dir, "silver")
    schemas = dict(DECLARED_COLUMNS)
    expected = []

    def count_cast_failures(column, dtype):
        return sum(
            r.get(column) is not None and models.parse_value(r[column], dtype) is None
            for r in records
        )

    def find_compatible_type(column, dtype):
        return next(
            (
                t
                for t in [dtype, *["bigint", "double"] * (dtype == "int")]
                if not count_cast_failures(column, t)
            ),
            None,
        )

    for day, name, spec, _, records in models.read_csv_deliveries(data_dir):
        if name not in STORED_DATASETS:
            continue
        old_schema = schemas[name]
        new_schema = {
            column: find_compatible_type(column, dtype)
            for column, dtype in schemas[name].items()
        }
        if None in new_schema.values():
            status = "type_conflict"
        elif (
            models.verdict(
                new_schema, cast_records(records, new_schema), spec["keys"], None
            )
            != "ok"
        ):
            status = "bad_key"
        else:
            status, schemas[name], batch = (
                "ok",
                new_schema,
                cast_records(records, new_schema),
            )
            silver[name], _, _ = models.merge(
                silver[name], batch, spec["load_strategy"], spec["keys"], day
            )
        for column, dtype in old_schema.items():
            column_stats = schemas[name][column], len(complete(silver[name], [column]))
            expected.append(
                (
                    name,
                    day,
                    column,
                    status,
                    count_cast_failures(column, dtype),
                    *column_stats,
                )
            )
    assert_rows(jobs.type_drift_job(spark, data_dir), expected)


def test_small_batch_merge(spark, data_dir):
    silver = read_table_rows(data_dir, "silver_subscriptions")
    for (day,), rows in sorted(
        group_rows(
            read_table_rows(data_dir, "subscription_followups"), ["batch_date"]
        ).items()
    ):
        batch = [
            {column: row[column] for column in DECLARED_COLUMNS["subscriptions"]}
            for row in rows
        ]
        silver, _, _ = models.merge(
            silver, batch, "Upsert", ["account_id", "line_no"], day
        )
    assert_rows(merges.small_batch_merge(spark, data_dir), silver)


def test_scd2_untracked_columns(spark, data_dir):
    history = read_table_rows(data_dir, "silver_accounts")
    batch = read_table_rows(data_dir, "bronze_accounts")
    expected, _, _ = models.merge(
        history,
        batch,
        "SCD-Type2",
        ["account_id"],
        RUN_DATE,
        ["account_name", "address"],
    )
    assert_rows(merges.scd2_untracked_columns(spark, data_dir), expected)


def test_quarantine_release(spark, data_dir):
    keys = ["account_id", "line_no"]
    columns = DECLARED_COLUMNS["subscriptions"]
    before = read_table_rows(data_dir, "silver_subscriptions")
    batch = read_table_rows(data_dir, "bronze_subscriptions")
    silver, _, _ = models.merge(before, batch, "Upsert", keys, RUN_DATE)
    pending = group_rows(models.new_rows(batch, before), keys)
    existing_keys = complete(before, keys)
    quarantine = {
        key: rows
        for key, rows in pending.items()
        if key in existing_keys and len(rows) > 1
    }
    distinct_corrections = [
        rows[0]
        for rows in group_rows(
            read_table_rows(data_dir, "subscription_corrections"), columns
        ).values()
    ]
    released = {
        key: rows[0]
        for key, rows in group_rows(distinct_corrections, keys).items()
        if key in quarantine and len(rows) == 1
    }

    expected = []
    null_metadata = dict(created_date=None, updated_date=None, jobrunid=None)
    for row in silver:
        if (corrected := row | released.get(get_column_values(row, keys), {})) != row:
            row = corrected | dict(updated_date=to_utc_midnight(date(2024, 6, 2)))
        expected.append(row | dict(place="silver"))
    for location, rows in dict(
        quarantine=sum(quarantine.values(), []), refused=distinct_corrections
    ).items():
        expected += [
            row | null_metadata | dict(place=location)
            for row in rows
            if get_column_values(row, keys) not in released
        ]
    assert_rows(corrections.quarantine_release(spark, data_dir), expected)


def test_account_erasure_job(spark, data_dir):
    bronze = models.layer(data_dir, "bronze")
    silver = models.layer(data_dir, "silver")
    source_keys = complete(bronze["accounts"], ["account_id"])
    deleted_keys = (
        source_keys and complete(silver["accounts"], ["account_id"]) - source_keys
    )
    expected = []
    for layer, tables in dict(bronze=bronze, silver=silver, backup=bronze).items():
        for name, rows in tables.items():
            erased_ids = [
                row["account_id"]
                for row in rows
                if (row["account_id"],) in deleted_keys
            ]
            expected.append(
                (
                    name,
                    layer,
                    len(erased_ids),
                    len(set(erased_ids)),
                    len(rows) - len(erased_ids),
                )
            )
    assert_rows(corrections.account_erasure_job(spark, data_dir), expected)
