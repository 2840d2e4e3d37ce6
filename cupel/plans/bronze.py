"""Bronze ingestion: validate a day's deliveries and, only if all pass, back up and overwrite the bronze tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql.types import StructType

from cupel.errors import GateError
from cupel.parallel import parallel_map
from cupel.plans.verdicts import OK, Gates, DeliveryValidator, ValidationResult
from cupel.run import Run
from cupel.sources.delivery import Delivery
from cupel.sources.landing import Landing
from cupel.sources.manifest import LoadSpec
from cupel.storage.backups import Backups
from cupel.storage.lake import Batch, Lake, Table

log = logging.getLogger(__name__)

# A bronze table records the fingerprint of each loaded delivery, keyed by this prefix plus the delivery date.
_LANDING_PREFIX = "landing/"


class BronzeOutcome(NamedTuple):
    """Load result for one delivery. `n_bronze` is the bronze table's row count after the run."""

    bronze_table: str
    delivery_date: date
    verdict: str
    loaded: bool
    n_records: int
    n_backup: int
    n_bronze: int


def run_bronze(
    lake: Lake,
    specs: Sequence[LoadSpec],
    landing: Landing,
    run: Run,
    backups: Backups | None,
    *,
    gates: Gates = Gates.DEFAULT,
    fail: bool = True,
) -> list[BronzeOutcome]:
    """Load all deliveries for the run date into bronze, or none if any is rejected.

    All gates must pass before any table or backup is modified, and all backups complete before any table is replaced.
    Rejections raise a `GateError` listing each verdict, or are only reported if `fail` is false. Rerunning resumes an
    interrupted run: a table already loaded from the same files skips validation, backup and write. If a file has since
    arrived late or been corrected, the delivery is revalidated.
    """
    deliveries = landing.deliveries(specs, run.day)
    pending = [
        delivery
        for delivery in deliveries
        if not holds(lake.table(delivery.spec.bronze_name), delivery)
    ]
    outcomes = load_bronze(
        lake, deliveries, DeliveryValidator(lake.spark, gates, pending), run, backups
    )
    if fail and (
        rejected := {
            outcome.bronze_table: outcome.verdict
            for outcome in outcomes
            if outcome.verdict != OK
        }
    ):
        raise GateError(f"deliveries of {run.day} were refused: {rejected}")
    return outcomes


def check_bronze(
    lake: Lake,
    specs: Sequence[LoadSpec],
    landing: Landing,
    run: Run,
    gates: Gates = Gates.DEFAULT,
) -> dict[str, str]:
    """Return the verdict `run_bronze` would give each spec's delivery, without writing to the lake."""
    deliveries = landing.deliveries(specs, run.day)
    validator = DeliveryValidator(lake.spark, gates, deliveries)
    results = parallel_map(
        lake.spark,
        lambda delivery: validator(delivery, lake.table(delivery.spec.silver_name)),
        deliveries,
    )
    return {
        delivery.spec.name: result.verdict
        for delivery, result in zip(deliveries, results)
    }


def load_bronze(
    lake: Lake,
    deliveries: Sequence[Delivery[LoadSpec]],
    validator: DeliveryValidator,
    run: Run,
    backups: Backups | None,
) -> list[BronzeOutcome]:
    """Load deliveries for distinct specs together, or load none if any fails validation."""
    loads = [BronzeLoad(lake, delivery) for delivery in deliveries]
    pending = [load for load in loads if not holds(load.bronze, load.delivery)]
    parallel_map(lake.spark, lambda load: load.check(validator), pending)
    if rejected := {
        load.spec.name: load.judgement.verdict
        for load in pending
        if load.judgement.verdict != OK
    }:
        log.warning(
            "nothing is loaded for %s; refused deliveries: %s", run.day, rejected
        )
    else:
        parallel_map(
            lake.spark,
            lambda load: load.back_up(backups, run),
            pending if backups else [],
        )
        parallel_map(lake.spark, BronzeLoad.replace, pending)
    return parallel_map(
        lake.spark, lambda load: load.outcome(loaded=not rejected), loads
    )


def get_delivery_batch(delivery: Delivery) -> Batch:
    return Batch(f"{_LANDING_PREFIX}{delivery.day}", delivery.fingerprint)


def holds(bronze: Table, delivery: Delivery) -> bool:
    """Return whether the table was last loaded from the delivery's current files."""
    return bronze.last_batch == get_delivery_batch(delivery)


def get_loaded_days(bronze: Table) -> dict[date, str]:
    """Map each delivery date ever loaded into the table to its source key in `applied`."""
    sources = [
        source for source in bronze.applied if source.startswith(_LANDING_PREFIX)
    ]
    return {
        date.fromisoformat(source.removeprefix(_LANDING_PREFIX)): source
        for source in sources
    }


class BronzeLoad:
    """The validation, backup and write steps for loading one delivery into its bronze table."""

    def __init__(self, lake: Lake, delivery: Delivery[LoadSpec]):
        self.lake = lake
        self.delivery = delivery
        self.spec = delivery.spec
        self.bronze = lake.table(self.spec.bronze_name)
        self.silver = lake.table(self.spec.silver_name)
        self.judgement: ValidationResult | None = None
        self.n_backup = 0

    def check(self, validator: DeliveryValidator) -> ValidationResult:
        self.judgement = validator(self.delivery, self.silver)
        return self.judgement

    def back_up(self, backups: Backups, run: Run) -> None:
        if self.bronze.exists and self.silver.exists:
            self.n_backup = backups.save(self.spec.name, run.day, self.bronze.read())

    def replace(self) -> None:
        batch = get_delivery_batch(self.delivery)
        records = self.judgement.records
        if (skipped := self.delivery.skipped_files()) is not None:
            quarantine = self.lake.table(f"quarantine.{self.spec.name}_files")
            log.warning(
                "some %s files of %s are skipped; see %s",
                self.spec.name,
                self.delivery.day,
                quarantine.name,
            )
            if not quarantine.has_applied(batch):
                quarantine.append(skipped, batch)
        # If the files have no header and the spec declares no columns, there is no schema to write.
        if records.columns:
            self.bronze = self.bronze.replace(records, batch)
        else:
            self.bronze = self.bronze.publish(StructType(), {}, 0, batch)

    def outcome(self, loaded: bool) -> BronzeOutcome:
        n_bronze = self.bronze.count()
        verdict, n_records = (
            (self.judgement.verdict, self.judgement.n_records)
            if self.judgement
            else (OK, n_bronze)
        )
        return BronzeOutcome(
            self.spec.name,
            self.delivery.day,
            verdict,
            loaded,
            n_records,
            self.n_backup,
            n_bronze,
        )
