"""Orchestrate the bronze and silver jobs as a pipeline."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from itertools import chain, groupby
from typing import NamedTuple

from pyspark.sql import DataFrame

from cupel.functions.frames import create_dataframe, labelled, union_all
from cupel.functions.metadata import Strategy
from cupel.operators.profiling import COLUMN_STATS_SCHEMA, describe
from cupel.parallel import parallel_map
from cupel.plans.bronze import get_delivery_batch, holds, load_bronze, get_loaded_days
from cupel.plans.reports import append_audit_report
from cupel.plans.silver import run_silver
from cupel.plans.verdicts import Gates, DeliveryValidator
from cupel.run import Run
from cupel.sources.delivery import Delivery
from cupel.sources.landing import Landing
from cupel.sources.manifest import LoadSpec
from cupel.storage.backups import Backups
from cupel.storage.lake import Batch, Lake

log = logging.getLogger(__name__)

# Verdict for a delivery that would overwrite a later delivery with stale values. Never applies to insert-only loads.
SUPERSEDED = "superseded"


class DeliveryOutcome(NamedTuple):
    """The validation and load result for one delivery. `n_silver` is the silver table's row count after the run."""

    bronze_table: str
    delivery_date: date
    verdict: str
    loaded: bool
    n_inserted: int
    n_changed: int
    n_silver: int


class ArrivalOutcome(NamedTuple):
    """The result of processing the files that a delivery contained at the time of a run."""

    bronze_table: str
    delivery_date: date
    fingerprint: str
    run_date: date
    verdict: str
    n_inserted: int
    n_changed: int


def run_day(
    lake: Lake,
    specs: Sequence[LoadSpec],
    landing: Landing,
    run: Run,
    backups: Backups | None,
    gates: Gates = Gates.DEFAULT,
) -> list[DeliveryOutcome]:
    """Load the day's deliveries into bronze and, on success, silver. Validation failures are reported, not raised."""
    deliveries = landing.deliveries(specs, run.day)
    return _load_delivery_group(
        lake, deliveries, DeliveryValidator(lake.spark, gates, deliveries), run, backups
    )


def catch_up(
    lake: Lake,
    specs: Sequence[LoadSpec],
    landing: Landing,
    backups: Backups | None,
    gates: Gates = Gates.DEFAULT,
) -> DataFrame:
    """Backfill every date with a pending delivery, oldest first, using midnight of that date as the run time.

    A delivery is pending until its exact files have been loaded, which covers a new spec's backlog, late or corrected
    files and interrupted runs. A date's pending deliveries are loaded together or not at all, and a rejected date does
    not block later ones. Return an outcome for every pending delivery, and append them to `audit.deliveries`.
    """
    pending = _get_pending_deliveries(lake, landing.deliveries(specs))
    superseded = [delivery for delivery in pending if _is_superseded(lake, delivery)]
    to_load = [delivery for delivery in pending if delivery not in superseded]
    validator = DeliveryValidator(lake.spark, gates, to_load)
    outcomes = [_skip_superseded(lake, delivery) for delivery in superseded]
    for day, deliveries in groupby(to_load, key=lambda delivery: delivery.day):
        outcomes += _load_delivery_group(
            lake, list(deliveries), validator, Run.at(day), backups
        )
    return append_audit_report(lake, "deliveries", outcomes, DeliveryOutcome)


def load_arrivals(
    lake: Lake,
    specs: Sequence[LoadSpec],
    landing: Landing,
    run: Run,
    backups: Backups | None,
    gates: Gates = Gates.DEFAULT,
) -> DataFrame:
    """Validate and load, at the run time, every delivery whose files have changed since it was last validated.

    Unlike in `catch_up`, deliveries are independent, and a rejected one is only retried once a file is added or changed.
    Return the outcomes and append them to `audit.arrivals`, which the next run uses to detect new arrivals.
    """
    audit_table = lake.table("audit.arrivals")
    processed = (
        set(
            audit_table.read()
            .select("bronze_table", "delivery_date", "fingerprint")
            .collect()
        )
        if audit_table.exists
        else ()
    )
    pending = _get_pending_deliveries(lake, landing.deliveries(specs))
    arrivals = [
        delivery
        for delivery in pending
        if (delivery.spec.name, delivery.day, delivery.fingerprint) not in processed
    ]
    to_load = [delivery for delivery in arrivals if not _is_superseded(lake, delivery)]
    validator = DeliveryValidator(lake.spark, gates, to_load)

    def process_arrival(delivery: Delivery[LoadSpec]) -> ArrivalOutcome:
        outcome = (
            _load_delivery_group(lake, [delivery], validator, run, backups)[0]
            if delivery in to_load
            else _skip_superseded(lake, delivery)
        )
        result_fields = outcome.verdict, outcome.n_inserted, outcome.n_changed
        return ArrivalOutcome(
            delivery.spec.name,
            delivery.day,
            delivery.fingerprint,
            run.day,
            *result_fields,
        )

    outcomes_by_spec = parallel_map(
        lake.spark,
        lambda spec: [
            process_arrival(delivery) for delivery in arrivals if delivery.spec == spec
        ],
        specs,
    )
    return append_audit_report(
        lake, "arrivals", list(chain(*outcomes_by_spec)), ArrivalOutcome
    )


def refresh_with_inferred_types(
    lake: Lake, specs: Sequence[LoadSpec], landing: Landing
) -> DataFrame:
    """Load every delivery into bronze, oldest first and without quality gates, and profile the table after each load.

    The result shows schema drift over time for specs that declare no columns. Specs are processed independently and in
    parallel.
    """
    deliveries = landing.deliveries(specs)
    validator = DeliveryValidator(lake.spark, Gates.NONE, deliveries)

    def load_and_profile(spec: LoadSpec) -> list[DataFrame]:
        profile_dfs = []
        for delivery in (
            candidate for candidate in deliveries if candidate.spec == spec
        ):
            load_bronze(lake, [delivery], validator, Run.at(delivery.day), backups=None)
            if delivery.column_names:
                stats_df = describe(
                    lake.read(spec.bronze_name), names=delivery.column_names
                )
                profile_dfs.append(
                    labelled(
                        stats_df, bronze_table=spec.name, delivery_date=delivery.day
                    )
                )
        return profile_dfs

    empty_df = create_dataframe(
        lake.spark,
        [],
        f"bronze_table string, delivery_date date, {COLUMN_STATS_SCHEMA}",
    )
    return union_all(
        [
            empty_df,
            *chain.from_iterable(parallel_map(lake.spark, load_and_profile, specs)),
        ]
    )


def _load_delivery_group(
    lake: Lake,
    deliveries: Sequence[Delivery[LoadSpec]],
    validator: DeliveryValidator,
    run: Run,
    backups: Backups | None,
) -> list[DeliveryOutcome]:
    bronze_outcomes = load_bronze(lake, deliveries, validator, run, backups)
    specs = [delivery.spec for delivery in deliveries]
    loaded_specs = [
        spec for spec, outcome in zip(specs, bronze_outcomes) if outcome.loaded
    ]
    silver_counts = {
        o.bronze_table: (o.n_inserted, o.n_changed, o.n_after)
        for o in run_silver(lake, loaded_specs, run)
    }
    return [
        DeliveryOutcome(
            *outcome[:4],
            *(
                silver_counts.get(spec.name)
                or (0, 0, lake.table(spec.silver_name).count())
            ),
        )
        for spec, outcome in zip(specs, bronze_outcomes)
    ]


def _get_pending_deliveries(
    lake: Lake, deliveries: Sequence[Delivery[LoadSpec]]
) -> list[Delivery[LoadSpec]]:
    """Return the deliveries that were never loaded into bronze, or are in bronze but not yet merged into silver."""
    specs = {delivery.spec for delivery in deliveries}
    tables_by_spec = {
        spec: (lake.table(spec.bronze_name), lake.table(spec.silver_name))
        for spec in specs
    }

    def is_pending(delivery: Delivery[LoadSpec]) -> bool:
        bronze, silver = tables_by_spec[delivery.spec]
        if holds(bronze, delivery):
            return bool(bronze.schema) and not silver.has_applied(
                Batch(bronze.name, bronze.content_id)
            )
        return not bronze.has_applied(get_delivery_batch(delivery))

    return list(filter(is_pending, deliveries))


def _is_superseded(lake: Lake, delivery: Delivery[LoadSpec]) -> bool:
    later_days = [
        day
        for day in get_loaded_days(lake.table(delivery.spec.bronze_name))
        if day > delivery.day
    ]
    return bool(later_days) and delivery.spec.strategy is not Strategy.INSERT_ONLY


def _skip_superseded(lake: Lake, delivery: Delivery[LoadSpec]) -> DeliveryOutcome:
    spec = delivery.spec
    log.warning(
        "the %s files of %s are not loaded, because a later delivery has been",
        spec.name,
        delivery.day,
    )
    return DeliveryOutcome(
        spec.name,
        delivery.day,
        SUPERSEDED,
        False,
        0,
        0,
        lake.table(spec.silver_name).count(),
    )
