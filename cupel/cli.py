"""The jobs as commands, for a scheduler or spark-submit. The exit status is 1 if a delivery or manifest is refused."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame

from cupel.errors import GateError, ManifestError, SchemaError
from cupel.plans import maintenance
from cupel.plans.bronze import BronzeOutcome, check_bronze, run_bronze
from cupel.plans.reports import append_audit_report
from cupel.plans.schedule import SUPERSEDED, catch_up, load_arrivals
from cupel.plans.silver import SilverOutcome, run_silver
from cupel.plans.verdicts import OK, Gates
from cupel.run import Run
from cupel.session import get_or_create_session
from cupel.sources.landing import LandingFolder
from cupel.sources.manifest import read_manifest
from cupel.storage.backups import Backups
from cupel.storage.catalog_lake import CatalogLake
from cupel.storage.lake import Lake

log = logging.getLogger(__name__)

_MAX_DISPLAY_ROWS = 1000

_OPTIONS = {
    "--manifest": dict(
        required=True, help="the manifest: a .csv, .json, .yaml or .yml file"
    ),
    "--landing": dict(
        default=".", help="the folder that relative read paths start from"
    ),
    "--backups": dict(
        help="the root of the dated CSV backups (default: <lake>/backups)"
    ),
    "--run": dict(
        type=Run.at,
        help="the run's ISO date or time, in UTC unless it has a zone (default: now)",
    ),
    "--gates": dict(
        nargs="*",
        choices=["keys", "schema", "novelty"],
        default=["keys", "novelty"],
        help="the checks that a delivery must pass (default: keys novelty)",
    ),
    "--table": dict(required=True, help="the manifest entry, such as accounts"),
}


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cupel").setLevel(logging.INFO)
    try:
        args.command(_open_lake(args), args)
    except (GateError, ManifestError, SchemaError, FileNotFoundError) as exc:
        log.error("%s", exc)
        return 1
    return 0


def _run_bronze(lake: Lake, args: Namespace) -> None:
    """Check the day's deliveries, then back up and replace the bronze tables."""
    specs = read_manifest(lake.spark, args.manifest)
    landing = LandingFolder(lake.spark, args.landing)
    run = args.run or Run.now()
    backups = _open_backups(lake, args)
    outcomes = run_bronze(
        lake, specs, landing, run, backups, gates=_parse_gates(args), fail=False
    )
    append_audit_report(lake, "bronze", outcomes, BronzeOutcome).show(
        _MAX_DISPLAY_ROWS, truncate=False
    )
    if not all(outcome.loaded for outcome in outcomes):
        raise GateError(f"the deliveries of {run.day} were refused")


def _run_silver(lake: Lake, args: Namespace) -> None:
    """Merge every bronze table into its silver table."""
    outcomes = run_silver(
        lake, read_manifest(lake.spark, args.manifest), args.run or Run.now()
    )
    append_audit_report(lake, "silver", outcomes, SilverOutcome).show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def _run_catch_up(lake: Lake, args: Namespace) -> None:
    """Run both jobs for every waiting delivery date, oldest first."""
    specs = read_manifest(lake.spark, args.manifest)
    landing = LandingFolder(lake.spark, args.landing)
    _report_delivery_results(
        catch_up(lake, specs, landing, _open_backups(lake, args), _parse_gates(args))
    )


def _run_arrivals(lake: Lake, args: Namespace) -> None:
    """Run both jobs for every delivery, of any date, that has gained or changed a file."""
    specs = read_manifest(lake.spark, args.manifest)
    landing = LandingFolder(lake.spark, args.landing)
    run = args.run or Run.now()
    backups = _open_backups(lake, args)
    _report_delivery_results(
        load_arrivals(lake, specs, landing, run, backups, _parse_gates(args))
    )


def _report_delivery_results(report_df: DataFrame) -> None:
    report_df.orderBy("delivery_date", "bronze_table").show(
        _MAX_DISPLAY_ROWS, truncate=False
    )
    if not report_df.filter(~report_df["verdict"].isin(OK, SUPERSEDED)).isEmpty():
        raise GateError("some deliveries were refused")


def _run_check(lake: Lake, args: Namespace) -> None:
    """Run the gates on the day's deliveries and show what fails. Nothing is loaded."""
    specs = read_manifest(lake.spark, args.manifest)
    landing = LandingFolder(lake.spark, args.landing)
    verdicts = check_bronze(
        lake, specs, landing, args.run or Run.now(), _parse_gates(args)
    )
    if set(verdicts.values()) - {"ok"}:
        raise GateError(f"the deliveries would be refused: {verdicts}")
    log.info("all %d deliveries pass", len(verdicts))


def _run_restore(lake: Lake, args: Namespace) -> None:
    """Replace a bronze table with its newest backup of the run's day or before."""
    run_date = (args.run or Run.now()).day
    backup_dir = maintenance.restore_bronze(
        lake, _open_backups(lake, args), args.table, run_date
    )
    if backup_dir is None:
        raise FileNotFoundError(f"{args.table} has no backup of {run_date} or before")
    log.info("restored bronze.%s from %s", args.table, backup_dir)


def _run_maintenance(lake: Lake, args: Namespace) -> None:
    """Merge small files, bring catalog views up to date, and print the files that no table needs any more."""
    for name in lake.table_names():
        lake.refresh_view(maintenance.compact(lake.table(name)))
    print(*maintenance.find_unused_files(lake, keep_versions=2), sep="\n")


def _open_lake(args: Namespace) -> Lake:
    if args.catalog_tables:
        return CatalogLake(get_or_create_session(), args.lake)
    return Lake(get_or_create_session(), args.lake, catalog=args.catalog)


def _open_backups(lake: Lake, args: Namespace) -> Backups:
    return Backups(lake.spark, args.backups or f"{lake.root}/backups")


def _parse_gates(args: Namespace) -> Gates:
    return reduce(or_, (Gates[name.upper()] for name in args.gates), Gates.NONE)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="cupel", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Callable[[Lake, Namespace], None], *option_names: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--lake", required=True, help="the root folder of the tables"
        )
        group = subparser.add_mutually_exclusive_group()
        group.add_argument(
            "--catalog",
            action="store_true",
            help="also show the tables as views in the catalog",
        )
        group.add_argument(
            "--catalog-tables",
            action="store_true",
            help="load into the catalog's own tables",
        )
        for option in option_names:
            subparser.add_argument(option, **_OPTIONS[option])

    add_command(
        "bronze",
        _run_bronze,
        "--manifest",
        "--landing",
        "--backups",
        "--run",
        "--gates",
    )
    add_command("silver", _run_silver, "--manifest", "--run")
    add_command(
        "catch-up", _run_catch_up, "--manifest", "--landing", "--backups", "--gates"
    )
    add_command(
        "arrivals",
        _run_arrivals,
        "--manifest",
        "--landing",
        "--backups",
        "--run",
        "--gates",
    )
    add_command("check", _run_check, "--manifest", "--landing", "--run", "--gates")
    add_command("restore", _run_restore, "--table", "--backups", "--run")
    add_command("tidy", _run_maintenance)
    return parser
