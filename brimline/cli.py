"""Estimate how much each retail outlet could buy, from raw sales data to an audited file.

Exits with 1 if the release gate fails, and with 2 if a table that a job needs is missing.
"""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from brimline.cleaning.raw_data import RawData
from brimline.cleaning.recipes import located
from brimline.estimation.boosting import BoostingSettings
from brimline.estimation.ensemble import Learned, RuleBased
from brimline.estimation.peers import PeerSettings
from brimline.operators.frames import materialize
from brimline.operators.quality import FAILURE_REASON_COL, Checked
from brimline.plans.incremental import DensityTable, FeatureTable, MonthlyTable
from brimline.plans.maintenance import maintain_store
from brimline.plans.model import explain_ceilings, score_outlets, train_model
from brimline.plans.partitioning import bucket_count
from brimline.plans.releases import ReleaseStore
from brimline.plans.run import STAGES, Run
from brimline.plans.transaction_store import TransactionStore, load_delivery
from brimline.plans.update import merge_delivery
from brimline.queries.catalog import all_queries
from brimline.reports.gate import GateFailure, enforce_gate
from brimline.session import build_session
from brimline.sources import delivery
from brimline.sources.datasets import COORDINATES, TRANSACTIONS
from brimline.sources.files import Folder, MissingTable
from brimline.sources.inputs import Inputs
from brimline.sources.lake import GATE_REPORT, MODEL_READY, Lake
from brimline.streaming import acquisition, transactions
from brimline.streaming.job import StreamJob

log = logging.getLogger(__name__)

_PATH_OPTIONS = {
    "input": "folder with the input tables or CSV files",
    "lake": "root of the tables that the batch stages write",
    "store": "folder that holds this job's own tables",
    "delivery": "folder with delivered CSV files",
    "rows": "Parquet file or folder with the new transactions",
    "model": "folder of the stored model",
    "landing": "folder to watch for new files",
}
_STREAM_JOBS: dict[str, Callable[[Folder, RawData], StreamJob]] = {
    "route-transactions": transactions.TransactionRouter,
    "file-intake": transactions.FileIntake,
    "monthly-rollup": transactions.MonthlyRollup,
    "constraint-watch": transactions.ConstraintWatch,
    "reject-rates": transactions.RejectRates,
    "duplicates": lambda folder, data: transactions.DuplicateDetector(folder),
    "weather-cache": lambda folder, data: acquisition.WeatherCache(folder),
    "poi-counts": lambda folder, data: acquisition.PoiCountJob(
        folder, materialize(located(data.recipe(COORDINATES).kept()))
    ),
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("brimline").setLevel(
        logging.WARNING if options.quiet else logging.INFO
    )
    try:
        options.command(build_session(options.master), options)
    except GateFailure as failure:
        log.error("The predictions must not be released. %s", failure)
        return 1
    except MissingTable as missing:
        log.error("%s", missing)
        return 2
    return 0


def run(spark: SparkSession, options: Namespace) -> None:
    """Run all six stages, or finish a run that was stopped."""
    enforce_gate(_create_run(spark, options).execute(from_scratch=options.from_scratch))


def stage(spark: SparkSession, options: Namespace) -> None:
    """Run one stage on what the earlier ones left in the lake."""
    job = _create_run(spark, options)
    job.execute_stages([options.name])
    if options.name == "gate":
        enforce_gate(job.lake.read(GATE_REPORT))


def update(spark: SparkSession, options: Namespace) -> None:
    """Carry a delivery through a finished run's layers to new predictions, without training."""
    new = Inputs(spark, options.input, since=options.since)
    lake = Lake(spark, options.lake)
    enforce_gate(merge_delivery(new, lake, must_pass_gate=options.must_pass_gate))


def explain(spark: SparkSession, options: Namespace) -> None:
    """Store how many litres each model input adds to each outlet's learned ceiling."""
    explain_ceilings(Lake(spark, options.lake))


def train(spark: SparkSession, options: Namespace) -> None:
    """Fit the learned ceiling on the gold table and store it."""
    features = Lake(spark, options.lake).read(MODEL_READY)
    train_model(features, options.model, BoostingSettings(trees=options.trees))


def score(spark: SparkSession, options: Namespace) -> None:
    """Score the outlets of the gold table with a stored model."""
    lake = Lake(spark, options.lake)
    score_outlets(lake.read(MODEL_READY), options.model, lake)


def audit_headers(spark: SparkSession, options: Namespace) -> None:
    """Show the delivered files whose columns or lines differ from the agreed schema."""
    files = delivery.audit_headers(delivery.read_lines(Folder(spark, options.delivery)))
    faulty = files.where("NOT loadable OR size(extra_columns) > 0 OR ragged_lines > 0")
    faulty.orderBy("loadable", "file_name").show(options.show, truncate=False)


def load_files(spark: SparkSession, options: Namespace) -> None:
    """Load delivered transaction files into a store, replacing those that it already has."""
    lines = delivery.read_lines(Folder(spark, options.delivery))
    load_delivery(lines, _load_raw_data(spark, options), Folder(spark, options.store))


def replay(spark: SparkSession, options: Namespace) -> None:
    """Release a store's quarantined transactions whose outlet has since joined the roster."""
    store = TransactionStore(Folder(spark, options.store))
    replayed = store.replay_unknown_outlets(_load_raw_data(spark, options))
    replayed.groupBy(FAILURE_REASON_COL).count().fillna("released").show(truncate=False)


def merge_months(spark: SparkSession, options: Namespace) -> None:
    """Merge a load of transactions into the stored monthly totals."""
    checked = _validate_load(_load_raw_data(spark, options), options)
    MonthlyTable(Folder(spark, options.store)).merge(checked, options.load)


def refresh_features(spark: SparkSession, options: Namespace) -> None:
    """Update the stored purchase features of the outlets that a load touches."""
    data = _load_raw_data(spark, options)
    table = FeatureTable(
        Folder(spark, options.store), bucket_count(data.outlet_ids.table)
    )
    table.refresh(_validate_load(data, options), options.load)


def add_outlets(spark: SparkSession, options: Namespace) -> None:
    """Add newly located outlets to the stored neighbour counts."""
    outlets = materialize(
        located(_load_raw_data(spark, options).recipe(COORDINATES).kept())
    )
    DensityTable(Folder(spark, options.store), bucket_count(outlets)).add(
        outlets, options.load
    )


def maintain(spark: SparkSession, options: Namespace) -> None:
    """Unite the small files of a stopped job's store, and with --buckets deal its tables anew."""
    tables = maintain_store(Folder(spark, options.store), buckets=options.buckets)
    for name, upkeep in tables.items():
        log.info("%s: %d files became %d; %d superseded folders can go", name, *upkeep)


def release(spark: SparkSession, options: Namespace) -> None:
    """Store the predictions as of a given time, and show the largest moves since another."""
    releases = ReleaseStore(Folder(spark, options.store))
    releases.build(_load_raw_data(spark, options), options.as_of)
    if options.since:
        moves = releases.compare(options.since, options.as_of)
        moves.orderBy(F.abs("change_liters").desc(), "outlet_id").show(options.show)


def stream(spark: SparkSession, options: Namespace) -> None:
    """Process the files that have landed, and with --every go on watching for more."""
    job = _STREAM_JOBS[options.name](
        Folder(spark, options.store), _load_raw_data(spark, options)
    )
    job.start(options.landing, every=options.every).awaitTermination()


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a ready-made query, and show its first rows or save them all."""
    result = all_queries()[options.name](spark, options.input)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.show, truncate=60)


def _create_run(spark: SparkSession, options: Namespace) -> Run:
    peers = PeerSettings(options.peer_groups)
    boosting = BoostingSettings(options.trees)
    ensemble = RuleBased() if options.rule_based else Learned(peers, boosting)
    return Run(Inputs(spark, options.input), Lake(spark, options.lake), ensemble)


def _load_raw_data(spark: SparkSession, options: Namespace) -> RawData:
    return RawData.from_tables(Inputs(spark, options.input))


def _validate_load(data: RawData, options: Namespace) -> Checked:
    rows = data.spark.read.schema(TRANSACTIONS.table_schema).parquet(options.rows)
    return data.recipe(TRANSACTIONS, rows).checked()


def _instant(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="brimline", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, unless spark-submit supplies it"
    )
    parser.add_argument(
        "--quiet", action="store_true", help="keep the reports out of the log"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable[..., None], *paths: str) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        sub = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for path in paths:
            sub.add_argument(f"--{path}", required=True, help=_PATH_OPTIONS[path])
        sub.set_defaults(command=command)
        return sub

    whole = add(run, "input", "lake")
    single = add(stage, "input", "lake")
    whole.add_argument(
        "--from-scratch", action="store_true", help="ignore a stopped run"
    )
    single.add_argument("name", choices=STAGES)
    for sub in (whole, single):
        sub.add_argument(
            "--rule-based", action="store_true", help="estimate without any learner"
        )
        sub.add_argument("--peer-groups", type=int, default=PeerSettings.groups)
    for sub in (whole, single, add(train, "lake", "model")):
        sub.add_argument("--trees", type=int, default=BoostingSettings.trees)
    add(score, "lake", "model")
    add(explain, "lake")
    merge = add(update, "input", "lake")
    merge.add_argument(
        "--since", type=_instant, help="pass over rows received before this time"
    )
    merge.add_argument(
        "--must-pass-gate", action="store_true", help="publish nothing otherwise"
    )

    audit = add(audit_headers, "delivery")
    add(load_files, "delivery", "input", "store")
    add(replay, "input", "store")
    for sub in (
        add(merge_months, "rows", "input", "store"),
        add(refresh_features, "rows", "input", "store"),
        add(add_outlets, "input", "store"),
    ):
        sub.add_argument("--load", type=int, required=True, help="number of this load")

    upkeep = add(maintain, "store")
    upkeep.add_argument(
        "--buckets", type=int, help="new count for the tables that have buckets"
    )

    dated = add(release, "input", "store")
    dated.add_argument(
        "--as-of", type=_instant, required=True, help="cut-off, by default in UTC"
    )
    dated.add_argument(
        "--since", type=_instant, help="cut-off of a stored release to compare with"
    )

    watch = add(stream, "landing", "input", "store")
    watch.add_argument("name", choices=_STREAM_JOBS)
    watch.add_argument("--every", help='interval between batches, such as "5 minutes"')

    named = add(query, "input")
    named.formatter_class = argparse.RawDescriptionHelpFormatter
    named.epilog = "\n".join(
        f"{name}\n    {q.__doc__}" for name, q in all_queries().items()
    )
    named.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="one of those below"
    )
    named.add_argument("--save", help="new folder for the result, as Parquet")
    for sub in (audit, dated, named):
        sub.add_argument("--show", type=int, default=50, help="number of rows to print")
    return parser
