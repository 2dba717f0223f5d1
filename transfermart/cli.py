"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from transfermart.analytics.feeds import get_tracked_tokens
from transfermart.catalog import get_all_queries
from transfermart.learning import address_kinds
from transfermart.models.history import History
from transfermart.models.tables import ENRICHED
from transfermart.models.valuation import STRICT, Leniency, value_at_hour
from transfermart.operators.checks import DataTestFailure
from transfermart.operators.days import DayRange
from transfermart.plans import (
    backfill,
    dashboard,
    data_tests,
    deliveries,
    documentation,
    drift,
    end_to_end,
    enrichment,
    ingest,
    monitoring,
    repair,
    schedule,
    seeds,
    setup,
)
from transfermart.session import build_session
from transfermart.sources.csv_deliveries import ASSET_FIELDS
from transfermart.sources.log_messages import stream_message_lines
from transfermart.sources.stage import stream_stage
from transfermart.sources.tables import read_source, stream_source
from transfermart.storage.scratch import Scratch, cleaning_up
from transfermart.storage.table import SchemaMismatch
from transfermart.storage.warehouse import NoSuchTable, Warehouse
from transfermart.streaming import dedup, metrics, retraction, sessions
from transfermart.streaming import enrichment as live_enrichment
from transfermart.streaming import ingest as live_ingest

logger = logging.getLogger(__name__)

_MAX_DISPLAY_ROWS = 60

_OPTIONS = {
    "name": {"help": "which one"},
    "statement": {"help": "a Spark SQL query"},
    "--source": {"help": "folder of source tables, each named <table>.<format>"},
    "--warehouse": {"help": "folder of the stored tables"},
    "--output": {
        "help": "new folder to write the result to as Parquet, instead of showing it"
    },
    "--stage": {"help": "folder of staged log files"},
    "--input": {"help": "folder in which the stream's files land"},
    "--price-input": {
        "help": "folder in which files of price rows land, for price-wait"
    },
    "--progress": {"help": "folder in which the stream keeps its position and state"},
    "--interval": {
        "help": "such as '1 minute'; without it the stream stops once it has caught up"
    },
    "--lines": {
        "action": "store_true",
        "help": "messages land as plain text, one per line",
    },
    "--max-files": {"type": int, "help": "take at most this many files per batch"},
    "--contracts": {
        "nargs": "+",
        "default": (),
        "help": "ingest only these token addresses",
    },
    "--entry": {
        "nargs": len(ASSET_FIELDS),
        "metavar": ASSET_FIELDS,
        "action": "append",
    },
    "--until": {
        "type": datetime.fromisoformat,
        "help": "take only what arrived before this time",
    },
    "--start": {"type": date.fromisoformat, "help": "first day, as YYYY-MM-DD"},
    "--end": {"type": date.fromisoformat, "help": "last day, as YYYY-MM-DD"},
    "--whole-end-day": {"action": "store_true", "help": "include all of the last day"},
    "--full-refresh": {
        "action": "store_true",
        "help": "rebuild the table from scratch",
    },
    "--lookback-hours": {
        "type": float,
        "default": 0,
        "help": "redo this much before the mark",
    },
    "--any-case": {
        "action": "store_true",
        "help": "match addresses whatever their case",
    },
    "--decimals-from-metadata": {
        "action": "store_true",
        "help": "scale unpriced amounts too",
    },
    "--strict": {"action": "store_true", "help": "go back to neither of these two"},
    "--token-files": {
        "help": "CSV file of token metadata, or a pattern or folder of such"
    },
    "--price-files": {
        "help": "CSV file of price history, or a pattern or folder of such"
    },
    "--alert-since": {
        "type": datetime.fromisoformat,
        "help": "fail on an alert from this hour on",
    },
}

# The enriched table keeps the valuation options it was built with until these flags override them.
_LENIENCY_FLAGS = "--any-case --decimals-from-metadata --strict"


@dataclass(frozen=True)
class Run:
    """The Spark session and parsed arguments for one command invocation."""

    spark: SparkSession
    args: argparse.Namespace

    @property
    def warehouse(self) -> Warehouse:
        """The warehouse at ``--warehouse``."""
        return Warehouse(self.spark, self.args.warehouse)

    @property
    def history(self) -> History:
        """Transfers, prices and metadata: from ``--source`` if given, else from the warehouse."""
        if self.args.source:
            return History.read(self.spark, self.args.source, self.args.format)
        return History.stored(self.warehouse)

    @property
    def days(self) -> DayRange:
        """The date range from ``--start`` to ``--end``."""
        return DayRange(self.args.start, self.args.end)

    @property
    def leniency(self) -> Leniency | None:
        """The requested valuation options, or None to reuse those of the enriched table."""
        options = Leniency(self.args.any_case, self.args.decimals_from_metadata)
        return options if options != STRICT or self.args.strict else None

    def source(self, name: str) -> DataFrame:
        """Read a table from ``--source``."""
        return read_source(self.spark, self.args.source, name, self.args.format)


Command = Callable[[Run], DataFrame | None]

_COMMANDS: dict[str, tuple[Command, Sequence[str], Sequence[str]]] = {}


def command(required: str = "", optional: str = "") -> Callable[[Command], Command]:
    """Register the decorated function as a subcommand named after it, with the given options."""

    def register(function: Command) -> Command:
        name = function.__name__.replace("_", "-")
        _COMMANDS[name] = (function, required.split(), optional.split())
        return function

    return register


@command("--source --warehouse")
def set_up(run: Run) -> None:
    """Create the typed source tables and load historical data; safe to rerun."""
    setup.set_up_warehouse(run.warehouse, run.history)


@command("--entry --warehouse")
def add_token(run: Run) -> None:
    """Upsert manually entered token metadata."""
    setup.upsert_tokens(run.warehouse, run.args.entry)


@command("--warehouse", "--source --output")
def list_tokens(run: Run) -> DataFrame:
    """List all tokens in the metadata for the price poller to query."""
    return get_tracked_tokens(run.history.metadata)


@command("--source --warehouse", "--until")
def ingest_prices(run: Run) -> None:
    """Append price responses that have not been ingested yet."""
    ingest.ingest_prices(run.warehouse, run.source("price_responses"), run.args.until)


@command("--source --warehouse", "--until")
def ingest_messages(run: Run) -> None:
    """Append log messages that have not been ingested yet."""
    ingest.ingest_messages(run.warehouse, run.source("log_messages"), run.args.until)


@command("--warehouse", f"--source --full-refresh --lookback-hours {_LENIENCY_FLAGS}")
def enrich(run: Run) -> None:
    """Build or update the enriched transfer table."""
    full_refresh = run.args.full_refresh
    lookback = timedelta(hours=run.args.lookback_hours)
    enrichment.build_enriched(
        run.warehouse, run.history, full_refresh, lookback, run.leniency
    )


@command("--warehouse", "--start --end --whole-end-day --output")
def hourly(run: Run) -> DataFrame:
    """Report the dashboard's hourly USD volume and transaction counts for a date range."""
    enriched = run.warehouse.open(ENRICHED.name)
    args = run.args
    metrics_df = dashboard.dashboard_metrics(
        enriched, args.start, args.end, args.whole_end_day
    )
    return metrics_df.orderBy("block_timestamp")


@command("--source --warehouse", "--output")
def run_all(run: Run) -> DataFrame:
    """Run the pipeline end to end, from raw feeds to hourly metrics."""
    feeds = run.source("log_messages"), run.source("price_responses")
    return end_to_end.run_all_stages(run.warehouse, run.history, *feeds).orderBy(
        "block_timestamp"
    )


@command("--source --warehouse", "--until")
def scheduled_run(run: Run) -> None:
    """Run and log both ingest jobs and enrichment; exit with 1 if one fails or gets no data."""
    feeds = run.source("price_responses"), run.source("log_messages")
    schedule.scheduled_run(run.warehouse, *feeds, run.args.until)


@command("--warehouse --start --end --output")
def export(run: Run) -> None:
    """Export full days of enriched transfers, in chain order."""
    enrichment.export_days(run.warehouse.open(ENRICHED.name), run.days, run.args.output)


@command("--warehouse")
def refresh_rollup(run: Run) -> None:
    """Recompute the rollup hours affected by newly stored transfers, prices or tokens."""
    dashboard.refresh_rollup(run.warehouse)


@command("--stage --warehouse", "--source")
def backfill_newest(run: Run) -> None:
    """Backfill transfers from the latest staged file."""
    backfill.backfill_newest_file(run.warehouse, run.args.stage, run.history.metadata)


@command("--source --warehouse")
def recover_lost(run: Run) -> None:
    """Backfill the raw table with archived transfers that the listener missed."""
    logs = run.source("staged_logs")
    headers = run.source("block_headers")
    backfill.recover_lost_transfers(run.warehouse, logs, headers)


@command("--warehouse", "--source --start --end --output")
def repair_prices(run: Run) -> DataFrame:
    """Revalue enriched transfers whose price arrived late or changed."""
    enriched = run.warehouse.open(ENRICHED.name)
    history = run.history
    return repair.repair_prices(enriched, history.prices, history.metadata, run.days)


@command("--source --warehouse", "--output")
def remove_orphans(run: Run) -> DataFrame:
    """Remove or replace enriched transfers from orphaned blocks."""
    enriched = run.warehouse.open(ENRICHED.name)
    history = run.history
    inputs = {"prices": history.prices, "metadata": history.metadata}
    value_fn = partial(value_at_hour, **inputs, leniency=Leniency.of(enriched))
    return repair.remove_orphans(
        enriched, history.transfers, run.source("block_headers"), value_fn
    )


@command("--source --warehouse", "--output")
def load_metadata(run: Run) -> DataFrame:
    """Upsert token metadata from CSV deliveries and record its change history."""
    deliveries.record_metadata_history(run.warehouse, run.source("asset_csv_lines"))
    return deliveries.upsert_metadata(run.warehouse, run.source("asset_csv_lines"))


@command("--source --warehouse", "--output")
def load_price_history(run: Run) -> DataFrame:
    """Insert historical CSV quotes that are missing from the price table."""
    return deliveries.load_price_history(run.warehouse, run.source("price_csv_lines"))


@command(
    "--warehouse",
    f"--token-files --price-files --full-refresh --output {_LENIENCY_FLAGS}",
)
def load_csv(run: Run) -> DataFrame | None:
    """Load token and price CSV files; with --full-refresh, report coverage gains per token."""
    files = run.args.token_files, run.args.price_files
    if run.args.full_refresh:
        return seeds.refresh_from_csv_files(run.warehouse, *files, run.leniency)
    if run.leniency:
        raise SystemExit("the way of matching can only change with --full-refresh")
    return seeds.load_csv_files(run.warehouse, *files)


@command("--warehouse", "--output")
def write_catalogue(run: Run) -> DataFrame:
    """Write and show the data catalogue: a description and profile of each published column."""
    return (
        documentation.write_catalogue(run.warehouse)
        .read()
        .orderBy("relation", "column_name")
    )


@command("--warehouse", "--source --output")
def check_sources(run: Run) -> DataFrame:
    """Run data quality checks on transfers, prices and metadata, and store the failing rows."""
    return data_tests.check_sources(run.warehouse, run.history)


@command("--warehouse", "--source --output")
def check_enriched(run: Run) -> DataFrame:
    """Validate the enriched table's key; exit with 1 if the check fails."""
    return data_tests.check_enriched(run.warehouse, run.history.transfers)


@command("--warehouse", "--source --output")
def check_drift(run: Run) -> DataFrame:
    """Count the enriched transfers that a full refresh would add, remove or change."""
    enriched = run.warehouse.open(ENRICHED.name)
    return drift.drift_from_rebuild(enriched.read(), run.history, Leniency.of(enriched))


@command("--warehouse", "--source --alert-since")
def record_health(run: Run) -> None:
    """Record hourly ingest metrics and alerts for stored messages, or for those in --source."""
    if run.args.source:
        outcomes = monitoring.validation_outcomes(run.source("log_messages"))
        health = monitoring.record_ingest_health(run.warehouse, outcomes)
    else:
        health = monitoring.refresh_ingest_health(run.warehouse)
    if run.args.alert_since:
        monitoring.require_health(health, run.args.alert_since)


@command("--source --warehouse")
def train_classifier(run: Run) -> None:
    """Train and save the model that classifies addresses as contracts or wallets."""
    with Scratch(run.spark) as scratch:
        features = scratch.pin(
            address_kinds.build_address_features(run.history.transfers)
        )
        address_kinds.train(run.warehouse, features, run.source("address_labels"))


@command("--warehouse", "--source --output")
def classify_addresses(run: Run) -> DataFrame:
    """Score addresses with the latest saved model."""
    features = address_kinds.build_address_features(run.history.transfers)
    return address_kinds.classify(
        address_kinds.load_latest_model(run.warehouse), features
    )


@command("name --warehouse", "--start --end")
def compact(run: Run) -> None:
    """Compact the small files of a stored table."""
    run.warehouse.open(run.args.name).compact(run.days)


@command("name --warehouse")
def unused_folders(run: Run) -> None:
    """List a table's directories that are not referenced by its current version."""
    for path in run.warehouse.open(run.args.name).unused_folders():
        print(path)


@command(
    "name --input --warehouse --progress",
    "--source --price-input --interval --max-files --lines --contracts "
    + _LENIENCY_FLAGS,
)
def stream(run: Run) -> None:
    """Run a streaming job: ingest, retraction, latest-price, backfill, dedup, enrich, price-wait,
    hourly-metrics, sessions or fan-out."""
    spark, args = run.spark, run.args

    def read_stream(table: str, input_dir: str = args.input) -> DataFrame:
        if table == "log_messages" and args.lines:
            return stream_message_lines(spark, input_dir, args.max_files)
        if table == "staged_logs":
            return stream_stage(spark, input_dir, args.max_files)
        return stream_source(spark, input_dir, table, args.format, args.max_files)

    metadata = {"metadata": lambda: run.history.metadata}
    valuation = {"prices": lambda: run.history.prices, **metadata}
    enrich_opts = {**valuation, "leniency": run.leniency}
    contracts = {"contracts": args.contracts}
    jobs = {
        "ingest": (live_ingest.start_transfer_ingest, "log_messages", contracts),
        "retraction": (retraction.start_log_retraction, "log_messages", {}),
        "latest-price": (live_ingest.start_latest_price, "price_responses", {}),
        "backfill": (live_ingest.start_staged_backfill, "staged_logs", metadata),
        "dedup": (dedup.start_transfer_dedup, "token_transfers", {}),
        "enrich": (
            live_enrichment.start_enriched_upsert,
            "token_transfers",
            enrich_opts,
        ),
        "price-wait": (live_enrichment.start_price_wait, "token_transfers", metadata),
        "hourly-metrics": (metrics.start_hourly_metrics, "token_transfers", valuation),
        "sessions": (sessions.start_sender_sessions, "token_transfers", {}),
        "fan-out": (metrics.start_fan_out_alerts, "token_transfers", {}),
    }
    start_job, table, options = _choose(jobs, args.name)
    streams = [read_stream(table)]
    if args.name == "price-wait":
        if not args.price_input:
            raise SystemExit("price-wait needs --price-input")
        streams.append(read_stream("token_prices", args.price_input))
    job = start_job(
        *streams, run.warehouse, args.progress, interval=args.interval, **options
    )
    job.awaitTermination()


@command()
def queries(_run: Run) -> None:
    """List the named queries and their descriptions."""
    for name, function in get_all_queries().items():
        print(f"{name}: {function.__doc__}")


@command("name --source", "--output")
def query(run: Run) -> DataFrame:
    """Run a named query on a directory of Parquet source tables."""
    return _choose(get_all_queries(), run.args.name)(run.spark, run.args.source)


@command("statement --warehouse", "--output")
def sql(run: Run) -> DataFrame:
    """Run Spark SQL on the stored tables and the transfer and price views."""
    run.warehouse.register_views()
    History.stored(run.warehouse).register_views()
    return run.spark.sql(run.args.statement)


def _choose(choices: dict, name: str):
    if name not in choices:
        raise SystemExit(f"unknown name {name!r}; choose from: {', '.join(choices)}")
    return choices[name]


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all registered commands."""
    parser = argparse.ArgumentParser(prog="transfermart", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    parser.add_argument(
        "--format",
        choices=("parquet", "json", "orc"),
        default="parquet",
        help="of a job's input",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (function, required, optional) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        subparser.set_defaults(function=function)
        for option in (*required, *optional):
            required_kwargs = (
                {"required": option in required} if option.startswith("--") else {}
            )
            subparser.add_argument(option, **_OPTIONS[option], **required_kwargs)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("transfermart").setLevel(logging.INFO)
    spark = spark or build_session(args.master)
    try:
        with cleaning_up(spark):
            result = args.function(Run(spark, args))
            if result is not None and args.output:
                result.write.parquet(args.output)
            elif result is not None:
                result.show(_MAX_DISPLAY_ROWS, truncate=False)
    except (DataTestFailure, SchemaMismatch, NoSuchTable, monitoring.Alert) as error:
        logger.error("%s", error)
        return 1
    return 0
