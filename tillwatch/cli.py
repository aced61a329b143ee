"""Load payment transactions and report fraud signals."""

import argparse
import csv
import importlib
import logging
import os
import sys
from collections.abc import Sequence
from datetime import datetime
from typing import TextIO

from pyspark.sql import DataFrame, SparkSession

from tillwatch.plans import loading, reports
from tillwatch.plans.daily_run import ingest_and_report
from tillwatch.plans.quality import audit_ids
from tillwatch.scratch import checkpoint
from tillwatch.session import build_session
from tillwatch.sources.database import DatabaseTable
from tillwatch.sources.deliveries import DeliveryFolder
from tillwatch.sources.layouts import Box, Search, SortedCopies
from tillwatch.sources.transactions import TransactionTable
from tillwatch.streaming.loading import IngestStream

# Read the password from the environment to keep it out of the process list and Spark query plans.
PASSWORD_ENV_VAR = "TILLWATCH_DATABASE_PASSWORD"


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its full result, or write it as Parquet if `--output` is given."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillwatch").setLevel(logging.INFO)
    options.command(build_session(), options)


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load CSV deliveries and summarize the three fraud reports. Fails at the end if any delivery was rejected."""
    target = _database(spark, options.target) or options.target
    thresholds = options.failure_threshold, options.agent_limit, options.as_of
    result = ingest_and_report(
        spark, options.source, target, *thresholds, options.errors, options.receipts
    )
    _write_result(result.summary, options.output)
    _exit_on_failures(result.failures)


def load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load deliveries not yet in the ledger, then output the ledger. Fails at the end if a new one was rejected."""
    table = TransactionTable(spark, options.table)
    ledger = loading.ledger_table(spark, options.ledger)
    previous_ledger_df = ledger.read()
    ledger_df = loading.ResumableLoad(
        DeliveryFolder(spark, options.source), table, ledger
    ).run()
    _write_result(ledger_df.orderBy("delivery"), options.output)
    _exit_on_failures(
        loading.get_failed_loads(ledger_df).join(
            previous_ledger_df, "delivery", "left_anti"
        )
    )


def watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load deliveries as they arrive."""
    job = IngestStream(
        TransactionTable(spark, options.table),
        loading.ledger_table(spark, options.ledger),
    )
    lines_df = DeliveryFolder(spark, options.source).stream_lines()
    job.start(
        lines_df, options.progress, options.interval, options.compact_every
    ).awaitTermination()


def report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compute the three fraud reports in full, each sorted by its metric in descending order."""
    fraud_reports = reports.FraudReports(
        options.failure_threshold, options.agent_limit, options.as_of
    )
    database = _database(spark, options.target)
    transactions = (
        checkpoint(database.read())
        if database
        else _open_existing_table(spark, options.target)
    )
    if options.output:
        _write_result(fraud_reports.in_full(transactions), options.output)
        return
    for result in fraud_reports.each(transactions):
        print(f"{result.name}: {result.size} rows")
        _print_tsv(result.in_order(), sys.stdout)


def audit(spark: SparkSession, options: argparse.Namespace) -> None:
    """Count the table's rows and distinct IDs."""
    table = _database(spark, options.target) or _open_existing_table(
        spark, options.target
    )
    _write_result(
        audit_ids({"transactions": table.read()}, stored="transactions"), options.output
    )


def index(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build sorted copies of the table for lookups by user, agent and location. Later loads keep them up to date."""
    SortedCopies(spark, _open_existing_table(spark, options.table).path).refresh()


def lookup(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fetch the transactions that match all the given filters."""
    bounding_box = Box(*options.area) if options.area else None
    search = Search(
        options.email,
        options.agent,
        options.status,
        bounding_box,
        options.since,
        options.before,
    )
    _write_result(
        SortedCopies(spark, _open_existing_table(spark, options.table).path).lookup(
            search
        ),
        options.output,
    )


def compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact the table and any sorted copies after many loads or merges."""
    _open_existing_table(spark, options.table).compact()
    if (copies := SortedCopies(spark, options.table)).exist():
        copies.refresh()


def query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a predefined query on a data folder."""
    _write_result(options.name(spark, options.data), options.output)


def _write_result(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        _print_tsv(df, sys.stdout)


def _print_tsv(df: DataFrame, stream: TextIO) -> None:
    """Print all rows as TSV, fetching one partition at a time."""
    writer = csv.writer(stream, delimiter="\t", lineterminator="\n")
    writer.writerow(df.columns)
    writer.writerows(df.toLocalIterator())


def _exit_on_failures(failures_df: DataFrame) -> None:
    if count := failures_df.count():
        _print_tsv(failures_df.orderBy("delivery"), sys.stderr)
        raise SystemExit(f"Refused {count} of the deliveries. Any others are stored.")


def _database(spark: SparkSession, target: str) -> DatabaseTable | None:
    if not target.startswith("jdbc:"):
        return None
    password = os.environ.get(PASSWORD_ENV_VAR)
    return DatabaseTable(
        spark, target, properties={"password": password} if password else {}
    )


def _open_existing_table(spark: SparkSession, path: str) -> TransactionTable:
    table = TransactionTable(spark, path)
    if not table.exists():
        raise SystemExit(f"There is no transaction table at {path}")
    return table


def _named_query(name: str):
    module, _, function = name.partition(".")
    try:
        return getattr(importlib.import_module(f"tillwatch.queries.{module}"), function)
    except (ModuleNotFoundError, AttributeError):
        raise argparse.ArgumentTypeError(f"tillwatch.queries has no {name}") from None


def _build_parser() -> argparse.ArgumentParser:
    argument_specs = {
        "--source": {
            "required": True,
            "help": "a CSV file, a folder of deliveries, or a glob for either",
        },
        "--target": {
            "required": True,
            "help": "the transaction table: a folder, or the JDBC URL of its database",
        },
        "--table": {"required": True, "help": "the folder of the transaction table"},
        "--ledger": {
            "required": True,
            "help": "the folder of the table that records finished deliveries",
        },
        "--progress": {
            "required": True,
            "help": "the folder in which the stream saves its progress",
        },
        "--interval": {
            "help": "how often to look, such as '1 minute'; without it, load what is there and end"
        },
        "--compact-every": {
            "type": int,
            "help": "rewrite the tables in one piece after this many batches",
        },
        "--errors": {
            "help": "the folder of a table that keeps the invalid records, which are otherwise dropped"
        },
        "--receipts": {
            "help": "the folder of a table that tells what became of each file and record of this run"
        },
        "--email": {"help": "the user, in lower case"},
        "--agent": {"help": "the agent's name"},
        "--status": {"help": "the status, such as Failed"},
        "--area": {
            "type": float,
            "nargs": 4,
            "metavar": Box._fields,
            "help": "the edges of an area, in degrees",
        },
        "--since": {
            "type": datetime.fromisoformat,
            "help": "the earliest time of creation",
        },
        "--before": {
            "type": datetime.fromisoformat,
            "help": "the first time of creation that is too late",
        },
        "--failure-threshold": {
            "type": int,
            "default": reports.FAILURE_THRESHOLD,
            "help": "hotspots have more",
        },
        "--agent-limit": {
            "type": int,
            "default": reports.AGENT_LIMIT,
            "help": "the number of top agents",
        },
        "--as-of": {
            "type": datetime.fromisoformat,
            "help": "the end of the agents' year (default: now)",
        },
        "name": {
            "type": _named_query,
            "help": "module and function, such as travel.distant_users",
        },
        "--data": {"required": True, "help": "the data folder"},
        "--output": {
            "help": "a new folder for the whole result, which is otherwise printed"
        },
    }
    threshold_flags = ["--failure-threshold", "--agent-limit", "--as-of"]
    commands = {
        run: [
            "--source",
            "--target",
            "--errors",
            "--receipts",
            *threshold_flags,
            "--output",
        ],
        load: ["--source", "--table", "--ledger", "--output"],
        watch: [
            "--source",
            "--table",
            "--ledger",
            "--progress",
            "--interval",
            "--compact-every",
        ],
        report: ["--target", *threshold_flags, "--output"],
        audit: ["--target", "--output"],
        index: ["--table"],
        lookup: [
            "--table",
            "--email",
            "--agent",
            "--status",
            "--area",
            "--since",
            "--before",
            "--output",
        ],
        compact: ["--table"],
        query: ["name", "--data", "--output"],
    }
    parser = argparse.ArgumentParser(prog="tillwatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, argument_names in commands.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in argument_names:
            subparser.add_argument(name, **argument_specs[name])
    return parser
