"""Command-line interface. Directories may be local paths or any URI that Spark can read."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json

from vouchline import queries
from vouchline.incremental.members import update_members
from vouchline.incremental.referrals import update_referrals
from vouchline.incremental.verdicts import update_verdicts
from vouchline.jobs.dictionary import write_dictionary
from vouchline.jobs.extracts import write_extracts
from vouchline.jobs.profile import write_profile, write_table_profile
from vouchline.jobs.publish import write_monthly_report
from vouchline.jobs.report import write_report
from vouchline.jobs.settlement import write_corrections
from vouchline.operators.joins import GrainError
from vouchline.quality.quarantine import write_quarantine
from vouchline.quality.zones import write_repaired_sources
from vouchline.session import build_session
from vouchline.sources.catalog import DataFolder, export_csv_sources
from vouchline.sources.csv_files import write_csv
from vouchline.sources.folders import join_path
from vouchline.sources.scratch import write_parquet
from vouchline.streaming.activity import ReferralWindows, ReferrerSessions
from vouchline.streaming.alerts import ReferralAlerts
from vouchline.streaming.audit_log import LogCollapse, LogIngest
from vouchline.streaming.matching import PaymentMatcher
from vouchline.streaming.profile import FeedProfile

STREAMS = {
    "ingest-logs": LogIngest,
    "collapse-logs": LogCollapse,
    "alerts": ReferralAlerts,
    "windows": ReferralWindows,
    "sessions": ReferrerSessions,
    "match-payments": PaymentMatcher,
    "profile": FeedProfile,
}


def run_query(
    spark: SparkSession, query: str, data_dir: str, output: str | None, csv: bool
) -> None:
    """Run a query by name and write its result or print the first rows."""
    _output_result(getattr(queries, query)(spark, data_dir), query, output, csv)


def run_stream(
    spark: SparkSession,
    stream: str,
    inbox: str,
    store_dir: str,
    static: str | None,
    every: str | None,
    output: str | None,
    csv: bool,
) -> None:
    """Run a streaming job on ``inbox`` until it terminates, then write its result or print the first rows."""
    stream_dir = join_path(store_dir, stream)
    if STREAMS[stream] is not ReferralAlerts:
        job = STREAMS[stream](spark, stream_dir)
    elif static is None:
        raise ValueError(
            "The alerts stream needs --static, the data folder with the other tables"
        )
    else:
        job = ReferralAlerts(spark, stream_dir, DataFolder(spark, static))
    job.start(inbox, every).awaitTermination()
    _output_result(job.result(), stream, output, csv)


def _output_result(
    result_df: DataFrame, name: str, output_dir: str | None, as_csv: bool
) -> None:
    if output_dir is None:
        result_df.show(truncate=40)
    elif as_csv:
        json_columns = {
            column: to_json(column)
            for column, data_type in result_df.dtypes
            if data_type.startswith("array")
        }
        write_csv(
            result_df.withColumns(json_columns), join_path(output_dir, f"{name}.csv")
        )
    else:
        write_parquet(result_df, join_path(output_dir, f"{name}.parquet"))


_ARGUMENTS = {
    "data_dir": {
        "help": "folder with the source tables, as CSV exports or <table>.parquet"
    },
    "output_dir": {
        "help": "folder to write into; only the job's own tables in it are replaced"
    },
    "store_dir": {
        "help": "folder in which stored tables and checkpoints are kept between runs"
    },
    "inbox": {"help": "folder in which raw Parquet files arrive, under <table>/"},
    "tables": {
        "nargs": "+",
        "metavar": "table",
        "help": "a CSV file or folder, or a Parquet one named *.parquet",
    },
    "query": {
        "choices": queries.__all__,
        "metavar": "query",
        "help": "a name from the list command",
    },
    "stream": {"choices": list(STREAMS)},
    "--month": {"help": "publish only this month, as yyyy-MM"},
    "--static": {
        "metavar": "DATA_DIR",
        "help": "the static tables of the alerts stream",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running and poll this often, such as '5 minutes'",
    },
    "--output": {"metavar": "OUTPUT_DIR", "help": "folder to write the result into"},
    "--csv": {"action": "store_true", "help": "write CSV instead of Parquet"},
}


@dataclass(frozen=True)
class Command:
    """A CLI subcommand: its handler, the arguments passed after the SparkSession, and its help text."""

    run: Callable
    arguments: Sequence[str]
    summary: str


_JOB_ARGS = ("data_dir", "output_dir")
_UPDATE_ARGS = ("data_dir", "store_dir")
_OUTPUT_ARGS = ("--output", "--csv")

COMMANDS = {
    "report": Command(write_report, _JOB_ARGS, "Write the referral report."),
    "profile": Command(
        write_profile,
        _JOB_ARGS,
        "Write a profile of every column of the sources present.",
    ),
    "profile-tables": Command(
        write_table_profile,
        ("tables", "output_dir"),
        "Profile any CSV or Parquet tables.",
    ),
    "settle": Command(
        write_corrections,
        _JOB_ARGS,
        "Write the reward days to pay out, take back or hold.",
    ),
    "repair-zones": Command(
        write_repaired_sources,
        _JOB_ARGS,
        "Write copies of the sources with repaired time zones.",
    ),
    "dictionary": Command(
        write_dictionary, _JOB_ARGS, "Write the data dictionary's three sheets."
    ),
    "quarantine": Command(
        write_quarantine, _JOB_ARGS, "List the cells that cleaning cannot read."
    ),
    "extracts": Command(
        write_extracts,
        _JOB_ARGS,
        "Load follow-up extracts, and set their broken lines aside.",
    ),
    "export": Command(
        export_csv_sources, _JOB_ARGS, "Write the raw sources as CSV, cell for cell."
    ),
    "publish": Command(
        write_monthly_report,
        (*_JOB_ARGS, "--month"),
        "Store the report by month, or rebuild one month.",
    ),
    "update-referrals": Command(
        update_referrals, _UPDATE_ARGS, "Merge new extracts into the stored referrals."
    ),
    "update-verdicts": Command(
        update_verdicts,
        _UPDATE_ARGS,
        "Merge new extracts, and validate what they changed.",
    ),
    "update-members": Command(
        update_members, ("inbox", "store_dir"), "Merge new batches of member snapshots."
    ),
    "stream": Command(
        run_stream,
        ("stream", "inbox", "store_dir", "--static", "--every", *_OUTPUT_ARGS),
        "Run a streaming job.",
    ),
    "query": Command(
        run_query,
        ("query", "data_dir", *_OUTPUT_ARGS),
        "Print or write the result of a query.",
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="vouchline", description="Referral reporting, fraud checks and profiling."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.summary, description=command.summary
        )
        for argument in command.arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    subparsers.add_parser("list", help="List the queries and what each is for.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    args = vars(_build_parser().parse_args(argv))
    command = args.pop("command")
    if command == "list":
        for name in queries.__all__:
            print(f"{name:28}{getattr(queries, name).__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        COMMANDS[command].run(
            SparkSession.getActiveSession() or build_session(), **args
        )
    except (
        AnalysisException,
        FileNotFoundError,
        GrainError,
        SparkRuntimeException,
        ValueError,
    ) as error:
        print(f"vouchline {command}: {error}", file=sys.stderr)
        return 1
    return 0
