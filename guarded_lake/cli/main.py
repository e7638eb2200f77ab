"""Run the lake's jobs. Each command prints one JSON document, and exits with 1 if a check fails or access is denied."""

from __future__ import annotations

import json
import os
import sys
import uuid
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from guarded_lake.cli import loading, reading, upkeep
from guarded_lake.cli.command import Result, written
from guarded_lake.config import LakeConfig
from guarded_lake.errors import CheckFailed, LakeError
from guarded_lake.keys import Keyring
from guarded_lake.lake import Lake
from guarded_lake.plans.access.gate import AccessGate, Answer
from guarded_lake.plans.runs.metrics import SAMPLING_SETTINGS
from guarded_lake.policy import today

ROOT_ENV_VAR = "GUARDED_LAKE_ROOT"
KEY_FILE_ENV_VAR = "GUARDED_LAKE_KEYS"
# Reports are small unless a check has widespread failures. Larger reports are saved in full and printed truncated.
MAX_PRINTED_ROWS = 10_000


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    try:
        result = (
            _write_new_keys(args)
            if args.command == "new-keys"
            else args.action(_open_lake(args), args)
        )
    except (LakeError, OSError, AnalysisException) as error:
        if isinstance(error, CheckFailed):
            _print_json(_save_and_preview_report(error.report, args))
        print(f"error: {error}", file=sys.stderr)
        return 1
    _print_json(_serialize_result(result, args))
    return int(isinstance(result, Answer) and not result.allowed)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="guarded_lake", description=__doc__)
    parser.add_argument(
        "--lake",
        default=os.environ.get(ROOT_ENV_VAR),
        help=f"root path or URI (${ROOT_ENV_VAR})",
    )
    parser.add_argument(
        "--keys",
        default=os.environ.get(KEY_FILE_ENV_VAR),
        help=f"key file (${KEY_FILE_ENV_VAR})",
    )
    parser.add_argument(
        "--policy",
        help="JSON file with 'tables', 'roles', 'privacy' or 'fernet_tables'",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    summary = "Write a key file. With --keys, write a copy of that one which has a new current key."
    new_keys_parser = subparsers.add_parser(
        "new-keys", help=summary, description=summary
    )
    new_keys_parser.add_argument(
        "file", help="where to write the keys; it must not exist"
    )
    new_keys_parser.add_argument(
        "--key-id", default=today(), help="the name of the new key (today's date)"
    )

    for command in (*loading.COMMANDS, *reading.COMMANDS, *upkeep.COMMANDS):
        subparser = subparsers.add_parser(
            command.name,
            help=command.action.__doc__,
            description=command.action.__doc__,
        )
        subparser.set_defaults(action=command.action)
        for name, options in command.arguments:
            subparser.add_argument(name, **options)
    return parser


def _open_lake(args: Namespace) -> AccessGate:
    if not args.lake:
        raise LakeError("--lake is required")
    config = (
        LakeConfig.from_json(Path(args.policy).read_text("utf-8"))
        if args.policy
        else LakeConfig()
    )
    keyring = _read_keys(args)
    spark_conf = {"spark.ui.enabled": "false", **SAMPLING_SETTINGS}
    builder = SparkSession.builder.appName(f"guarded-lake {args.command}").config(
        map=spark_conf
    )
    spark = SparkSession.getActiveSession() or builder.getOrCreate()
    lake = Lake(spark, args.lake, keyring, config.tables, config.fernet_tables)
    return AccessGate(lake, config.roles, config.privacy)


def _read_keys(args: Namespace) -> Keyring | None:
    return Keyring.from_json(Path(args.keys).read_text("utf-8")) if args.keys else None


def _write_new_keys(args: Namespace) -> dict:
    keyring = (
        _read_keys(args).with_new_key(args.key_id)
        if args.keys
        else Keyring.generate(args.key_id)
    )
    with open(
        args.file,
        "x",
        encoding="utf-8",
        opener=lambda path, flags: os.open(path, flags, 0o600),
    ) as file:
        file.write(keyring.to_json())
    return {"current_id": keyring.current_id, "key_ids": list(keyring.data_keys)}


def _print_json(document: dict) -> None:
    print(json.dumps(document, indent=2, default=str))


def _serialize_result(result: Result, args: Namespace) -> dict:
    """Convert a command result to a dict for printing.

    An `Answer` may contain sensitive data, so it is never persisted. Its size is bounded by the caller's limit.
    """
    if isinstance(result, Answer):
        return {
            "allowed": result.allowed,
            "outcome": result.decision.outcome,
            **_serialize_rows(result.rows),
        }
    if not isinstance(result, DataFrame):
        return result
    document = _serialize_rows(result.limit(MAX_PRINTED_ROWS + 1))
    return (
        document
        if len(document["rows"]) <= MAX_PRINTED_ROWS
        else _save_and_preview_report(result, args)
    )


def _save_and_preview_report(report_df: DataFrame, args: Namespace) -> dict:
    """Write the full report to the lake and return its location with a preview of the first rows."""
    output_info = written(
        report_df, f"{args.lake}/reports/{args.command}/{today()}-{uuid.uuid4().hex}"
    )
    document = _serialize_rows(report_df.limit(MAX_PRINTED_ROWS))
    return {
        **output_info,
        **document,
        "rows_not_shown": report_df.count() - len(document["rows"]),
    }


def _serialize_rows(rows: DataFrame | None) -> dict:
    if rows is None:
        return {"columns": [], "rows": []}
    return {"columns": rows.columns, "rows": rows.toArrow().to_pylist()}
