"""CLI commands for lake maintenance and auditing."""

from __future__ import annotations

from argparse import Namespace
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from guarded_lake.cli.command import (
    KNOWN_VALUES_ARG,
    OUTPUT_ARG,
    TABLE_ARG,
    Result,
    argument,
    command,
    known_values,
    written,
)
from guarded_lake.config import LakeConfig
from guarded_lake.errors import CheckFailed, LakeError
from guarded_lake.operators.shaping import with_table_name, total
from guarded_lake.plans.access.anomalies import score_caller_days
from guarded_lake.plans.access.gate import REPORT_ROWS, AccessGate
from guarded_lake.plans.access.requests import review_grants, role_switches
from guarded_lake.plans.audit import compaction, hash_tree
from guarded_lake.plans.audit.reports import (
    list_data_products,
    get_latest_entries,
    find_policy_violations,
    count_sensitive_column_access,
)
from guarded_lake.plans.curation import policy_change
from guarded_lake.plans.curation.accounting import count_stored_rows
from guarded_lake.plans.curation.compaction import compact_table
from guarded_lake.plans.curation.rejects import build_quarantine_report
from guarded_lake.plans.curation.retention import (
    erase_patients,
    find_expired_patients,
    tokenize_patient_ids,
)
from guarded_lake.plans.intake.headers import unusable_files
from guarded_lake.plans.intake.integrity import verify_manifests
from guarded_lake.plans.leaks.stored_cells import require_no_leaks
from guarded_lake.plans.protection.key_upkeep import count_cell_states, rotate_lake
from guarded_lake.plans.runs.metrics import stage_metrics
from guarded_lake.policy import TablePolicies
from guarded_lake.session import materialize, union_all
from guarded_lake.sources.inputs import grants_from_roles, read_requests
from guarded_lake.sources.manifests import landed_files

LIMIT_ARG = argument("--limit", type=int, default=REPORT_ROWS)
REQUEST_REVIEWS = {
    "grants": review_grants,
    "role-switches": role_switches,
    "anomalies": score_caller_days,
}


@command()
def verify(gate: AccessGate, args: Namespace) -> Result:
    """Fail if a landed file doesn't match its manifest."""
    mismatches_df = verify_manifests(landed_files(gate.lake.raw)).filter(
        "status != 'ok'"
    )
    return _require_no_violations(
        mismatches_df, "landed files don't match their manifests"
    )


@command(KNOWN_VALUES_ARG, argument("--date", help="check only this run date"))
def leak_check(gate: AccessGate, args: Namespace) -> Result:
    """Fail if a sensitive cell is unprotected, or if any cell contains a known plaintext value."""
    return require_no_leaks(gate.lake, known_values(gate, args), run_date=args.date)


@command(OUTPUT_ARG)
def bad_files(gate: AccessGate, args: Namespace) -> Result:
    """List landed files from which no rows could be curated, with the reason for each."""
    return written(unusable_files(gate.lake).read(), args.out)


@command(OUTPUT_ARG)
def rejects(gate: AccessGate, args: Namespace) -> Result:
    """Write a report for senders that lists quarantined rows and their rejection reasons."""
    return written(build_quarantine_report(gate.lake), args.out)


@command(LIMIT_ARG)
def metrics(gate: AccessGate, args: Namespace) -> Result:
    """Show the duration and memory usage of the latest stages."""
    return (
        stage_metrics(gate.lake)
        .read()
        .orderBy("started_at", ascending=False)
        .limit(args.limit)
    )


@command()
def key_states(gate: AccessGate, args: Namespace) -> Result:
    """Count each table's sensitive cells by encryption state: current key, retired key or no key."""
    states_df = union_all(
        with_table_name(count_cell_states(gate.lake, table), table)
        for table in gate.lake.sensitive_tables()
    )
    return states_df.groupBy("table_name", "cell_state").agg(
        total("cells").alias("cells")
    )


@command()
def rotate(gate: AccessGate, args: Namespace) -> Result:
    """Rotate all encrypted rows to the current key."""
    return rotate_lake(gate.lake)


@command(
    TABLE_ARG,
    argument("--to", required=True, help="the policy file that is to hold from now on"),
)
def change_policy(gate: AccessGate, args: Namespace) -> Result:
    """Migrate a table's stored rows from the current policy to a new one."""
    new_policy = TablePolicies(
        LakeConfig.from_json(Path(args.to).read_text("utf-8")).tables
    )[args.table]
    return count_stored_rows(
        policy_change.change_policy(gate.lake, new_policy), [args.table]
    )


@command(
    argument(
        "--died-before",
        type=date.fromisoformat,
        help="erase the patients who died before this day",
    ),
    argument("--ids", help="erase the patients in this text file, one id per line"),
)
def purge(gate: AccessGate, args: Namespace) -> Result:
    """Erase patients from the curated zone and all its encrypted copies."""
    lake, token_dfs = gate.lake, []
    if args.died_before:
        token_dfs.append(find_expired_patients(lake, args.died_before))
    if args.ids:
        token_dfs.append(
            tokenize_patient_ids(
                lake, lake.spark.read.text(args.ids).filter("value != ''")
            )
        )
    if not token_dfs:
        raise LakeError("name the patients with --died-before or --ids")
    return erase_patients(lake, union_all(token_dfs))


@command()
def compact(gate: AccessGate, args: Namespace) -> Result:
    """Compact small files in the curated zone and report the number of run date partitions rewritten per table."""
    return {
        table: compact_table(gate.lake.curated(table)) for table in gate.lake.policies
    }


@command(LIMIT_ARG)
def audit_log(gate: AccessGate, args: Namespace) -> Result:
    """Show the latest audit log entries."""
    return get_latest_entries(gate.lake.audit_log.lines(), args.limit)


@command()
def compact_log(gate: AccessGate, args: Namespace) -> Result:
    """Compact the audit log into a few files per day. Subsequent reads use the compacted copy."""
    return compaction.compact_lake_log(gate.lake)


@command()
def seal_log(gate: AccessGate, args: Namespace) -> Result:
    """Fail if the audit log doesn't match its stored hash tree. Otherwise update the tree and show the root digest."""
    lines_df = materialize(gate.lake.audit_log.appended_lines())
    _require_no_violations(
        hash_tree.find_tampered_ranges(gate.lake, lines_df),
        "runs of audit lines don't match their seal",
    )
    return (
        hash_tree.seal_log(gate.lake, lines_df)
        .orderBy("tree_level", ascending=False)
        .limit(1)
    )


@command(argument("review", choices=["violations", "sensitive-use"]), OUTPUT_ARG)
def review_log(gate: AccessGate, args: Namespace) -> Result:
    """Report logged access that violates the current role policies, or daily access counts for sensitive columns."""
    lake = gate.lake
    lines_df = gate.lake.audit_log.lines()
    if args.review == "violations":
        grants_df = grants_from_roles(lake.spark, gate.roles)
        return written(
            find_policy_violations(
                lines_df, grants_df, lake.policies, list_data_products(lake)
            ),
            args.out,
        )
    return written(count_sensitive_column_access(lines_df, lake.policies), args.out)


@command(
    argument("review", choices=list(REQUEST_REVIEWS)),
    argument("--requests", required=True, help="a Parquet table of read requests"),
    OUTPUT_ARG,
)
def review_requests(gate: AccessGate, args: Namespace) -> Result:
    """Audit read requests for unused grants, role switches after a denial, or anomalous daily activity."""
    lake = gate.lake
    requests_df = read_requests(lake.spark, args.requests)
    grants_df = grants_from_roles(lake.spark, gate.roles)
    return written(
        REQUEST_REVIEWS[args.review](requests_df, grants_df, lake.policies), args.out
    )


def _require_no_violations(violations_df: DataFrame, message: str) -> DataFrame:
    violations_df = materialize(violations_df)
    if count := violations_df.count():
        raise CheckFailed(f"{count} {message}", violations_df)
    return violations_df


COMMANDS = (
    verify,
    leak_check,
    bad_files,
    rejects,
    metrics,
    key_states,
    rotate,
    change_policy,
    purge,
    compact,
    audit_log,
    compact_log,
    seal_log,
    review_log,
    review_requests,
)
