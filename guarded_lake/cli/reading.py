"""CLI commands for role-based read access to the lake. Every access decision is logged."""

from __future__ import annotations

from argparse import Namespace

from guarded_lake.analyses import ANALYSES
from guarded_lake.cli.command import (
    OUTPUT_ARG,
    ROLE_ARG,
    TABLE_ARG,
    Result,
    argument,
    command,
    written,
)
from guarded_lake.plans.access.gate import PREVIEW_ROWS, REPORT_ROWS, AccessGate, Answer
from guarded_lake.plans.access.requests import serve_requests
from guarded_lake.plans.privacy.extract import EXTRACT_NAME, export_encounters
from guarded_lake.plans.protection.fernet_export import export_as_fernet
from guarded_lake.sources.inputs import grants_from_roles, read_requests

PREVIEW_LIMIT_ARG = argument("--limit", type=int, default=PREVIEW_ROWS)


@command()
def roles(gate: AccessGate, args: Namespace) -> Result:
    """List the roles."""
    return {"roles": list(gate.roles)}


@command(ROLE_ARG, TABLE_ARG, PREVIEW_LIMIT_ARG)
def view(gate: AccessGate, args: Namespace) -> Result:
    """Show the first rows of a role's view of a table."""
    return gate.preview(args.role, args.table, args.limit)


@command(ROLE_ARG, TABLE_ARG, argument("column"), PREVIEW_LIMIT_ARG)
def column(gate: AccessGate, args: Namespace) -> Result:
    """Preview the values of one column."""
    response = gate.column(args.role, args.table, args.column)
    return (
        Answer(response.decision, response.rows.limit(args.limit))
        if response.allowed
        else response
    )


@command(ROLE_ARG, argument("mart"), argument("--limit", type=int, default=REPORT_ROWS))
def report(gate: AccessGate, args: Namespace) -> Result:
    """Show the first rows of a mart."""
    return gate.mart(args.role, args.mart, args.limit)


@command()
def reports(gate: AccessGate, args: Namespace) -> Result:
    """List the available marts and the source tables that each requires access to."""
    return {name: mart.sources for name, mart in gate.lake.catalog.marts().items()}


@command()
def analyses(gate: AccessGate, args: Namespace) -> Result:
    """List the available analyses with their descriptions and options."""
    return {
        name: {"returns": analysis.summary, "options": analysis.options}
        for name, analysis in ANALYSES.items()
    }


@command(
    ROLE_ARG,
    argument(
        "analysis",
        choices=list(ANALYSES),
        metavar="analysis",
        help="one of: %(choices)s",
    ),
    argument(
        "--set",
        action="append",
        default=[],
        metavar="OPTION=VALUE",
        help="change a period or threshold",
    ),
    OUTPUT_ARG,
)
def analyse(gate: AccessGate, args: Namespace) -> Result:
    """Run an analysis over the whole lake."""
    analysis = ANALYSES[args.analysis]
    return written(
        analysis.run(gate, args.role, **analysis.parse_options(args.set)), args.out
    )


@command(ROLE_ARG)
def extract(gate: AccessGate, args: Namespace) -> Result:
    """Export a new version of the de-identified encounters for research."""
    columns = export_encounters(gate, args.role).columns
    return {"written_to": gate.lake.root.child(EXTRACT_NAME).path, "columns": columns}


@command(ROLE_ARG, TABLE_ARG)
def export_fernet(gate: AccessGate, args: Namespace) -> Result:
    """Export a table with its sensitive columns encrypted as Fernet tokens."""
    export = export_as_fernet(gate, args.role, args.table)
    return {"written_to": export.folder.path, "columns": list(export.types)}


@command(
    argument("--requests", required=True, help="a Parquet table of read requests"),
    OUTPUT_ARG,
)
def decide(gate: AccessGate, args: Namespace) -> Result:
    """Allow or deny each read request in a batch, and log any that are not yet in the audit log."""
    lake = gate.lake
    decisions_df = serve_requests(
        lake,
        read_requests(lake.spark, args.requests),
        grants_from_roles(lake.spark, gate.roles),
    )
    return written(decisions_df, args.out)


COMMANDS = (
    roles,
    view,
    column,
    report,
    reports,
    analyses,
    analyse,
    extract,
    export_fernet,
    decide,
)
