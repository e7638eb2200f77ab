"""CLI commands for ingesting data into the lake."""

from __future__ import annotations

from argparse import Namespace

from guarded_lake.cli.command import (
    DATE_ARG,
    KNOWN_VALUES_ARG,
    Result,
    argument,
    command,
    known_values,
)
from guarded_lake.errors import LakeError
from guarded_lake.operators.shaping import collect_run_dates
from guarded_lake.plans.access.gate import AccessGate
from guarded_lake.plans.curation.accounting import curate_runs
from guarded_lake.plans.curation.backfill import Backfill
from guarded_lake.plans.intake.landing import land_folder
from guarded_lake.plans.intake.reading import read_landed
from guarded_lake.plans.marts.summaries import build_marts
from guarded_lake.plans.runs.daily import run_pipeline
from guarded_lake.plans.runs.updates import update_merged_tables
from guarded_lake.sources.manifests import landed_run_dates, listed_files
from guarded_lake.streaming.jobs import STREAM_JOBS

SOURCE_ARG = argument(
    "--source",
    required=True,
    help="the folder with one CSV file, or folder of parts, per table",
)
SITE_ARG = argument(
    "--site", type=int, default=0, help="the number of the sending site"
)


@command(SOURCE_ARG, DATE_ARG, SITE_ARG, KNOWN_VALUES_ARG)
def run(gate: AccessGate, args: Namespace) -> Result:
    """Land a bundle, curate it, check for plaintext leaks and build the marts."""
    return run_pipeline(
        gate.lake, args.source, args.date, args.site, known_values(gate, args)
    )


@command(SOURCE_ARG, DATE_ARG, SITE_ARG)
def land(gate: AccessGate, args: Namespace) -> Result:
    """Copy a bundle to the raw zone and write its manifest."""
    return land_folder(gate.lake, args.source, args.date, args.site)


@command(DATE_ARG)
def curate(gate: AccessGate, args: Namespace) -> Result:
    """Validate, deduplicate, encrypt and store the landed data from all sites for a run date."""
    return curate_runs(gate.lake, read_landed(gate.lake, args.date), [args.date])


@command(
    DATE_ARG,
    argument(
        "--as-of", action="store_true", help="leave out deliveries after the run date"
    ),
)
def marts(gate: AccessGate, args: Namespace) -> Result:
    """Build the marts from the curated zone. Requires only the tokenization key."""
    return build_marts(gate.lake, args.date, args.as_of)


@command(
    argument(
        "--name",
        default="default",
        help="a backfill resumes the earlier one of its name",
    )
)
def backfill(gate: AccessGate, args: Namespace) -> Result:
    """Curate every landed run date that this backfill hasn't finished yet."""
    job = Backfill(gate.lake, args.name)
    raw_zone = gate.lake.raw
    run_dates = collect_run_dates(
        listed_files(raw_zone, job.pending(landed_run_dates(raw_zone)))
    )
    return {"curated": job.run(read_landed(gate.lake, *run_dates), run_dates)}


@command(DATE_ARG)
def merge(gate: AccessGate, args: Namespace) -> Result:
    """Merge a landed run date into the current, distinct and history tables."""
    deliveries = read_landed(gate.lake, args.date)
    update_merged_tables(gate.lake, deliveries)
    return {"merged": list(deliveries)}


@command(
    argument("job", choices=list(STREAM_JOBS)),
    argument("--source", help="the folder of Parquet tables in which files arrive"),
    argument(
        "--every",
        help="how often to look for files, such as '1 minute'; without it, stop once caught up",
    ),
)
def stream(gate: AccessGate, args: Namespace) -> Result:
    """Run a streaming job from its checkpoint. If no source is given, denial alerts read the lake's audit log."""
    job = STREAM_JOBS[args.job](gate.lake)
    if not args.source and job.inputs != ("audit_lines",):
        raise LakeError(
            f"--source must name the folder that holds {' and '.join(job.inputs)}"
        )
    streams = (
        job.streams_from(args.source) if args.source else [gate.lake.audit_log.follow()]
    )
    job.start(*streams, every=args.every).awaitTermination()
    return {"written_to": job.folder.path}


COMMANDS = (run, land, curate, marts, backfill, merge, stream)
