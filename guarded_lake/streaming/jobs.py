"""Registry of streaming jobs, keyed by name."""

from __future__ import annotations

from collections.abc import Mapping

from guarded_lake.streaming.curation import ObservationCuration, ProcedureLinking
from guarded_lake.streaming.marts import ConditionPrevalence, EncounterVolume
from guarded_lake.streaming.micro_batches import StreamJob
from guarded_lake.streaming.monitoring import AccessSessions, DenialAlerts

STREAM_JOBS: Mapping[str, type[StreamJob]] = {
    job.name: job
    for job in (
        ObservationCuration,
        ProcedureLinking,
        EncounterVolume,
        ConditionPrevalence,
        DenialAlerts,
        AccessSessions,
    )
}
