"""Streaming access monitoring: alerts on spikes in denied requests, and per-caller sessionization."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    floor,
    isnotnull,
    unix_date,
    unix_seconds,
    window,
)

from guarded_lake.functions.parsing import to_interval, to_utc_date
from guarded_lake.lake import STREAM_VERSIONS, Lake
from guarded_lake.operators.intervals import with_run_start
from guarded_lake.operators.joins import join_dimension
from guarded_lake.sandbox import create_sandbox_lake
from guarded_lake.session import cached, union_all
from guarded_lake.sources.audit_log import entries
from guarded_lake.sources.tables import PartitionedTable, SnapshotTable
from guarded_lake.streaming.micro_batches import BatchLog, StreamJob

ALERT_WINDOW = "10 minutes"
ALERT_SLIDE = "5 minutes"
MIN_DENIALS = 5
SESSION_GAP = timedelta(minutes=15)


class DenialAlerts(StreamJob):
    """Flag sliding windows in which a role had at least five denials and at least half its requests were denied.

    The state store holds two counters per role and window. Late entries update them and may retract an alert.
    """

    name = "denial_alerts"
    inputs = ("audit_lines",)
    output_mode = "update"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        types = {
            "role_name": "string",
            "window_start": "timestamp",
            "denied_count": "bigint",
            "entry_count": "bigint",
        }
        self.alerts = SnapshotTable(self.folder.child("alerts"), types, STREAM_VERSIONS)

    def prepare(self, lines: DataFrame) -> DataFrame:
        counts = (
            entries(lines)
            .groupBy("role_name", window("logged_at", ALERT_WINDOW, ALERT_SLIDE))
            .agg(
                count_if(~col("allowed")).alias("denied_count"),
                count("*").alias("entry_count"),
            )
        )
        return counts.withColumn("window_start", col("window.start")).drop("window")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Counters increase monotonically, so the max of the stored and updated counts is the current value.
        windows = (
            self.alerts.read(before=batch_id)
            .unionByName(batch)
            .groupBy("role_name", "window_start")
        )
        counts = windows.agg(
            F.max("denied_count").alias("denied_count"),
            F.max("entry_count").alias("entry_count"),
        )
        alerts = counts.filter(
            f"denied_count >= {MIN_DENIALS} AND 2 * denied_count >= entry_count"
        )
        if batch_id in self.alerts.versions():
            # Force evaluation: Spark only commits state for a replayed batch if it is recomputed.
            batch.write.format("noop").mode("append").save()
        self.alerts.publish(alerts, version=batch_id)


def sessionize(requests: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Group each caller's distinct requests into sessions, which end after inactivity longer than `gap`.

    Requests in the same time slot of length `gap` always share a session, so they are pre-aggregated. Each
    caller's window partition then holds one row per slot, even for a hot key such as an always-active gateway.
    """
    slotted_df = requests.withColumn(
        "slot", floor(unix_seconds("requested_at") / gap.total_seconds())
    )
    partial_aggs = slotted_df.groupBy(
        "caller_id", "slot", "role_name", "table_name"
    ).agg(
        F.min("requested_at").alias("first"),
        F.max("requested_at").alias("last"),
        count("*").alias("requests"),
    )
    slot_bounds = slotted_df.groupBy("caller_id", "slot").agg(
        F.min("requested_at").alias("first"), F.max("requested_at").alias("last")
    )
    session_starts = with_run_start(
        slot_bounds, ["caller_id"], "first", "last", to_interval(gap), "session_start"
    ).drop("first", "last")
    return (
        join_dimension(partial_aggs, session_starts, ["caller_id", "slot"])
        .groupBy("caller_id", "session_start")
        .agg(
            F.max("last").alias("session_end"),
            F.sum("requests").alias("requests"),
            count_distinct("role_name").alias("role_count"),
            count_distinct("table_name").alias("table_count"),
        )
    )


class AccessSessions(StreamJob):
    """Maintain a table of sessions, including open ones, partitioned by end date.

    A late request can extend a session or merge two. For each caller in a batch, sessions are therefore
    recomputed from the earliest one its requests could affect, and only the affected partitions are overwritten.
    """

    name = "access_sessions"
    inputs = ("access_requests",)

    def __init__(self, lake: Lake):
        super().__init__(lake)
        request_types = dict(
            request_id="bigint",
            requested_at="timestamp",
            caller_id="bigint",
            role_name="string",
            table_name="string",
        )
        session_types = dict(
            caller_id="bigint", session_start="timestamp", session_end="timestamp"
        )
        session_types |= dict(
            requests="bigint",
            role_count="bigint",
            table_count="bigint",
            end_day="string",
        )
        self.requests = BatchLog(
            self.folder.child("requests"),
            request_types,
            unix_date(to_utc_date("requested_at")),
        )
        self.sessions = PartitionedTable(
            self.folder.child("sessions"), session_types, ("end_day",)
        )

    def prepare(self, requests: DataFrame) -> DataFrame:
        return requests.filter(isnotnull("caller_id")).select(*self.requests.types)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.requests.add(
            self.requests.unseen(batch.distinct(), "request_id", batch_id), batch_id
        )
        new_df = self.requests.read(batch_id)
        if batch_id == 0:
            self._store(sessionize(new_df))
        elif first_day := new_df.agg(
            F.min(to_utc_date(col("requested_at") - to_interval(SESSION_GAP)))
        ).first()[0]:
            with cached(self._unsettled(new_df, first_day)) as affected_df:
                self._restate(affected_df)

    def _unsettled(self, new_df: DataFrame, first_day: date) -> DataFrame:
        """Return each caller's first new request time and affected session starts as `since`, plus any `end_day`."""
        earliest_df = new_df.groupBy("caller_id").agg(
            F.min("requested_at").alias("since")
        )
        recent_sessions = self.sessions.read(
            partition
            for partition in self.sessions.partitions()
            if partition[0] >= first_day.isoformat()
        )
        is_affected = col("session_end") + to_interval(SESSION_GAP) >= col("since")
        affected_sessions = join_dimension(
            recent_sessions, earliest_df, "caller_id"
        ).filter(is_affected)
        return union_all(
            [
                earliest_df,
                affected_sessions.selectExpr(
                    "caller_id", "session_start AS since", "end_day"
                ),
            ]
        )

    def _restate(self, affected_df: DataFrame) -> None:
        """Recompute each caller's sessions from its earliest `since` and overwrite the affected partitions."""
        (first_day,) = affected_df.agg(F.min(unix_date(to_utc_date("since")))).first()
        cutoffs = affected_df.groupBy("caller_id").agg(F.min("since").alias("since"))
        recent_requests = join_dimension(
            self.requests.from_bucket(first_day), cutoffs, "caller_id"
        ).filter("requested_at >= since")
        with cached(sessionize(recent_requests)) as recomputed_df:
            new_days = recomputed_df.select(to_utc_date("session_end").cast("string"))
            partitions = (
                affected_df.select("end_day")
                .dropna()
                .union(new_days)
                .distinct()
                .collect()
            )
            existing_df = self.sessions.read(partitions).join(
                cutoffs, "caller_id", "left"
            )
            self._store(
                union_all(
                    [
                        existing_df.filter("since IS NULL OR session_start < since"),
                        recomputed_df,
                    ]
                ),
                covering=partitions,
            )

    def _store(
        self, sessions: DataFrame, covering: Sequence[Sequence[str]] = ()
    ) -> None:
        output_df = sessions.withColumn(
            "end_day", to_utc_date("session_end").cast("string")
        )
        self.sessions.replace(output_df.hint("rebalance", "end_day"), covering)


def stream_denial_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the audit log and return the windows in which a role was repeatedly denied access."""
    job = DenialAlerts(create_sandbox_lake(spark))
    job.catch_up(*job.streams_from(data_dir))
    return job.alerts.read()


def stream_access_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream access requests and return each caller's sessions, with distinct role and table counts."""
    job = AccessSessions(create_sandbox_lake(spark))
    job.catch_up(*job.streams_from(data_dir))
    return job.sessions.read().drop("end_day")
