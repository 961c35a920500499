"""Helpers for reading executed plans and stage metrics from the test session's Spark event log."""

import json
from collections.abc import Iterator
from pathlib import Path

from pyspark.sql import SparkSession


def event_log_settings(log_dir: Path) -> dict[str, str]:
    """Return settings for an uncompressed event log in ``log_dir``, mostly plans and completed stages."""
    excluded_events = [
        "SparkListenerTaskStart",
        "SparkListenerTaskEnd",
        "SparkListenerJobStart",
    ]
    excluded_events += [
        "SparkListenerStageSubmitted",
        "SparkListenerStageExecutorMetrics",
    ]
    excluded_events += [
        "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate"
    ]
    return {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": log_dir.as_uri(),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.excludedPatterns": ",".join(excluded_events),
    }


class ExecutionTracker:
    """Track a session's executions from instantiation onward, including those in jobs and streams."""

    def __init__(self, spark: SparkSession):
        self._bus = spark.sparkContext._jsc.sc().listenerBus()
        log_dir = Path(spark.conf.get("spark.eventLog.dir").removeprefix("file://"))
        (self._log,) = log_dir.glob("local-*")
        self._bus.waitUntilEmpty()
        self._start = self._log.stat().st_size

    def _events(self, event_type: str) -> Iterator[dict]:
        self._bus.waitUntilEmpty()
        with self._log.open("rb") as file:
            file.seek(self._start)
            for line in file:
                if (
                    line.startswith(b'{"Event"')
                    and event_type.encode() in line[:100]
                    and b"\n" in line
                ):
                    yield json.loads(line)

    def plan_nodes(self) -> list[str]:
        """Return the description of every node in every physical plan."""
        nodes = [event["sparkPlanInfo"] for event in self._events("SQLExecutionStart")]
        for node in nodes:
            nodes += node["children"]
        return [node["simpleString"] for node in nodes]

    def _per_stage(self, metric: str) -> list[int]:
        return [
            int(accumulator["Value"])
            for event in self._events("StageCompleted")
            for accumulator in event["Stage Info"]["Accumulables"]
            if accumulator["Name"] == f"internal.metrics.{metric}"
        ]

    def rows_read(self) -> int:
        """Return the total number of rows read from files."""
        return sum(self._per_stage("input.recordsRead"))

    def most_rows_shuffled(self) -> int:
        """Return the number of rows written by the largest shuffle."""
        return max(self._per_stage("shuffle.write.recordsWritten"))
