"""Helpers for inspecting executed plans and task metrics in the Spark event log."""

import json
import re
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

_PASS_THROUGH = (
    "Sort|WholeStage|InputAdapter|AQEShuffleRead|ShuffleQueryStage|Project|Filter"
)
_UNSCALABLE_OPERATORS = "EvalPython|InPandas|CartesianProduct|NestedLoopJoin"


@contextmanager
def recorded_events(spark: SparkSession, log_dir: Path) -> Iterator[list[dict]]:
    """Record Spark events within the block. The yielded list is populated on exit."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    events = []
    conf = context.getConf()
    for key in ("spark.eventLog.compress", "spark.eventLog.rolling.enabled"):
        conf.set(key, "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    context.addSparkListener(listener)
    try:
        yield events
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    with open(log_dir / "events", encoding="utf-8") as log_file:
        events.extend(map(json.loads, log_file))


def _walk_plan(plan: dict) -> Iterator[dict]:
    yield plan
    for child in plan["children"]:
        yield from _walk_plan(child)


def _is_global_window(node: dict) -> bool:
    if node["nodeName"] != "Window":
        return False
    descendants = _walk_plan(node["children"][0])
    source = next(
        child for child in descendants if not re.match(_PASS_THROUGH, child["nodeName"])
    )
    return "SinglePartition" in source["simpleString"]


def find_unscalable_operators(events: list[dict]) -> list[str]:
    """Find Python UDFs, joins without a join key and unpartitioned windows in the logged plans."""
    return [
        node["simpleString"]
        for event in events
        if "sparkPlanInfo" in event
        for node in _walk_plan(event["sparkPlanInfo"])
        if re.search(_UNSCALABLE_OPERATORS, node["nodeName"]) or _is_global_window(node)
    ]


def rows_read_by_tasks(events: list[dict]) -> list[list[int]]:
    """Return the number of shuffle records read by each task, grouped by stage."""
    counts_by_stage = defaultdict(list)
    for event in events:
        if event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
            shuffle_metrics = event["Task Metrics"]["Shuffle Read Metrics"]
            counts_by_stage[event["Stage ID"]].append(
                shuffle_metrics["Total Records Read"]
            )
    return list(counts_by_stage.values())
