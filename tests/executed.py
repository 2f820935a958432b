"""Read query executions and their metrics from Spark's in-memory SQL status store."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _wait_for_listener_bus(spark: SparkSession) -> None:
    spark._jsc.sc().listenerBus().waitUntilEmpty()


@contextmanager
def executions(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the query executions run inside the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    captured = []

    def iter_newest_first():
        _wait_for_listener_bus(spark)
        history = status_store.executionsList().toList()
        return (history.apply(index) for index in reversed(range(history.size())))

    baseline_id = next(
        (execution.executionId() for execution in iter_newest_first()), -1
    )
    yield captured
    for execution in iter_newest_first():
        if execution.executionId() <= baseline_id:
            break
        captured.append(execution)


def count_scanned_rows(
    spark: SparkSession, query_executions: list, column: str = ""
) -> int:
    """Count the rows read by the given executions in Parquet scans that include ``column``."""

    def is_scan(node) -> bool:
        return (
            node.name().startswith("Scan parquet")
            and column in node.desc().partition("]")[0]
        )

    return _sum_metric(spark, query_executions, is_scan, "number of output rows")


def count_shuffled_rows(spark: SparkSession, query_executions: list) -> int:
    """Count the shuffle records written by the given executions."""
    return _sum_metric(
        spark,
        query_executions,
        lambda node: node.name() == "Exchange",
        "shuffle records written",
    )


def _sum_metric(
    spark: SparkSession, query_executions: list, node_filter: Callable, metric_name: str
) -> int:
    status_store = spark._jsparkSession.sharedState().statusStore()
    counts = {}
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    for execution in query_executions:
        pairs = (
            status_store.executionMetrics(execution.executionId())
            .mkString(";")
            .split(";")
        )
        values = dict(pair.split(" -> ") for pair in pairs if pair)
        for node in as_java(status_store.planGraph(execution.executionId()).allNodes()):
            if node_filter(node):
                for metric in as_java(node.metrics()):
                    if metric.name() == metric_name:
                        key = str(metric.accumulatorId())
                        counts[key] = int(values.get(key, "0").replace(",", ""))
    return sum(counts.values())
