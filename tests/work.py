"""Helpers to generate bulk transactions and collect task metrics from the Spark event log."""

import json
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class Task(NamedTuple):
    stage: int
    rows_shuffled: int
    bytes_shuffled: int
    rows_fetched: int
    rows_written: int


def generate_raw_transactions(
    spark: SparkSession, row_count: int, first: int = 0
) -> DataFrame:
    """Generate valid, distinct raw rows with long transaction IDs, 100 customers and 10 products."""
    return spark.range(first, first + row_count, numPartitions=2).selectExpr(
        "sha2(string(id), 512) AS transaction_id",
        "string(id % 100) AS customer_id",
        "string(id % 10) AS product",
        "IF(id % 500 = 0, 'Rare', array('Café', NULL, 'Café', '')[id % 4]) AS category",
        "2D AS price",
        "1 AS quantity",
        "'2024-01-01' AS transaction_date",
    )


@contextmanager
def recorded_tasks(spark: SparkSession, scratch: Path) -> Iterator[list[Task]]:
    """Record metrics for tasks run in the ``with`` block. The yielded list is populated on exit."""
    log_dir = Path(tempfile.mkdtemp(dir=scratch))
    jvm = spark._jvm
    sc = spark._jsc.sc()
    conf = sc.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    log_uri = jvm.java.net.URI(log_dir.as_uri())
    hadoop_conf = sc.hadoopConfiguration()
    listener_class = jvm.org.apache.spark.scheduler.EventLoggingListener
    listener = listener_class(
        "events", jvm.scala.Option.empty(), log_uri, conf, hadoop_conf
    )
    tasks = []
    sc.listenerBus().waitUntilEmpty(120_000)
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield tasks
        sc.listenerBus().waitUntilEmpty(120_000)
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (log_dir / "events").read_bytes().splitlines()):
        if metrics := event.get("Task Metrics"):
            tasks.append(
                Task(
                    event["Stage ID"],
                    metrics["Shuffle Write Metrics"]["Shuffle Records Written"],
                    metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"],
                    metrics["Shuffle Read Metrics"]["Total Records Read"],
                    metrics["Output Metrics"]["Records Written"],
                )
            )
    assert tasks
