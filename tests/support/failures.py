"""Fault injection helpers that simulate a crash at commit time and executor loss."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

from pyspark.sql import SparkSession

from gatehold.sources.folder import Folder


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the whole application."""


@contextmanager
def stop_at_commit(number: int, after: bool = False) -> Iterator[None]:
    """Raise ``SimulatedCrash`` just before or ``after`` the given data commit (1-based)."""
    original_publish = Folder.publish_text
    commit_counter = itertools.count(1)

    def publish_or_crash(folder: Folder, name: str, text: str) -> None:
        should_crash = '"batches"' in text and next(commit_counter) == number
        if after or not should_crash:
            original_publish(folder, name, text)
        if should_crash:
            raise SimulatedCrash

    with mock.patch.object(Folder, "publish_text", publish_or_crash):
        yield


def simulate_shuffle_loss(spark: SparkSession) -> int:
    """Simulate executor loss by removing every second map output. Return the number removed."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    block_manager_id = spark_env.blockManager().blockManagerId()
    shuffle_statuses = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        tracker.shuffleStatuses()
    )
    n_removed = 0
    for status in spark._jvm.java.util.HashMap(shuffle_statuses).values():
        for map_index in range(0, len(status.mapStatuses()), 2):
            status.removeMapOutput(map_index, block_manager_id)
            n_removed += 1
    return n_removed
