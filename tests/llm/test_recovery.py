"""Test that operators assigning row IDs or positions are deterministic under shuffle data loss."""

import threading
from collections import Counter
from contextlib import contextmanager

import pytest

from brimline.llm import queries
from tests.support import data_dir, settings


@contextmanager
def losing_shuffle_output(spark):
    """Simulate executor loss by removing one map output from each shuffle as soon as it completes.

    On exit, assert that Spark recomputed at least one of those map tasks.
    """
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()

    def get_shuffle_ids():
        return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))

    existing_ids = get_shuffle_ids()
    dropped = {}
    stop_event = threading.Event()

    def drop_map_outputs():
        while not stop_event.wait(0.002):
            for shuffle_id in get_shuffle_ids() - existing_ids - dropped.keys():
                status = tracker.shuffleStatuses().get(shuffle_id)
                has_output = (
                    status.isDefined() and status.get().numAvailableMapOutputs() > 0
                )
                if has_output and status.get().findMissingPartitions().isEmpty():
                    output = status.get().mapStatuses()[0]
                    status.get().removeMapOutput(0, output.location())
                    tracker.incrementEpoch()
                    dropped[shuffle_id] = status.get(), output.mapId()

    fault_injector = threading.Thread(target=drop_map_outputs)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()
    outputs = [(status.mapStatuses()[0], map_id) for status, map_id in dropped.values()]
    assert any(
        output is not None and output.mapId() != map_id for output, map_id in outputs
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_classes,
        queries.packed_pieces,
        queries.token_file_index,
        queries.shard_assignments,
        queries.nearest_embeddings,
        queries.simhash_components,
    ],
)
def test_result_is_unchanged_after_shuffle_output_loss(spark, query):
    def collect_rows():
        return Counter(map(tuple, query(spark, data_dir("sf0.001")).collect()))

    multi_partition_conf = {
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, multi_partition_conf):
        baseline = collect_rows()
        with losing_shuffle_output(spark):
            assert collect_rows() == baseline
