from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa

from brimline.llm.runtime import (
    prepare_workers,
    checkpoint_to_storage,
    run_checkpointed_steps,
    align_slices_to_groups,
)
from tests.support import settings


def is_stored(rows):
    return all(Path(urlparse(file).path).exists() for file in rows.inputFiles())


def test_checkpointed_steps_retain_only_input_and_latest_result(spark):
    checkpoints, stored_counts = [], []

    def add_one(df):
        checkpoints.extend(
            [df, checkpoint_to_storage(df.selectExpr("id + 1 AS id"), "sum")]
        )
        stored_counts.append(sum(map(is_stored, checkpoints)))
        return checkpoints[-1]

    input_df = checkpoint_to_storage(spark.range(1), "input")
    result_df = run_checkpointed_steps(input_df, [("add", add_one)] * 4)
    assert result_df.collect() == [(4,)]
    assert stored_counts == [2, 3, 3, 3]
    assert list(filter(is_stored, checkpoints)) == [input_df]
    assert is_stored(checkpoint_to_storage(result_df, "later"))


def test_groups_are_not_split_across_slices():
    slices = [
        pa.record_batch({"key": keys})
        for keys in ([1, 1, 2], [2], [2, 3, 4], [5], [6, 6])
    ]
    actual = [
        table["key"].to_pylist() for table in align_slices_to_groups(slices, "key")
    ]
    assert actual == [[1, 1], [2, 2, 2, 3], [4], [5], [6, 6]]


def test_preserves_user_configured_batch_size(spark):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    default_session = spark.newSession()
    prepare_workers(default_session)
    assert default_session.conf.get(conf_key) == str(2 * 1024 * 1024)
    with settings(custom_session := spark.newSession(), {conf_key: 12345}):
        prepare_workers(custom_session)
        assert custom_session.conf.get(conf_key) == "12345"
