"""Training uses a few large partitions because a fit makes thousands of passes over the data."""

import pytest

from brimline.operators.frames import training_task_count


@pytest.mark.parametrize(
    ("rows", "tasks"),
    [(0, 1), (2_000, 1), (8_000, 2), (200_000, 10), (500_000_000, 1_000)],
)
def test_task_count_scales_with_sqrt_of_rows_until_max_partition_size(rows, tasks):
    assert training_task_count(rows, fewest_rows=2_000, most_rows=500_000) == tasks
