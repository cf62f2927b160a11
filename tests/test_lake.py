"""Test that changes to the lake are committed atomically."""

from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col

from brimline.operators.lookup import Lookup
from brimline.sources.files import Folder
from brimline.sources.lake import Lake
from tests.support import Stopped


def ids(df):
    return sorted(row["id"] for row in df.collect())


def file_names(lake, table):
    return set(lake.folder(table).children())


@contextmanager
def stopping_at_rename(number):
    original_move_to = Folder.move_to
    call_counter = count()

    def move_or_crash(source, target):
        if next(call_counter) == number:
            raise Stopped
        original_move_to(source, target)

    with patch.object(Folder, "move_to", move_or_crash), pytest.raises(Stopped):
        yield


@pytest.mark.parametrize(
    ("write", "read"), [(Lake.write, Lake.read), (Lake.write_csv, Lake.read_csv)]
)
def test_failed_overwrite_preserves_existing_table(spark, lake, write, read):
    write(lake, "gold/table", spark.range(3).selectExpr("string(id)"))
    failing_expr = "if(id < 7, string(id), raise_error('disk full')) AS id"
    with pytest.raises(Exception, match="disk full"):
        write(
            lake,
            "gold/table",
            spark.range(0, 8, numPartitions=2).selectExpr(failing_expr),
        )
    assert ids(read(lake, "gold/table")) == ["0", "1", "2"]


def test_table_overwritten_from_itself_is_readable_as_plain_parquet(spark, lake):
    lake.write("table", lake.write("table", spark.range(3)).selectExpr("id + 10 AS id"))
    assert ids(spark.read.parquet(f"{lake.root}/table")) == [10, 11, 12]
    assert ids(spark.read.parquet(f"{lake.superseded_folders()[-1]}/old/table")) == [
        0,
        1,
        2,
    ]


def test_uncommitted_writes_are_visible_only_within_transaction(spark, lake):
    lake.write("old", spark.range(2))
    with pytest.raises(Stopped), lake.change() as transaction:
        transaction.write("new", spark.range(1))
        assert ids(transaction.append("old", spark.range(2, 3))) == [2]
        assert (ids(transaction.read("old")), ids(transaction.read("new"))) == (
            [0, 1, 2],
            [0],
        )
        assert (ids(lake.read("old")), lake.has("new")) == ([0, 1], False)
        raise Stopped
    assert (ids(lake.read("old")), lake.has("new")) == ([0, 1], False)


@pytest.mark.parametrize("rename", range(4))
def test_next_read_completes_interrupted_commit(spark, lake, rename):
    initial_df, new_df = (spark.range(n, n + 1, numPartitions=1) for n in (0, 1))
    for table in ("replaced", "extended"):
        lake.write(table, initial_df)
    with stopping_at_rename(rename), lake.change() as transaction:
        transaction.write("replaced", new_df)
        transaction.append("extended", new_df)
    assert (ids(lake.read("extended")), ids(lake.read("replaced"))) == ([0, 1], [1])


def test_split_writes_every_table_and_raises_on_unrouted_rows(spark, lake):
    with lake.change() as transaction:
        transaction.split(spark.range(5), ["even", "odd", "none"], col("id") % 2)
    assert [ids(lake.read(name)) for name in ("even", "odd", "none")] == [
        [0, 2, 4],
        [1, 3],
        [],
    ]
    assert lake.read("none").columns == lake.read("odd").columns == ["id"]
    with pytest.raises(ValueError, match="none of 2"), lake.change() as transaction:
        transaction.split(spark.range(5), ["even", "odd"], col("id") % 3)


def test_append_does_not_list_existing_files(spark, lake):
    lake.write("even", spark.range(0, 8, 2, numPartitions=4))
    listing_patch = patch.object(
        Folder, "children", autospec=True, side_effect=Folder.children
    )
    with listing_patch as children_spy, lake.change() as transaction:
        transaction.split(
            spark.range(8, 11), ["even", "odd"], col("id") % 2, append=True
        )
        transaction.append("even", spark.range(12, 13))
        assert transaction.read("even").columns == ["id"]
        assert ids(transaction.read("even")) == list(range(0, 14, 2))
    assert lake.folder("even") not in [
        call.args[0] for call in children_spy.call_args_list
    ]
    assert ids(lake.read("even")) == list(range(0, 14, 2))


def test_deleting_rows_rewrites_only_affected_files(spark, lake):
    lake.write("table", spark.range(0, 12, numPartitions=4))
    files_before = file_names(lake, "table")
    with lake.change() as transaction:
        assert ids(
            transaction.take("table", Lookup.of_keys(spark.range(-1, 4), "id"))
        ) == [0, 1, 2, 3]
        assert ids(transaction.read("table")) == list(range(4, 12))
    assert ids(lake.read("table")) == list(range(4, 12))
    assert len(files_before & file_names(lake, "table")) == 2
    assert files_before <= {path.name for path in Path(lake.root).rglob("*.parquet")}
