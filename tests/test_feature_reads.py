"""Test that feature groups reuse the cleaned outlet and coordinate tables."""

from unittest.mock import patch

from brimline.queries.network import OutletNetwork
from brimline.sources.datasets import COORDINATES, OUTLETS
from brimline.sources.inputs import Inputs


def test_feature_matrix_reuses_cleaned_tables_across_groups(spark, odd_dir):
    rows_read = {
        dataset.table: spark.sparkContext.accumulator(0)
        for dataset in (OUTLETS, COORDINATES)
    }
    original_read = Inputs.read

    def read_and_count(reader, table):
        df = original_read(reader, table)
        counter = rows_read.get(table)

        def count_rows(batches):
            for batch in batches:
                counter.add(len(batch))
                yield batch

        return df if counter is None else df.mapInArrow(count_rows, df.schema)

    with patch.object(Inputs, "read", read_and_count):
        assert OutletNetwork(spark, odd_dir).matrix().count()
    reader = Inputs(spark, odd_dir)
    scan_counts = {
        table: counter.value / reader.read(table).count()
        for table, counter in rows_read.items()
    }
    # The outlet table is scanned for its IDs, the typical size per outlet type, and its rows.
    assert scan_counts == {OUTLETS.table: 3, COORDINATES.table: 1}
