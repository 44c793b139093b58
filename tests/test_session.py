"""What the checkpoint helper leaves on disk."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from rillflow.plans.workspace import Workspace
from rillflow.session import cut_lineage


def _shuffle_bytes(spark) -> int:
    local = Path(spark.sparkContext._temp_dir).parent.parent
    return sum(f.stat().st_size for f in local.glob("blockmgr-*/*/shuffle_*.data"))


def test_a_written_table_leaves_no_shuffle_files(spark):
    before = _shuffle_bytes(spark)
    rows = spark.range(200_000).select("id", F.xxhash64("id").alias("h")).repartition(4, "h")
    kept = cut_lineage(rows)
    assert _shuffle_bytes(spark) < before + 100_000
    assert kept.count() == 200_000


def test_long_rows_are_written_a_few_at_a_time(spark):
    """Rows of 4 MB, random bytes made up for the test, must not be held back until a hundred have come."""
    def fill(batches):
        for batch in batches:
            for i in batch.column(0):
                yield pa.RecordBatch.from_arrays([pa.array([i.as_py()]), pa.array([os.urandom(4 << 20)])], ["id", "data"])

    kept = cut_lineage(spark.range(0, 20, 1, 1).mapInArrow(fill, "id long, data binary"), long_rows=True)
    groups = sum(pq.ParquetFile(name.removeprefix("file://")).num_row_groups for name in kept.inputFiles())
    assert groups > 2
    assert kept.count() == 20


def test_large_tables_of_cells_are_not_broadcast(spark, tmp_path):
    """Files of cells are small, but the driver would have to hold all the rows."""
    Workspace(spark, str(tmp_path))
    cells = cut_lineage(spark.range(0, 1_000_000, 1, 2).select(F.lit("g").alias("grid_id"), F.col("id").alias("cell"), (F.col("id") % 1000).alias("x")))
    joined = cells.join(cells.select("grid_id", "cell", F.col("x").alias("other")), ["grid_id", "cell"])
    assert "BroadcastHashJoin" not in joined._jdf.queryExecution().executedPlan().toString()
