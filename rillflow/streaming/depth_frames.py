"""Continuous ingest of flood-run depth files into per-run depth series.

Depth files arrive one row per file, late or twice.  The stream lands every
micro-batch in a landing table (one folder per batch id, so a replayed batch
overwrites its own folder instead of adding rows twice), then rebuilds the
series of just the runs that batch touched from all their landed files and
replaces those runs' partitions of the series table.  A run's frame times can
depend on every file of the run (sequence-named frames are numbered by sorted
name), so the unit of replacement is the run.  The result after the stream
has seen every file equals the batch series job on the whole table; restarts
resume from the query's checkpoint, which must be on storage every executor
and the driver share.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import frames as frame_ops
from ..session import checkpoint_dir
from ..sources import frames as frame_src
from ..sources import runs as run_src

SERIES_COLUMNS = ["run_id", "ts", "col", "row", "lon", "lat", "depth"]
SERIES_SCHEMA = "run_id string, ts timestamp_ntz, col long, row long, lon double, lat double, depth double"


def _apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, landing: str, series: str,
                 finished: DataFrame) -> None:
    batch.write.mode("overwrite").parquet(f"{landing}/batch_id={batch_id}")
    touched = batch.select("run_id").distinct()
    files = spark.read.parquet(landing).drop("batch_id").join(touched, "run_id", "left_semi")
    runs = finished.join(touched, "run_id", "left_semi")
    rebuilt = frame_ops.depth_series(frame_src.read_depth_frames(files), files, runs)
    rebuilt.repartition("run_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(series)


def _split_source(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A stream reads a folder: a single-file table becomes its folder plus a name filter."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(p).isDirectory():
        return path, None
    return p.getParent().toString(), p.getName()


def run_depth_stream(spark: SparkSession, depth_files_path: str, model_runs: DataFrame, out: str,
                     files_per_trigger: int = 64, available_now: bool = True):
    """Start the stream from ``depth_files_path`` (a Parquet folder of file rows).

    Writes ``out/landing`` (landed file rows), ``out/series`` (the depth
    series partitioned by run_id) and keeps the stream checkpoint in
    ``out/checkpoint``.  With ``available_now`` the query processes what is
    there and stops; otherwise it keeps running.  Returns the query.
    """
    schema = spark.read.parquet(depth_files_path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
    folder, name = _split_source(spark, depth_files_path)
    if name is not None:
        reader = reader.option("pathGlobFilter", name)
    source = reader.parquet(folder)
    finished = run_src.finished_runs(model_runs)
    landing, series = f"{out}/landing", f"{out}/series"

    def apply(batch: DataFrame, batch_id: int) -> None:
        _apply_batch(spark, batch, batch_id, landing, series, finished)

    writer = source.writeStream.foreachBatch(apply).option("checkpointLocation", f"{out}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_series(spark: SparkSession, out: str) -> DataFrame:
    """The series table written by the stream (empty before the first batch)."""
    try:
        df = spark.read.schema(SERIES_SCHEMA).parquet(f"{out}/series")
    except Exception:
        return spark.createDataFrame([], SERIES_SCHEMA)
    return df.select(*SERIES_COLUMNS)


def stream_depth_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Run the depth-file stream over ``folder``'s tables to the end and return the series.

    The stream's tables go to a fresh folder under the session's shared
    checkpoint folder.
    """
    out = f"{checkpoint_dir(spark).rstrip('/')}/depth-stream-{uuid.uuid4().hex}"
    root = folder.rstrip("/")
    q = run_depth_stream(spark, f"{root}/depth_files.parquet", spark.read.parquet(f"{root}/model_runs.parquet"), out)
    q.awaitTermination()
    return read_series(spark, out)
