"""The streaming depth-file ingest ends where the batch series job does,
survives a restart and applies repeated files once."""

from __future__ import annotations

from rillflow.plans import flood
from rillflow.streaming import depth_frames


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_in_two_arrivals_equals_batch(spark, data_dir, tmp_path):
    folder = str(data_dir / "sf0.001")
    files = spark.read.parquet(f"{folder}/depth_files.parquet")
    runs = spark.read.parquet(f"{folder}/model_runs.parquet")
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    cut = files.orderBy("received_at").collect()[files.count() // 2]["received_at"]
    files.where(files.received_at < cut).coalesce(1).write.parquet(f"{source}/part=1")
    depth_frames.run_depth_stream(spark, source, runs, out).awaitTermination()
    # The second arrival repeats some files of the first.
    later = files.where(files.received_at >= cut).unionByName(files.limit(5))
    later.coalesce(1).write.parquet(f"{source}/part=2")
    depth_frames.run_depth_stream(spark, source, runs, out).awaitTermination()
    # A restart with nothing new changes nothing.
    depth_frames.run_depth_stream(spark, source, runs, out).awaitTermination()
    assert rows(depth_frames.read_series(spark, out)) == rows(flood.build_depth_series(spark, folder))
