"""Spark session and lineage helpers shared by all jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: UTC wall-clock timestamps, AQE for skewed
# joins and partition coalescing, Arrow for the few pandas-backed kernels.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


# Cells lie in order, so their tables take a small part of their size in memory.  Spark goes by file sizes: without these
# settings it sends tables of many million cells to every executor by way of the driver, and gives tasks more cells than fit.
CELL_TABLE_CONF = {
    "spark.sql.sources.fileCompressionFactor": "20",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


def expect_cell_tables(spark: SparkSession) -> None:
    """Let Spark plan for tables of cells; settings of the user's own stay."""
    own = spark.conf.getAll
    for name, value in CELL_TABLE_CONF.items():
        if name not in own:
            spark.conf.set(name, value)


def build_session(master: str = "local[*]", app: str = "rillflow", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Iterative operators cut their lineage every round.  The folder must be
    visible to every executor, so it comes from the cluster's
    ``spark.checkpoint.dir`` setting; nothing here invents a local one.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "iterative operators need spark.checkpoint.dir set to a folder shared by all executors"
            )
        # A single-machine session has no shared storage to name; its own temp folder is visible to all tasks.
        configured = tempfile.mkdtemp(prefix="rillflow-checkpoint-")
    sc.setCheckpointDir(configured)
    return configured


# Spark deletes the shuffle files of a finished query at once instead of when its plan is collected as garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Parquet looks at sizes only after 100 rows; with megabytes in a row, it has to look at every one.
LONG_ROWS = {"parquet.block.size": 16 << 20, "parquet.block.size.row.check.min": 1, "parquet.block.size.row.check.max": 1,
             "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1}


def cut_lineage(df: DataFrame, long_rows: bool = False) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    One job computes and writes the rows (a reliable RDD checkpoint would
    compute them twice); the re-read plan starts at the written files, so
    iterative plans stay small and survive executor loss.  What the job
    shuffled is deleted as soon as the rows are written.  With ``long_rows``
    (megabytes in each), tasks write and read a few rows at a time.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/rillflow-{uuid.uuid4().hex}"
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.options(compression="zstd", **(LONG_ROWS if long_rows else {})).parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    _WRITTEN.add(path)
    return spark.read.schema(df.schema).parquet(path)


def cut_and_count(df: DataFrame, condition: Column) -> tuple[DataFrame, int]:
    """``cut_lineage``, and how many rows meet ``condition``; they are counted while they are written, without a job of their own."""
    seen = Observation()
    table = cut_lineage(df.observe(seen, F.count_if(condition).alias("rows")))
    return table, seen.get["rows"]


_WRITTEN: set[str] = set()


def release(spark: SparkSession, df: DataFrame | None) -> None:
    """Delete the table behind ``df`` if this process wrote it with ``cut_lineage``."""
    if df is None:
        return
    try:
        files = df.inputFiles()
    except Exception:
        return
    roots = {f.rsplit("/", 1)[0] for f in files}
    for root in roots:
        key = root.replace("file://", "").replace("file:", "")
        match = next((w for w in _WRITTEN if key.endswith(w.replace("file://", "").replace("file:", ""))), None)
        if match is None:
            continue
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(match)
        p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
        _WRITTEN.discard(match)
