"""Session-level helpers: reliable checkpoints, size-checked broadcasts, tables.

The mining loop cuts its lineage once per level by writing Parquet to the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), so a lost
executor never forces a replay of every earlier level.  ``release`` deletes
what was written once nothing reads it any more.
"""

from __future__ import annotations

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a side may have to be broadcast.  Sides are counted
# before they are broadcast; anything larger is joined with a shuffle instead.
BROADCAST_ROW_LIMIT = 2_000_000

_OWN_CHECKPOINT_DIRS: dict[int, str] = {}

# The folder, and the table if there is one, that cut_lineage wrote for a frame.
_WRITTEN: WeakKeyDictionary[DataFrame, tuple[str, str | None]] = WeakKeyDictionary()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, taking it from ``spark.checkpoint.dir``.

    A local session without the setting (a test or a laptop run) gets a fresh
    temporary folder of its own; a cluster session without it is an error,
    because a machine-local folder does not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        own = _OWN_CHECKPOINT_DIRS.get(id(sc))
        if own is None:
            own = tempfile.mkdtemp(prefix="trolley-checkpoint-")
            _OWN_CHECKPOINT_DIRS[id(sc)] = own
        sc.setCheckpointDir(own)
        return sc.getCheckpointDir() or own
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster before mining")


def cut_lineage(df: DataFrame, bucket_by: list[str] | None = None, buckets: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet under the reliable checkpoint folder and read it back.

    This cuts the lineage like ``DataFrame.checkpoint`` but runs the plan
    once (a reliable RDD checkpoint of an uncached plan computes it twice),
    and the read-back carries Parquet statistics for later planning.

    With ``bucket_by`` the data is written as a bucketed table on those
    columns, with ``buckets`` or ``spark.sql.shuffle.partitions`` buckets.  Reading it back,
    Spark knows the rows are hash-partitioned by them, so a later
    aggregation keyed by them (and more columns) needs no exchange.  When the
    data already arrives hash-partitioned the same way, each task writes
    whole buckets, so the table has about one file per bucket.
    """
    spark = df.sparkSession
    base = ensure_checkpoint_dir(spark).rstrip("/")
    token = uuid.uuid4().hex
    path = f"{base}/trolley-{token}"
    if bucket_by is None:
        df.write.mode("error").parquet(path)
        written = spark.read.parquet(path)
        _WRITTEN[written] = path, None
        return written
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"trolley_state_{token}"
    df.write.mode("error").format("parquet").option("path", path).bucketBy(buckets, *bucket_by).saveAsTable(name)
    written = spark.table(name)
    _WRITTEN[written] = path, name
    return written


def release(*written: DataFrame) -> None:
    """Delete what ``cut_lineage`` wrote for these frames; other frames are left alone.

    Call it only when everything made from them has been written itself.
    """
    for df in written:
        path, table = _WRITTEN.pop(df, (None, None))
        if path is None:
            continue
        spark = df.sparkSession
        if table is not None:
            spark.sql(f"DROP TABLE IF EXISTS {table}")
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def broadcast_if_small(df: DataFrame, rows: int | None = None, limit: int = BROADCAST_ROW_LIMIT) -> tuple[DataFrame, bool]:
    """Hint ``df`` for broadcast only when its row count is at most ``limit``.

    ``rows`` may be passed when the count is already known.  Returns the
    (possibly hinted) frame and whether it will be broadcast.
    """
    n = df.count() if rows is None else rows
    if n <= limit:
        return F.broadcast(df), True
    return df, False


def table_path(spark: SparkSession, name: str) -> str:
    """Location of a result table ``name`` under the session's warehouse folder."""
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{base}/trolley/{name}"


def write_table(df: DataFrame, name: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as the Parquet table ``name`` in the warehouse folder and return it read back."""
    spark = df.sparkSession
    path = table_path(spark, name)
    df.write.mode(mode).parquet(path)
    return spark.read.parquet(path)
