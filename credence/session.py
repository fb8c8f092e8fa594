"""Spark session helpers and the shared working folder.

Jobs that must cut lineage or keep streaming state write into the folder the
cluster names in ``spark.checkpoint.dir``.  Only a local session without that
setting gets a fresh private folder, so laptops and tests work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streams keep state for every key; it belongs on disk, not in memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Rollups project a few hundred feature columns before unpivoting them;
    # keep such stages inside whole-stage code generation.
    "spark.sql.codegen.maxFields": "4000",
}

#: Longest bytecode of a method that the Java runtime compiles by default.
METHOD_BYTES = 8000


def build_session(master: str | None = None, app_name: str = "credence",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


class default_codegen:
    """Within the block, wide projections run as several short generated methods.

    Whole-stage code generation keeps Spark's default field cap, and it is left out
    where its method would exceed ``METHOD_BYTES``: the Java runtime never
    compiles longer ones, which makes every row several times slower.
    """

    def __init__(self, spark: SparkSession, fields: int = 100):
        self.spark, self.saved = spark, {}
        self.wanted = {"spark.sql.codegen.maxFields": fields, "spark.sql.codegen.hugeMethodLimit": METHOD_BYTES}

    def __enter__(self):
        for name, value in self.wanted.items():
            self.saved[name] = self.spark.conf.get(name, None)
            self.spark.conf.set(name, str(value))
        return self

    def __exit__(self, *exc):
        for name, value in self.saved.items():
            if value is None:
                self.spark.conf.unset(name)
            else:
                self.spark.conf.set(name, value)
        return False


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset on a
    local session a new private folder is made and registered; on a cluster
    an unset value is an error, because a machine-local folder would not be
    visible to the executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach (for example on the cluster file system)")
    folder = tempfile.mkdtemp(prefix="credence-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/") or folder


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under the checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


#: Folders of the tables that ``stored`` has written in this process.
_stored_paths: list[str] = []


def stored(df, purpose: str):
    """Write a table to the shared folder and read it back.

    Later steps then start from files that outlive any executor, and the table
    is computed once however often it is used.  ``remove_stored`` deletes it.
    """
    path = run_folder(df.sparkSession, purpose)
    _stored_paths.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_wide(df, purpose: str):
    """``stored`` for a table of hundreds of expressions."""
    with default_codegen(df.sparkSession):
        return stored(df, purpose)


def remove_stored(spark: SparkSession) -> int:
    """Delete the intermediate tables that this process has stored so far.

    Call it once the results that read them are written; returns the number of
    tables.  Other files in the shared folder stay.
    """
    removed = 0
    while _stored_paths:
        path = spark._jvm.org.apache.hadoop.fs.Path(_stored_paths.pop())
        removed += path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return removed
