"""Session helpers: building a session and finding the shared work folder.

Jobs that cut lineage or write snapshots use the folder named by the
cluster's ``spark.checkpoint.dir``.  A session is only given its own folder
when none is configured (local runs and tests).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Stored pages can be close to a megabyte each; small Arrow batches keep the
    # page pass's per-batch memory bounded.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "128",
    # Stream deduplication state grows with the fetch log; RocksDB keeps it on
    # local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app: str = "lotwise",
                  shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs assume."""
    builder = SparkSession.builder.master(master).appName(app)
    settings = dict(DEFAULT_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a private one only if unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="lotwise-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """Shared folder under which snapshots and stream state are written."""
    root = spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
    return root.rstrip("/")


def kept(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that later steps read it there."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_snapshot_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used path for a table snapshot called ``name``.

    Snapshots are immutable: a job writes a new one instead of overwriting the
    table it is reading.
    """
    return f"{work_root(spark)}/lotwise/{name}/snapshot-{uuid.uuid4().hex}"


def ship_by_value(*modules) -> None:
    """Serialize the given modules' functions by value for Python workers.

    Functions run in Arrow batches on executors (``mapInArrow``) are pickled
    with their module's code, so executors need no installed copy of this
    package.
    """
    from pyspark import cloudpickle
    for module in modules:
        cloudpickle.register_pickle_by_value(module)


def bound_arrow_batches(spark: SparkSession, most: int) -> None:
    """Keep the Arrow batches that go to Python workers to ``most`` bytes (or one row, if that is longer)."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if int(spark.conf.get(name, str(2**31 - 2)).rstrip("b")) > most:
        spark.conf.set(name, str(most))


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """All files under ``path`` at any depth, in order, named as ``path`` is."""
    fs, p = _fs_path(spark, path)
    root = fs.getFileStatus(p).getPath().toString()
    found, files = [], fs.listFiles(p, True)
    while files.hasNext():
        found.append(path.rstrip("/") + files.next().getPath().toString()[len(root):])
    return sorted(found)


def first_line(spark: SparkSession, path: str) -> str | None:
    """The first line of a text file in any store that Spark reads."""
    fs, p = _fs_path(spark, path)
    jvm = spark.sparkContext._jvm
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(p), "UTF-8"))
    try:
        return reader.readLine()
    finally:
        reader.close()


def input_fingerprint(spark: SparkSession, paths: list[str], version: str) -> str:
    """A digest of the files under ``paths`` (name, size, modification time) and a code version.

    Used to find a materialized table built from exactly these inputs.
    """
    import hashlib
    digest = hashlib.sha256(version.encode())
    for path in paths:
        fs, p = _fs_path(spark, path)
        files = fs.listFiles(p, True)
        entries = []
        while files.hasNext():
            status = files.next()
            entries.append(f"{status.getPath().toString()}:{status.getLen()}:{status.getModificationTime()}")
        for entry in sorted(entries):
            digest.update(entry.encode())
    return digest.hexdigest()[:24]
