"""Spark session set-up and the shared working folder.

Jobs that write intermediate or side outputs (quarantine tables, keyed cell
logs, checkpoints of streaming queries) put them under one shared folder: the
one the cluster names in ``spark.checkpoint.dir``. On a cluster that folder
must be on shared storage (HDFS, S3, ...). Only when the setting is absent, as
in a local test run, is a fresh local folder created and registered.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that every job here relies on: adaptive execution for runtime
# re-planning (partition coalescing and skew splitting), a fixed session time
# zone so zone-less timestamps render the same everywhere, and Arrow for the
# pandas paths.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "haulage", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session has none (local runs and tests), a new local folder is
    created and registered as the checkpoint directory, so later calls and
    ``DataFrame.checkpoint()`` use the same place.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    local = tempfile.mkdtemp(prefix="haulage-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def work_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path under the shared folder; ``unique`` appends a fresh run id."""
    root = checkpoint_root(spark)
    pieces = list(parts)
    if unique:
        pieces.append(uuid.uuid4().hex[:12])
    return "/".join([root.rstrip("/"), *pieces])


def table_path(tables_dir: str, name: str) -> str:
    """Location of one Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def filesystem(spark: SparkSession, path: str):
    """(Hadoop FileSystem, Path) for ``path``, for listing and marker files."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def read_written(spark: SparkSession, path: str, schema) -> DataFrame:
    """A Parquet folder that a job wrote, read by the schema it wrote; empty when it had no rows to write."""
    fs, place = filesystem(spark, path)
    none = spark.createDataFrame([], schema)
    return spark.read.schema(none.schema).parquet(path).select(none.columns) if fs.exists(place) else none


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers.

    Python functions sent to executors (pandas UDFs, Arrow batch functions)
    refer to this package's modules. Deployments normally pass the package
    with ``--py-files``; when the workers cannot import it yet, it is zipped
    once per application into the shared folder and added with
    ``addPyFile``.
    """
    try:
        sc = spark.sparkContext
        app = sc.applicationId
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) get the
        # package from the deployment.
        return
    if app in _SHIPPED:
        return
    import io
    import os
    import zipfile

    root = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, os.path.dirname(root)))
    target = work_path(spark, "pyfiles", f"haulage-{app}.zip")
    fs, path = filesystem(spark, target)
    stream = fs.create(path, True)
    try:
        stream.write(bytearray(buffer.getvalue()))
    finally:
        stream.close()
    sc.addPyFile(target)
    _SHIPPED.add(app)
