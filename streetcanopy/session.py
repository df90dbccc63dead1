"""Session helpers: configuration and the shared folder for job outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_CONF = "streetcanopy.output.dir"

_TUNING = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "streetcanopy") -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
    )
    for key, value in _TUNING.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def tune(spark: SparkSession) -> None:
    """Apply the adaptive-execution settings the jobs rely on to a session."""
    for key, value in _TUNING.items():
        spark.conf.set(key, value)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a local one only in local mode.

    On a cluster the folder must be shared storage named by
    ``spark.checkpoint.dir``; a machine-local folder would not survive the loss
    of an executor, so the function refuses to invent one there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running the jobs")
    local = tempfile.mkdtemp(prefix="streetcanopy-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables when the caller names none.

    ``streetcanopy.output.dir`` wins; otherwise a ``streetcanopy`` folder
    beside the checkpoints is used.
    """
    explicit = spark.conf.get(OUTPUT_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    ckpt = ensure_checkpoint_dir(spark).rstrip("/")
    parent = ckpt.rsplit("/", 1)[0] if "/" in ckpt else ckpt
    return f"{parent}/streetcanopy-output"


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


def run_scratch(spark: SparkSession, name: str) -> str:
    """A fresh folder name for one run (streams and staged rebuilds)."""
    return output_path(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to ``path`` to its end."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(done)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per Spark context).

    Jobs that run NumPy code inside tasks call this; the package is zipped
    from the driver's copy and added with ``addPyFile``.
    """
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    zdir = tempfile.mkdtemp(prefix="streetcanopy-pkg-")
    zpath = os.path.join(zdir, "streetcanopy.zip")
    with zipfile.ZipFile(zpath, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            if "__pycache__" in root:
                continue
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.join("streetcanopy", os.path.relpath(full, pkg_dir)))
    sc.addPyFile(zpath)
    _SHIPPED.add(key)
