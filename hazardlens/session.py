"""Spark session settings and the shared work folder.

Jobs never pick a machine-local folder for lineage cuts or published
tables: they use the folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every job relies on: UTC for all date arithmetic, AQE for runtime
# re-planning (coalescing small shuffles, splitting skewed join partitions).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Geometry stages generate long methods; above 8,000 bytes the JVM will
    # not JIT-compile them, so such stages fall back to per-operator code,
    # which Spark splits into small compiled methods.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "hazardlens", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Also points the SparkContext's checkpoint directory at it so that
    ``DataFrame.checkpoint()`` writes there.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; name a shared folder for lineage cuts and tables")
        # A single-machine session may keep its work next to itself.
        path = tempfile.mkdtemp(prefix="hazardlens-work-")
        spark.conf.set(CHECKPOINT_CONF, path)
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared work folder."""
    return f"{work_dir(spark)}/{job}/{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """The folder where a job keeps its state between runs over the same landed tables."""
    return f"{work_dir(spark)}/{job}/{hashlib.md5(data_dir.rstrip('/').encode()).hexdigest()}"


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Jobs that run Arrow UDFs pickle functions by reference, so executors
    need the package; it is zipped and sent with ``addPyFile`` unless the
    workers can already import it.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import hazardlens
    import os
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(hazardlens.__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="hazardlens-pyfiles-"), "hazardlens.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(out)
    _SHIPPED.add(sc.applicationId)


def cut_lineage(df):
    """Materialise ``df`` into the shared checkpoint folder and return the
    checkpointed frame, so later steps (and retries after a lost executor)
    start from it instead of recomputing its inputs."""
    work_dir(df.sparkSession)
    return df.checkpoint()
