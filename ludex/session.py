"""Session set-up and the shared working folder.

Jobs that must cut lineage or keep state (stored models, streaming progress)
write under the folder the cluster names in ``spark.checkpoint.dir``.  That
folder is read from the running session; a new one is only created when the
setting is absent and Spark runs in local mode (tests, a laptop).
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every ludex job relies on: UTC for all date/time conversions,
# adaptive execution for runtime re-planning (join strategy, skew splits,
# partition coalescing).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "ludex",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the ludex defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_DEFAULTS)
    conf.setdefault("spark.ui.enabled", "false")
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply the SQL settings of SESSION_DEFAULTS to an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or the SparkContext checkpoint folder).
    Only in local mode, when neither is set, a fresh temporary folder is
    created and registered; on a cluster a missing setting is an error,
    because a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder")
        path = tempfile.mkdtemp(prefix="ludex-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return str(path).rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under the shared folder for one run of one job."""
    return posixpath.join(shared_dir(spark), "ludex", purpose, uuid.uuid4().hex[:12])


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The files and folders that match a pattern, in any store that Spark reads.

    Unlike Spark's readers this also sees names that start with ``_``.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [str(s.getPath().toString()) for s in system.globStatus(path) or []]
