"""Session settings and shared working folders.

Jobs that must write intermediate or final tables put them under the folder the cluster
names in ``spark.checkpoint.dir``: on a cluster that is a shared file system, so any
executor can read what another one wrote and a lost executor never takes data with it.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = "local[*]", app_name: str = "tripkit",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on (UTC wall clock, AQE).

    With ``master=None`` the master comes from the launcher (``spark-submit``).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    It is read from the running context (``spark.checkpoint.dir``). Only a local-mode session
    without one gets a fresh folder of its own, since there the local disk is the whole
    cluster; a cluster session without the setting is refused rather than writing to a disk
    that other executors cannot see.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripkit-checkpoint-"))
        else:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    # Spark adds a new random folder in every session; a restarted job needs the one above it.
    return sc.getCheckpointDir().rstrip("/").rpartition("/")[0]


def _identity(spark: SparkSession, path: str, versioned: bool) -> str:
    """The full path and, for a single file or with ``versioned``, the length and time of every file there."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = place.getFileSystem(spark._jsc.hadoopConfiguration())
    name = system.makeQualified(place).toString()
    if not system.exists(place) or not (versioned or system.getFileStatus(place).isFile()):
        return name
    files, found = system.listFiles(place, True), []
    while files.hasNext():
        status = files.next()
        found.append(f"{status.getPath().toString()}@{status.getModificationTime()}:{status.getLen()}")
    return "\n".join([name, *sorted(found)])


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to ``path`` in full: Spark marks it when the last task is committed."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return mark.getFileSystem(spark._jsc.hadoopConfiguration()).exists(mark)


def work_dir(spark: SparkSession, job: str, *inputs: str, versioned: bool = False) -> str:
    """A stable folder for one job over given inputs, under the shared checkpoint folder.

    The same job over the same inputs gets the same folder in every session, so a rerun after a
    stop finds and replaces its own earlier output instead of starting a second copy (and a
    stream resumes from its checkpoint). A file that was replaced gets a new folder. A folder goes by its
    path, so that it may grow under a stream; with ``versioned``, any change of its files counts.
    """
    digest = hashlib.sha1("\x00".join(_identity(spark, p, versioned) for p in inputs).encode()).hexdigest()[:16]
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/tripkit/{job}-{digest}"
