"""Session helpers: a configured local session and the shared work folder.

Jobs that write (ingest, registration, streams) keep their tables and stream
checkpoints under the folder the cluster names in ``spark.checkpoint.dir``, a
location every executor can reach.  Only a local session without that setting
gets a private folder, so tests and single-machine runs work unconfigured.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "tabprofile") -> SparkSession:
    """A local session configured for profiling: AQE on, UTC, no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


_LOCAL_FOLDERS: dict[int, str] = {}


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide work folder: ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh private folder (kept for
    the life of its context).  A cluster session without it is an error: a
    machine-local folder would not be shared by the executors.
    """
    sc = spark.sparkContext
    folder = sc.getConf().get(CHECKPOINT_KEY, None)
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by all executors")
    key = id(sc._jsc)
    if key not in _LOCAL_FOLDERS:
        _LOCAL_FOLDERS[key] = tempfile.mkdtemp(prefix="tabprofile-")
        sc.setCheckpointDir(_LOCAL_FOLDERS[key])
    return _LOCAL_FOLDERS[key]


def job_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job over given inputs, inside the shared folder.

    The same job over the same inputs always gets the same folder, so a rerun
    or restart finds the state and ledgers of the earlier run.
    """
    tag = hashlib.sha1("\0".join(inputs).encode()).hexdigest()[:16]
    return f"{shared_folder(spark)}/tabprofile/{job}/{tag}"
