"""Session settings and the shared folders a job writes to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

#: Settings the library's plans are written for: adaptive execution so that
#: joins against catalogue-sized tables become broadcasts once their real size
#: is known, and skewed partitions (a very popular title) are split.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.bucketing.enabled": "true",
    # A fit checkpoints its factor state once per sub-epoch; superseded
    # checkpoints are removed once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "factorframe", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the one the cluster names in ``spark.checkpoint.dir`` (or set on the
    context). Only a local-mode session without one gets a fresh folder of its
    own, since there every executor shares the machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="factorframe-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in whatever store the path names."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def rename(spark: SparkSession, made: str, path: str) -> None:
    """Give a folder that this run has made its final name, which must be free."""
    old, new = (spark._jvm.org.apache.hadoop.fs.Path(p) for p in (made, path))
    if path_exists(spark, path) or not old.getFileSystem(spark._jsc.hadoopConfiguration()).rename(old, new):
        raise FileExistsError(f"{made} can't be renamed to {path}")


def require_new(spark: SparkSession, *paths: str | None) -> None:
    """Stop if something exists at one of these output paths, before any work is done for it."""
    for path in filter(None, paths):
        try:
            spark.read.text(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
        else:
            raise FileExistsError(f"{path} exists already; choose a new path or remove it first")
