"""Session settings and the shared work folder.

Jobs that write intermediate tables (staging, page numbering, stream state)
place them under the cluster's shared checkpoint folder, read from the
session's ``spark.checkpoint.dir``. Only a local session without one gets a
fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a billing-report session runs best with. AQE re-plans joins at run
# time (it broadcasts a side only after measuring it), coalesces small shuffle
# partitions, and splits skewed join partitions such as the busiest area.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Spark removes checkpoint files once their DataFrame is out of use.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "billsight") -> SparkSession:
    """A session with the recommended settings, for local runs and tests."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


# Work folders by Spark application: a session's settings can't be changed once it runs.
_folders: dict[str, str] = {}


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, making a temporary one only on a local master.

    The folder is the one named by ``spark.checkpoint.dir`` or by an earlier
    ``setCheckpointDir``. A cluster must name one that all its machines share;
    a machine-local folder would be lost with its executor.
    """
    context = spark.sparkContext
    if context.applicationId not in _folders:
        folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
        if not folder:
            if not context.master.startswith("local") or context.master.startswith("local-cluster"):
                raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
            folder = tempfile.mkdtemp(prefix="billsight-ckpt-")
        if not context.getCheckpointDir():
            context.setCheckpointDir(folder)
        _folders[context.applicationId] = folder.rstrip("/")
    return _folders[context.applicationId]


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the checkpoint folder for one job's output."""
    return f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
