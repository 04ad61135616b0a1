"""Where jobs keep their tables and checkpoints.

On a cluster both locations come from the session: tables live under `spark.sql.warehouse.dir` (or the
`spark.ludica.warehouse` setting when given) and lineage is cut with reliable checkpoints in the shared
folder named by `spark.checkpoint.dir`. Only a local session without a checkpoint folder gets a fresh
temporary one, so tests and single-machine runs work out of the box.

Jobs over whole texts also bound how much of them a Python worker gets at a time.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "spark.ludica.warehouse"
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"  # a worker holds a batch several times over: as sent, as Python strings and as results


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session; set one only for a local session that has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running ludica jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ludica-checkpoints-"))
    return sc.getCheckpointDir()


def ensure_small_batches(spark: SparkSession) -> None:
    """Sends rows to Python workers in batches of a few megabytes, unless the session sets a size itself.

    Spark's own bound lets a batch of long texts take hundreds of megabytes in an executor and its workers.
    """
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, BATCH_BYTES)


def computed_once(df: DataFrame) -> DataFrame:
    """The same rows from a reliable checkpoint, for a table that is both written and returned."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def warehouse_root(spark: SparkSession) -> str:
    explicit = spark.conf.get(WAREHOUSE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/ludica"


def default_warehouse(spark: SparkSession, source_dir: str) -> str:
    """Warehouse folder of one catalogue: one per input folder, so catalogues never mix."""
    digest = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{warehouse_root(spark)}/catalogue-{digest}"
