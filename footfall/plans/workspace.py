"""Where jobs keep checkpoints, sinks and written tables.

Jobs write under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never under a machine-local temporary folder.
Every run gets its own new sub-folder, so runs never share or clobber state.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder for job state.

    ``spark.checkpoint.dir`` (or the context's checkpoint folder) when set;
    otherwise the SQL warehouse folder, which a cluster also shares.
    """
    root = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.sql.warehouse.dir", None)
    )
    if not root:
        raise RuntimeError(f"set {CHECKPOINT_DIR_CONF} to a folder all executors share")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{work_root(spark)}/footfall/{job}/{stamp}-{uuid.uuid4().hex[:12]}"
