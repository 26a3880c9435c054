"""Session settings and the shared folder that jobs write to.

Jobs never create a session of their own; callers pass one in.  ``build_session``
is a convenience for scripts and tests that want the settings these jobs are
tuned for: adaptive query execution (runtime join re-planning, partition
coalescing and skew splitting), UTC time and no web UI.
"""

from __future__ import annotations

import hashlib
import re
import tempfile

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

# Setting that overrides where reelgraph stores tables, reports and models.
WAREHOUSE_CONF = "spark.reelgraph.warehouse"


def build_session(
    master: str = "local[*]", app_name: str = "reelgraph", conf: dict[str, str] | None = None
) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Lineage is cut with reliable checkpoints or written tables there.  Only when
    the session names no such folder (a local test run) is a fresh one made.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        configured = tempfile.mkdtemp(prefix="reelgraph-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def warehouse_dir(spark: SparkSession, data_dir: str | None = None) -> str:
    """Folder for the stored tables, reports and models of one input catalogue.

    ``spark.reelgraph.warehouse`` wins when set; otherwise a folder inside the
    shared checkpoint folder.  Each input folder gets its own sub-folder so that
    jobs over different catalogues never overwrite each other.
    """
    base = spark.conf.get(WAREHOUSE_CONF, None) or f"{shared_dir(spark)}/reelgraph-warehouse"
    base = base.rstrip("/")
    if data_dir is None:
        return base
    key = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{base}/{key}"
