"""Session settings the pipeline relies on, and its shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every pipeline session needs.  Timestamps in the bundles carry
# offsets; gold dates and years are defined in UTC.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Records of many shapes shred poorly: writing whole variants is several
    # times faster, and the typed tables read their few paths just as fast.
    "spark.sql.variant.writeShredding.enabled": "false",
    # A row can hold a whole file. A batch of the default 4096 such rows would take
    # gigabytes in every task; this many take some megabytes, and narrow rows read as fast.
    "spark.sql.parquet.columnarReaderBatchSize": "64",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the pipeline depends on to a session, also one made elsewhere."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app_name: str = "carestar", **conf) -> SparkSession:
    """Create a session for running the pipeline locally or on a cluster."""
    builder = SparkSession.builder.appName(app_name).master(master)
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in {**REQUIRED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def work_root(spark: SparkSession) -> str:
    """The shared folder for staged tables, stream checkpoints and lineage cuts.

    On a cluster this is the folder named by ``spark.checkpoint.dir``; it must be
    visible to every executor.  Only a local-mode session without the setting
    gets a private temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="carestar-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, kind: str) -> str:
    """A fresh folder under the work root for one run of one job."""
    return f"{work_root(spark)}/carestar/{kind}/{uuid.uuid4().hex}"
