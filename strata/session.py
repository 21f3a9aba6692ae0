"""Spark session settings the jobs are written for, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the plans rely on: UTC timestamps, adaptive execution (runtime broadcast of small
# join sides, skew-join splitting, partition coalescing).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A body that repeats a key is still a JSON object; the last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Landed documents are one small file each. Spark charges every file an assumed opening
    # cost when packing files into read tasks; at the 4 MB default each task gets ~32 files
    # and writes one output file, so a batch of thousands of documents turns into hundreds of
    # tiny tasks and files. A 256 KB cost packs ~500 small files per task.
    "spark.sql.files.openCostInBytes": "262144",
}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None, checkpoint_dir: str | None = None,
                  app_name: str = "strata", extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings; ``checkpoint_dir`` must be a shared folder on a cluster."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
        # Listing many new files (a stream batch of landed documents) runs as a Spark job with one
        # task per path up to this bound; on few cores the default of 10000 tiny tasks costs more
        # than the listing.
        conf["spark.sql.sources.parallelPartitionDiscovery.parallelism"] = str(max(8, shuffle_partitions * 2))
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    if checkpoint_dir and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names; jobs keep their work tables under it."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set: give the session a shared checkpoint folder")
    return folder


def new_work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/strata-{name}-{uuid.uuid4().hex[:12]}"
