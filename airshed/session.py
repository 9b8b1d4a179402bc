"""Session helpers.

All instants are handled in UTC: columns without a zone (``timestamp_ntz``)
hold station-local wall time, and ``*_at`` instants are compared and converted
under a UTC session time zone so results do not depend on the machine's zone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "airshed",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session configured for these jobs.

    Adaptive execution re-plans joins and coalesces partitions at run time;
    skew-join handling splits hot partitions (a super-site can hold a large
    share of all readings).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (instants are stored in UTC)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession, fallback: str | None = None) -> str:
    """Shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``; only when that is unset
    (as in local tests) does the session take ``fallback``.
    """
    value = spark.conf.get(CHECKPOINT_KEY, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        if fallback is None:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; pass a shared folder as fallback")
        value = fallback
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def scratch_path(spark: SparkSession, name: str, fallback: str | None = None) -> str:
    """A fresh folder under the shared checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark, fallback)}/{name}-{uuid.uuid4().hex[:12]}"


def spread(df, *keys: str):
    """Deal rows evenly to all cores, or those with equal ``keys`` to the same one, for steps that
    compute long on few bytes or need much more memory than these.

    Adaptive execution sizes tasks by compressed bytes and would leave such steps to a few of them.
    """
    return df.repartition(8 * df.sparkSession.sparkContext.defaultParallelism, *keys)


def materialize(df):
    """Compute ``df`` once for several passes over it.

    With a shared checkpoint folder configured the rows are checkpointed there
    (reliable storage, lineage cut, survives lost executors); otherwise they
    are persisted in memory and on disk and recomputed from lineage if lost.
    """
    from pyspark import StorageLevel

    spark = df.sparkSession
    configured = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return df.checkpoint(eager=True)
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out
