"""Session helpers: a local session for tests and tools, and lineage cutting.

The library never creates folders of its own for intermediate data: iterative
operators cut their lineage with ``DataFrame.checkpoint`` into the folder the
session names in ``spark.checkpoint.dir`` (shared storage on a cluster), and
fall back to a memory-and-disk cache, which Spark recomputes from lineage if an
executor is lost.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tallyvec",
                  extra: dict | None = None) -> SparkSession:
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.driver.memory", "16g"))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's reliable checkpoint folder, if one is set."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    conf = spark.conf.get("spark.checkpoint.dir", None)
    return conf or None


def new_folder(spark: SparkSession, job: str) -> str:
    """A path for the tables of one run of ``job``, in the storage that all executors share."""
    root = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/{job}-{uuid.uuid4().hex}"


class Materialized:
    """A DataFrame computed once and kept for repeated passes.

    By default it is cached in memory and on disk, filled by the first action that
    reads it (``eager`` fills it at once): the iterative operators re-read
    the same base data on every pass, so their lineage stays short and a lost
    block is recomputed from it. With ``reliable=True`` and a checkpoint folder
    the data is written there instead, which survives executor loss without
    recomputation and cuts the plan above it.

    Spark keeps one cache for equal plans. Data that is cached already is used as it is and
    stays cached on release, since whoever cached it may read it again.
    """

    def __init__(self, df: DataFrame, reliable: bool = False, eager: bool = False):
        spark = df.sparkSession
        if reliable and spark.sparkContext.getCheckpointDir():
            self._cached = None
            self.df = df.checkpoint(eager=True)
        else:
            level = df.storageLevel
            shared = level.useMemory or level.useDisk
            self.df = df if shared else df.persist(StorageLevel.MEMORY_AND_DISK)
            self._cached = None if shared else self.df
            if eager:
                self.df.count()

    def release(self) -> None:
        if self._cached is not None:
            self._cached.unpersist()

    def __enter__(self) -> DataFrame:
        return self.df

    def __exit__(self, *exc) -> None:
        self.release()
