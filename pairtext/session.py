"""Session helpers: shared folders, scratch locations and partition sizing."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs that must cut lineage or stage output write below it, so every executor and the
    Spark driver see the same files. It is read from the session; callers that run without
    one (tests, notebooks) set it themselves before calling.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/pairtext/{job}/{uuid.uuid4().hex}"


def parallelism(spark: SparkSession) -> int:
    return max(1, spark.sparkContext.defaultParallelism)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` only when its scan yields fewer partitions than cores.

    Small tables land as one row group, which would put all text work in one task. Large
    inputs already split into many scan partitions; shuffling their raw text would cost a
    full exchange for nothing, so they are left alone.
    """
    spark = df.sparkSession
    target = min_partitions or parallelism(spark)
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def stage(df: DataFrame, job: str, name: str = "staged") -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder below the shared folder and read it back.

    Used where several later steps (writes, model iterations) consume one costly result:
    it is computed once, the lineage is cut, and a lost executor recomputes nothing
    upstream of the staged files.
    """
    spark = df.sparkSession
    target = f"{run_dir(spark, job)}/{name}"
    df.write.parquet(target)
    return spark.read.parquet(target)
