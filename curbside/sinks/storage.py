"""Where jobs write: a shared folder named by the session, never a machine-local temp folder.

Jobs that stage intermediate results or create tables write under the folder that the cluster
names in `spark.checkpoint.dir` (a shared file system or object store path). The folder is read
from the session; callers that run without a cluster setting (tests, local runs) set it first.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for staged data and job tables, from the session's checkpoint setting."""
    root = spark.conf.get(CHECKPOINT_SETTING, None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_SETTING} is not set: point it at a shared folder that every executor "
            "can reach before running jobs that stage data or create tables"
        )
    return root.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh, run-unique folder path under the shared root (not created until written)."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, spark: SparkSession, label: str) -> DataFrame:
    """Write `df` as Parquet under the shared root and return a DataFrame reading it back.

    This cuts the lineage: checks and writes that follow read the staged files instead of
    recomputing the cleaning, and a lost executor only costs re-reading files. The staged copy
    also makes row order per partition reproducible, which sequential id assignment relies on.
    """
    path = new_folder(spark, f"stage-{label}")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (staged data), through the Hadoop file system API.

    Removal is housekeeping: where the file system cannot be reached from this process (a remote
    client session), the folder is left for the shared folder's retention policy.
    """
    try:
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
    except Exception:
        return
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(conf).delete(hpath, True)


class StagedSteps:
    """What the steps of a loop give, each written under the shared root in place of the step before.

    Spark estimates the size of a checkpoint from its plan, where joins multiply the sizes of their inputs.
    Carried from step to step, such an estimate soon has millions of digits and fills the driver's memory.
    Files are taken for as large as they are, so plans stay small however many steps a loop needs.
    """

    def __init__(self, label: str) -> None:
        self.label = label
        self.path: str | None = None

    def write(self, df: DataFrame) -> DataFrame:
        """`df`, written and read back. What the last call returned cannot be read any more."""
        spark, last = df.sparkSession, self.path
        self.path = new_folder(spark, f"step-{self.label}")
        df.write.mode("errorifexists").parquet(self.path)
        if last:
            remove_folder(spark, last)
        return spark.read.schema(df.schema).parquet(self.path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked of the file system that the path names."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def stage_observed(
    df: DataFrame, spark: SparkSession, label: str, metrics: dict[str, Column]
) -> tuple[DataFrame, dict, str]:
    """Stage `df` like `stage` and compute aggregate `metrics` in the same pass over the rows.

    The metrics (for example the row count or the longest value of a column) are gathered by the
    write job itself through an Observation, so checking them costs no extra scan. Returns the
    staged rows, the metrics and the staging folder (for remove_folder once it is used up).
    """
    observation = Observation(f"{label}-{uuid.uuid4().hex[:8]}")
    observed = df.observe(observation, *[m.alias(n) for n, m in metrics.items()])
    path = new_folder(spark, f"stage-{label}")
    observed.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path), observation.get, path
