"""Session-level helpers: the shared work folder and lineage cuts.

Iterative jobs (connected components, label propagation, training) and jobs
that must save artefacts write into the folder the cluster names in
``spark.checkpoint.dir``. It has to be a shared file system on a cluster, so
it is read from the session; only a local-mode session without one gets a
private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="logsignal-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, S3, ...) "
        "so iterative jobs can cut lineage and saved tables survive executor loss"
    )


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared folder for a table this run writes."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def save_table(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and return the stored copy.

    One job computes the rows once; every later read starts from the files, so
    a lost executor costs only the tasks it was running.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet rows at ``path``, or none if the path does not exist.

    Any other failure, such as a damaged file, is raised: it must not pass for
    an empty table.
    """
    try:
        return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared folder and return the saved copy.

    A written table survives the loss of the executors that computed it, unlike
    cached or locally checkpointed blocks, and takes one job where an eager
    ``checkpoint()`` computes the rows twice.
    """
    return save_table(df, "cut")


class RoundKeeper:
    """Keeps an iterative job's state between rounds.

    Every round's result is written to the shared folder, which keeps plans one
    round deep and bounds what a lost executor has to replay. The current and
    the previous round stay available (a convergence test compares them);
    tables of older rounds, all written by this keeper, are deleted.
    """

    def __init__(self, held: int = 2):
        self.held = held
        self._paths: list[str] = []
        self._spark: SparkSession | None = None

    def keep(self, df: DataFrame, *folders: str) -> DataFrame:
        """Save a round, with a folder for each value of the columns ``folders``; return the saved copy."""
        self._spark = df.sparkSession
        path = work_path(self._spark, "round")
        df.write.partitionBy(*folders).parquet(path)
        self._paths.append(path)
        while len(self._paths) > self.held:
            self._delete(self._paths.pop(0))
        return self._spark.read.schema(df.schema).parquet(path)

    def release(self) -> None:
        """Delete the tables of all rounds."""
        while self._paths:
            self._delete(self._paths.pop(0))

    def _delete(self, path: str) -> None:
        jvm_path = self._spark._jvm.org.apache.hadoop.fs.Path(path)
        conf = self._spark.sparkContext._jsc.hadoopConfiguration()
        jvm_path.getFileSystem(conf).delete(jvm_path, True)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
