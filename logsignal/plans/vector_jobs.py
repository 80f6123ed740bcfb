"""Autoencoder jobs over ``session_vectors``.

``session_vectors`` holds one row per stored session vector: ``vec_key``,
``source_file``, ``row_idx``, ``dataset`` (``train`` or ``test``) and
``features`` (raw, unscaled magnitudes). Scoring jobs take the network as an
argument and default to a fixed formula network, so their results are
reproducible; training jobs fit a network with RMSProp across the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsignal.operators import autoencoder as ae
from logsignal.runtime import work_path
from logsignal.sources.tables import read_table

OUTLIER_RMS = 100.0
SEED = 42


def vectors(spark: SparkSession, tables_dir: str, dataset: str | None = None) -> DataFrame:
    df = read_table(spark, tables_dir, "session_vectors").select(
        "vec_key", "source_file", "row_idx", "dataset", "features"
    )
    return df if dataset is None else df.where(F.col("dataset") == dataset)


def width(spark: SparkSession, tables_dir: str) -> int:
    """Width of the vectors, read from one row (:func:`matrix_shape` checks that all are equal)."""
    return int(vectors(spark, tables_dir).select(F.size("features")).first()[0])


def given_network(spark: SparkSession, tables_dir: str, net: ae.Network | None) -> ae.Network:
    return net or ae.formula_network(width(spark, tables_dir))


def matrix_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and width per dataset; fails on vectors of unequal length."""
    return ae.matrix_shape(vectors(spark, tables_dir))


def sample_vectors(spark: SparkSession, tables_dir: str, seed: int = SEED, n: int | None = None) -> DataFrame:
    """A seeded uniform sample of training vectors, as many as there are test vectors."""
    train = vectors(spark, tables_dir, "train")
    if n is None:
        counts = vectors(spark, tables_dir).groupBy("dataset").count().collect()
        c = {r["dataset"]: r["count"] for r in counts}
        n = min(c.get("test", 0), c.get("train", 0))
    return ae.seeded_sample(train, n, seed).select("vec_key", "source_file", "row_idx", "features")


def encode_vectors(spark: SparkSession, tables_dir: str, net: ae.Network | None = None) -> DataFrame:
    """The 128-wide code of every vector."""
    return ae.score_vectors(vectors(spark, tables_dir), given_network(spark, tables_dir, net), outputs=("code",))


def reconstruct_vectors(spark: SparkSession, tables_dir: str, net: ae.Network | None = None) -> DataFrame:
    """Every vector encoded and decoded back."""
    return ae.score_vectors(
        vectors(spark, tables_dir), given_network(spark, tables_dir, net), outputs=("reconstruction",)
    )


def reconstruction_loss(spark: SparkSession, tables_dir: str, net: ae.Network | None = None) -> DataFrame:
    """Mean squared error over all cells, per dataset."""
    per_row = ae.score_vectors(vectors(spark, tables_dir), given_network(spark, tables_dir, net), outputs=("mse",))
    return per_row.groupBy("dataset").agg(F.avg("mse").alias("mse"))


def reconstruction_error(spark: SparkSession, tables_dir: str, net: ae.Network | None = None) -> DataFrame:
    """Root mean squared reconstruction error of every vector; high is anomalous."""
    return ae.score_vectors(vectors(spark, tables_dir), given_network(spark, tables_dir, net))


def compare_errors(
    spark: SparkSession, tables_dir: str, net: ae.Network | None = None, seed: int = SEED
) -> DataFrame:
    """Mean error of the test vectors against an equally large seeded sample of training vectors."""
    net = given_network(spark, tables_dir, net)
    return _compare(spark, tables_dir, net, seed)


def _compare(spark: SparkSession, tables_dir: str, net: ae.Network, seed: int) -> DataFrame:
    test = ae.score_vectors(vectors(spark, tables_dir, "test"), net)
    oob = test.agg(F.count(F.lit(1)).alias("n_test"), F.avg("rms").alias("oob_err")).first()
    n_train = vectors(spark, tables_dir, "train").count()
    n_in_bag = min(int(oob["n_test"]), n_train)
    sample = ae.seeded_sample(vectors(spark, tables_dir, "train"), n_in_bag, seed)
    ib = ae.score_vectors(sample, net).agg(F.avg("rms").alias("ib_err")).first()
    return spark.createDataFrame(
        [(int(oob["n_test"]), oob["oob_err"], n_in_bag, ib["ib_err"])],
        "n_test bigint, oob_err double, n_in_bag bigint, ib_err double",
    )


def flag_outliers(
    spark: SparkSession, tables_dir: str, net: ae.Network | None = None, threshold: float = OUTLIER_RMS
) -> DataFrame:
    """Test vectors whose error is above ``threshold``."""
    scored = ae.score_vectors(
        vectors(spark, tables_dir, "test"), given_network(spark, tables_dir, net), keep=("vec_key", "source_file", "row_idx")
    )
    return scored.where(F.col("rms") > threshold)


def run_name(lr: float, epochs: int, batch: int) -> str:
    return f"{lr}-{epochs}-{batch}"


def train(
    spark: SparkSession,
    tables_dir: str,
    seed: int = SEED,
    lr: float = ae.LEARNING_RATE,
    epochs: int = ae.EPOCHS,
    batch: int = ae.BATCH,
    out: str | None = None,
) -> tuple[ae.TrainingResult, str]:
    """Fit on the training vectors; save the network and the curve under the run name."""
    result = ae.fit_autoencoder(vectors(spark, tables_dir, "train"), seed, lr, epochs, batch)
    base = f"{out or work_path(spark, 'autoencoder')}/{run_name(lr, epochs, batch)}"
    ae.network_table(spark, result.net).write.mode("errorifexists").parquet(f"{base}/network")
    curve_df(spark, result).write.mode("errorifexists").parquet(f"{base}/cost")
    return result, base


def curve_df(spark: SparkSession, result: ae.TrainingResult) -> DataFrame:
    return spark.createDataFrame([(e, c) for e, c in result.curve], "epoch bigint, cost double")


def fit_autoencoder(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Train the 256-128-256 autoencoder and return its saved parameters."""
    _, base = train(spark, tables_dir, seed)
    return spark.read.parquet(f"{base}/network")


def training_curve(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """The last mini-batch loss of every epoch (saved under ``rate-epochs-batch``)."""
    _, base = train(spark, tables_dir, seed)
    return spark.read.parquet(f"{base}/cost")


def train_evaluate_autoencoder(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Train, record the curve and compare test with in-bag error, in one row."""
    result, base = train(spark, tables_dir, seed)
    cmp = _compare(spark, tables_dir, result.net, seed)
    errors = ae.score_vectors(vectors(spark, tables_dir), result.net)
    errors.write.mode("errorifexists").parquet(f"{base}/errors")
    return cmp.select(
        F.lit(base.rsplit("/", 1)[-1]).alias("run"),
        F.lit(len(result.curve)).cast("long").alias("epochs"),
        F.lit(result.curve[-1][1]).alias("final_cost"),
        "n_test",
        "oob_err",
        "n_in_bag",
        "ib_err",
    )
