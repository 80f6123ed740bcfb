from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from logsignal.plans import vector_jobs as vj


def test_train_and_evaluate(spark, sf0001):
    row = vj.train_evaluate_autoencoder(spark, sf0001).first()
    n_test, n_train = (vj.vectors(spark, sf0001, d).count() for d in ("test", "train"))
    assert (row["run"], row["epochs"], row["n_test"], row["n_in_bag"]) == ("0.01-20-256", 20, n_test, min(n_test, n_train))
    assert all(math.isfinite(row[c]) and row[c] > 0 for c in ("final_cost", "oob_err", "ib_err"))


def test_sample_is_seeded_and_exact(spark, sf001):
    a = vj.sample_vectors(spark, sf001, seed=1)
    b = vj.sample_vectors(spark, sf001, seed=1)
    c = vj.sample_vectors(spark, sf001, seed=2)
    n_test = vj.vectors(spark, sf001, "test").count()
    ka = {r["vec_key"] for r in a.collect()}
    assert len(ka) == a.count() == n_test
    assert ka == {r["vec_key"] for r in b.collect()}
    assert ka != {r["vec_key"] for r in c.collect()}
    train = {r["vec_key"] for r in vj.vectors(spark, sf001, "train").collect()}
    assert ka <= train


def test_training_curve_is_finite(spark, sf0001):
    curve = vj.training_curve(spark, sf0001).orderBy("epoch").collect()
    assert [r["epoch"] for r in curve] == list(range(1, 21))
    assert all(math.isfinite(r["cost"]) and r["cost"] >= 0 for r in curve)
    assert vj.fit_autoencoder(spark, sf0001).where(F.col("kind") == "bias").count() == 4
