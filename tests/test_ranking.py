from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from logsignal.operators.ranking import group_quantiles


@pytest.mark.parametrize("share", [0.01, 0.5, 0.99, 1.0])
def test_group_quantiles_match_sorting(spark, share):
    r = random.Random(2)
    groups = {"one": [3.5], "same": [7.0] * 500, "many": [r.random() for _ in range(3000)], "few": [float(r.randint(0, 5)) for _ in range(900)], None: [1.0, 2.0]}
    rows = [(g, v, "x") for g, values in groups.items() for v in values]
    r.shuffle(rows)
    got = group_quantiles(spark.createDataFrame(rows, "g string, v double, _part string").select("g", "v"), ["g"], "v", share)
    want = {g: sorted(v)[max(0, math.ceil(share * len(v) - 1e-9) - 1)] for g, v in groups.items() if g}
    assert {q["g"]: q["quantile"] for q in got.where(F.col("g").isNotNull()).collect()} == want
