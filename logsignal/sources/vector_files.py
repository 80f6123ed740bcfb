"""Session vectors stored as 2-D ``.npy`` arrays, one array per file.

The files are listed and read by Spark (``binaryFile``), each task parses its
own files with numpy (``allow_pickle=False``: only plain numeric arrays are
accepted) and emits one row per array row. The result is one table of keyed
vectors, however many files there are.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "file string, row bigint, features array<double>"


def read_vector_files(spark: SparkSession, root: str, pattern: str = "*.npy") -> DataFrame:
    """file (path relative to ``root``), row, features for every row of every array file."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .load(root)
        .select("path", "content")
    )
    prefix = root.rstrip("/") + "/"

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                arr = np.load(io.BytesIO(content), allow_pickle=False)
                if arr.ndim != 2:
                    raise ValueError(f"{path}: expected a 2-D array, got shape {arr.shape}")
                name = path.split(prefix, 1)[-1] if prefix in path else path
                yield pd.DataFrame(
                    {
                        "file": name,
                        "row": np.arange(arr.shape[0], dtype=np.int64),
                        "features": [r.astype(np.float64).tolist() for r in arr],
                    }
                )

    return files.mapInPandas(parse, SCHEMA).withColumn("row", F.col("row").cast("long"))
