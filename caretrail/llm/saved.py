"""Save and load a fitted model as a directory containing a Parquet table and NumPy arrays.

The table grows with the data and stays distributed. The arrays are bounded in size.
"""

from __future__ import annotations

import io
from collections.abc import Mapping

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, SparkSession

from caretrail.sources.files import Location

_TABLE, _ARRAYS = "table", "arrays.npz"


def save_model(
    path: str,
    table: DataFrame,
    arrays: Mapping[str, ArrayLike],
    parquet_options: Mapping[str, int] | None = None,
) -> None:
    """Save a model to a directory that doesn't already contain one. The arrays are written last as a commit marker."""
    model_dir = Location(table.sparkSession, str(path))
    buffer = io.BytesIO()
    table.write.options(**(parquet_options or {})).parquet((model_dir / _TABLE).path)
    np.savez_compressed(buffer, **arrays)
    (model_dir / _ARRAYS).create(buffer.getvalue())


def load_model(
    spark: SparkSession, path: str
) -> tuple[DataFrame, dict[str, np.ndarray]]:
    """Load the table and arrays written by `save_model`."""
    model_dir = Location(spark, str(path))
    if not (model_dir / _ARRAYS).exists():
        raise FileNotFoundError(f"There is no complete model at {path}")
    return spark.read.parquet((model_dir / _TABLE).path), dict(
        np.load(io.BytesIO((model_dir / _ARRAYS).read()))
    )
