"""Read the input tables from a directory of Parquet datasets."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from caretrail.sources.schemas import INPUT_SCHEMAS


class InputFolder(Mapping[str, DataFrame]):
    """A mapping of input tables stored at `<path>/<name>.parquet`, each a file or a directory.

    Tables are loaded lazily with their declared schemas, so the directory only needs to
    contain the tables that a job uses.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = str(path).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            reader = self._spark.read.schema(INPUT_SCHEMAS[name])
            self._opened[name] = reader.parquet(f"{self._path}/{name}.parquet")
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(INPUT_SCHEMAS)

    def __len__(self) -> int:
        return len(INPUT_SCHEMAS)
