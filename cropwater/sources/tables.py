"""Readers for the delivered tables.

``Tables`` opens each table of an extract folder once, with its declared
schema, so that a job's plan shares one scan per table and Catalyst can push
filters and projections into the Parquet reader.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cropwater.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one delivered table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazily opened delivered tables of one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def grids(self) -> DataFrame:
        return self._read("grids")

    @cached_property
    def images(self) -> DataFrame:
        return self._read("images")

    @cached_property
    def season_rasters(self) -> DataFrame:
        return self._read("season_rasters")

    @cached_property
    def daily_rasters(self) -> DataFrame:
        return self._read("daily_rasters")

    @cached_property
    def daily_et(self) -> DataFrame:
        return self._read("daily_et")

    @cached_property
    def phenology(self) -> DataFrame:
        return self._read("phenology")

    @cached_property
    def land_cover(self) -> DataFrame:
        return self._read("land_cover")

    @cached_property
    def aoi_shapes(self) -> DataFrame:
        return self._read("aoi_shapes")

    @cached_property
    def run_requests(self) -> DataFrame:
        return self._read("run_requests")
