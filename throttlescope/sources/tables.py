"""Reading the Parquet tables of a data folder.

A data folder holds one ``<name>.parquet`` per table: the growing tables
(``probe_tests``, ``probe_archives``, ``archive_ledger``, ``record_lines``,
``whois_lines``) and the fixed dimensions (``country_ranges``, ``city_blocks``,
``city_locations``, ``region_names``, ``country_zones``, ``isp_asn``,
``isp_names``).  Reads are lazy, so Catalyst prunes columns and pushes filters
into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

GROWING_TABLES = ("probe_tests", "probe_archives", "archive_ledger", "record_lines", "whois_lines")
DIMENSION_TABLES = (
    "country_ranges", "city_blocks", "city_locations", "region_names",
    "country_zones", "isp_asn", "isp_names",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor for the tables of one data folder: ``Tables(spark, d).probe_tests``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)
