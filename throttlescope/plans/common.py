"""Derived tables shared by many jobs: graded tests, IP locations, the wide analysis table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.quality import is_analysis_row
from ..operators import enrich
from ..operators.records import grade_quality
from ..sources.tables import Tables

# Reference date of the scheduled report grids: periods end here (exclusive of nothing after).
DEFAULT_AS_OF = "2015-07-01 00:00:00"


def tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def graded_tests(t: Tables) -> DataFrame:
    """Every test of the history with its data_quality grade."""
    return grade_quality(t.probe_tests)


def located_ips(t: Tables, tests: DataFrame | None = None) -> DataFrame:
    """ip, ip_num, country_code, country_name for each distinct IP of the tests."""
    tests = t.probe_tests if tests is None else tests
    return enrich.locate_country(enrich.distinct_ips(tests), t.country_ranges)


def whois_records(t: Tables) -> DataFrame:
    return enrich.parse_whois(t.whois_lines)


def isp_lookup(t: Tables) -> DataFrame:
    return enrich.isp_map(t.isp_asn, t.isp_names)


def ip_isp(t: Tables) -> DataFrame:
    return enrich.ip_isp(whois_records(t), isp_lookup(t))


def wide_fact(t: Tables, how: str = "inner", graded: DataFrame | None = None) -> DataFrame:
    """The 25-column analysis table (only tests with a known ISP unless ``how='left'``)."""
    graded = graded_tests(t) if graded is None else graded
    dim = enrich.ip_dimension(t.spark, graded.select("ip").distinct(), t.country_ranges, t.country_zones,
                              whois_records(t), isp_lookup(t), isp_how=how)
    return enrich.build_fact(graded, dim)


def analysis_rows(t: Tables) -> DataFrame:
    """Wide-table rows graded good or left ungraded: the base of every statistic."""
    return wide_fact(t).filter(is_analysis_row("data_quality"))
