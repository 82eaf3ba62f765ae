"""Physical plan shapes: range joins as equi-joins, no Python in SQL-only jobs, pruned scans."""

import pytest

from throttlescope.operators import enrich, profiles, stats
from throttlescope.plans import jobs

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["locate_country_job", "locate_city_job", "attach_region_job", "build_fact_job"])
def test_range_lookups_are_equi_joins(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert "NestedLoopJoin" not in plan and "Cartesian" not in plan


@pytest.mark.parametrize("name", ["grade_quality_job", "per_ip_means_job", "isp_report_grid_job", "build_fact_job",
                                  "validate_record_lines_job", "load_record_lines_job", "overview_job"])
def test_sql_only_jobs_stay_in_the_jvm(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES)


def test_report_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(jobs.per_ip_means_job(spark, f"{data_root}/sf0.001"))
    scans = [line for line in plan.split("\n") if "probe_tests" in line and "ReadSchema" in line]
    assert scans
    for line in scans:
        schema = line.split("ReadSchema:")[1]
        assert "server" not in schema and "sleeptime" not in schema and "archive" not in schema


@pytest.mark.parametrize("job", ["time", "isp"])
def test_busy_ips_are_split(spark, job):
    """With half of all (made-up) tests from one IP, the join on it shares that IP's tests out to several tasks."""
    tests = spark.range(0, 200_000, 1, 8).selectExpr(
        "if(id % 2 = 0, '1.0.0.1', concat('1.0.', id % 200, '.2')) as ip", "timestamp_ntz'2014-03-30 01:30:00' as date_test", "uuid() as archive")
    ips = tests.select("ip").distinct()
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100KB"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        if job == "time":
            zones = spark.createDataFrame([("FR", "Europe/Paris")], "country_code string, timezone string")
            joined = enrich.localize_time(tests, ips.selectExpr("ip", "'FR' as country_code"), zones)
        else:
            whois = ips.selectExpr("ip", "1L as as_number", "'FR' as country_code", "date'2001-01-01' as alloc_date")
            joined = enrich.attach_isp(tests, whois, spark.createDataFrame([(1, 7, "Made-up")], "as_number long, isp_id long, isp_name string"))
        assert len(joined.collect()) == 200_000
        assert "skew=true" in _plan(joined)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


FIGURES = [profiles.capacity_by_verdict, profiles.capacity_by_country, profiles.capacity_by_isp, profiles.distribution_summary, profiles.trimmed_mean,
           profiles.capacity_histogram, profiles.ecdf, profiles.box_stats, stats.t_test, stats.rank_sum_test, stats.ks_test, stats.kernel_density]


@pytest.mark.parametrize("figure", FIGURES, ids=lambda f: f.__name__)
def test_figures_read_the_tests_once(spark, figure):
    """However many numbers a figure consists of, each test is read once for it."""
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    tests = spark.range(0, 3000, 1, 4).selectExpr(
        "concat('1.0.0.', id % 97) as ip", "array('FR', 'NA', null)[id % 3] as country_code", "'FR' as country_code_as", "id % 5 as isp_id", "'Made-up' as isp_name",
        "id % 2 = 0 as upshaper", "id % 7 = 0 as downshaper", "cast(id % 400 as decimal(10,2)) as upcapacity", "cast(id % 900 as decimal(10,2)) as downcapacity",
        "1 as minupburstsize", "cast(id % 50 as int) as maxupburstsize", "2 as mindownburstsize", "cast(id % 60 as int) as maxdownburstsize")
    assert figure(tests.mapInArrow(counted, tests.schema)).collect()
    assert read.value == 3000
