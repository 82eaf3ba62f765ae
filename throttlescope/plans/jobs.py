"""Jobs: functions of ``(spark, data_dir)`` that read a folder of tables and return a result.

Each job reads the Parquet tables it needs from ``data_dir`` and composes the
operators of ``throttlescope.operators``.  Jobs with side outputs (files written,
caches updated) write them under a fresh folder inside the shared checkpoint
folder (``spark.checkpoint.dir``) and return the result the run produced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.sizing import materialize
from ..operators import changes, clusters, coverage, enrich, logs, models, profiles, records, reliability, reports, stats
from ..operators.records import grade_quality, mark_repeat_testers
from ..sources import archives, writers
from ..streaming import incremental
from . import common, ingest
from .common import DEFAULT_AS_OF


# ---------------------------------------------------------------- grading and per-IP stage

def grade_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each test as ungraded (NULL), doubtful (1) or absurd (2) by plausibility rules."""
    t = common.tables(spark, data_dir)
    return grade_quality(t.probe_tests).select("ip", "date_test", "archive", "data_quality")


def mark_repeat_testers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opt-in grading: IPs with three or more tests in the history start as good (0)."""
    t = common.tables(spark, data_dir)
    return mark_repeat_testers(t.probe_tests).select("ip", "date_test", "archive", "data_quality")


def per_ip_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-IP shaping and speed-reduction means over ungraded tests of all time."""
    t = common.tables(spark, data_dir)
    graded = common.graded_tests(t).filter(F.col("data_quality").isNull())
    return reports.per_ip_means(graded)


# ---------------------------------------------------------------- reports

def country_shaping_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of shaped connections per country: mean of per-IP means, ungraded tests, all time."""
    t = common.tables(spark, data_dir)
    return reports.country_shaping_report(common.graded_tests(t), t.country_ranges)


def isp_shaping_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of shaped connections per ISP and AS country, tests on or after the AS allocation."""
    t = common.tables(spark, data_dir)
    return reports.isp_shaping_report(common.graded_tests(t), common.ip_isp(t))


def _with_files(spark: SparkSession, grid: DataFrame) -> DataFrame:
    grid = materialize(grid)
    writers.write_reports(grid, _run_dir(spark, "report-grid"), reports.GRID_SLICES)
    return grid


def country_report_grid_job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The country report for 3 periods x 4 cumulative quality tiers, also written as one file each."""
    t = common.tables(spark, data_dir)
    return _with_files(spark, reports.country_report_grid(common.graded_tests(t), t.country_ranges, as_of))


def isp_report_grid_job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The ISP report for 3 periods x 4 cumulative quality tiers, also written as one file each."""
    t = common.tables(spark, data_dir)
    return _with_files(spark, reports.isp_report_grid(common.graded_tests(t), common.ip_isp(t), as_of))


def monthly_country_shaping_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of shaped connections per country and calendar month, to follow shaping over time."""
    t = common.tables(spark, data_dir)
    return reports.monthly_country_report(common.graded_tests(t), t.country_ranges)


def isp_shaping_changes_job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """ISPs whose share of shaped connections changed between the last three months and the three before."""
    t = common.tables(spark, data_dir)
    return changes.isp_shaping_changes(common.graded_tests(t), common.ip_isp(t), as_of)


def analysis_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, how many tests the statistics leave out and why."""
    t = common.tables(spark, data_dir)
    return coverage.analysis_coverage(common.graded_tests(t), common.located_ips(t), common.whois_records(t), common.isp_lookup(t))


def country_report_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Printed country table: countries with over 50 IPs and 100 tests, rates in percent."""
    report = country_shaping_report_job(spark, data_dir)
    return reports.percent_table(report, ["country_code", "country_name"], 50, 100)


def isp_report_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Printed ISP table: ISPs with over 20 IPs and 50 tests, rates in percent."""
    report = isp_shaping_report_job(spark, data_dir)
    return reports.percent_table(report, ["isp_id", "isp_name", "country_code"], 20, 50)


# ---------------------------------------------------------------- enrichment

def locate_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country of each distinct tested IP by the inclusive range holding it."""
    t = common.tables(spark, data_dir)
    return common.located_ips(t).select("ip", "ip_num", "country_code", "country_name")


def locate_city_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """City location id of each distinct tested IP by the city block holding it."""
    t = common.tables(spark, data_dir)
    return enrich.locate_city(enrich.distinct_ips(t.probe_tests), t.city_blocks)


def attach_city_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """City name and region code of each located IP."""
    t = common.tables(spark, data_dir)
    located = enrich.locate_city(enrich.distinct_ips(t.probe_tests), t.city_blocks)
    return enrich.attach_city(located, t.city_locations).select("ip", "loc_id", "city_name", "region_code")


def attach_region_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region name of each IP from its country and region code."""
    t = common.tables(spark, data_dir)
    ips = enrich.distinct_ips(t.probe_tests)
    country = enrich.locate_country(ips, t.country_ranges).select("ip", "country_code")
    city = enrich.attach_city(enrich.locate_city(ips, t.city_blocks), t.city_locations).select("ip", "region_code")
    both = country.join(city, "ip", "left")
    return enrich.attach_region(both, t.region_names).select("ip", "country_code", "region_code", "region_name")


def check_ip_countries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tested IPs with their country by address range, city and AS record, and whether these agree."""
    t = common.tables(spark, data_dir)
    return enrich.check_countries(t.probe_tests, t.country_ranges, t.city_blocks, t.city_locations, common.whois_records(t))


def localize_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each test's UTC time shown in its country's time zone."""
    t = common.tables(spark, data_dir)
    located = common.located_ips(t)
    zones = enrich.country_zone(spark, t.country_zones)
    out = enrich.localize_time(t.probe_tests, located, zones)
    return out.select("ip", "date_test", "archive", "timezone", "local_date_test")


def parse_whois_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One AS record per IP from the raw bulk whois replies."""
    return common.whois_records(common.tables(spark, data_dir))


def isp_map_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """AS number to ISP id and name, earliest file line winning."""
    return common.isp_lookup(common.tables(spark, data_dir))


def attach_isp_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each test with AS number, AS country and ISP; tests of unknown ISP drop out."""
    t = common.tables(spark, data_dir)
    out = enrich.attach_isp(t.probe_tests, common.whois_records(t), common.isp_lookup(t))
    return out.select("ip", "date_test", "archive", "as_number", "country_code_as", "alloc_date",
                      "isp_id", "isp_name")


def unmapped_as_numbers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """AS numbers of tested IPs that have no ISP name yet, most tested first."""
    t = common.tables(spark, data_dir)
    return coverage.unmapped_as_numbers(t.probe_tests, common.whois_records(t), common.isp_lookup(t))


def build_fact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide 25-column analysis table."""
    return common.wide_fact(common.tables(spark, data_dir))


# ---------------------------------------------------------------- profiles of the analysis set




def _analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.analysis_rows(common.tables(spark, data_dir))


def overview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures: date span, tests, distinct IPs, countries, ISPs and servers."""
    return profiles.overview(_analysis(spark, data_dir))


def tests_per_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tests per UTC day."""
    return profiles.tests_per_day(_analysis(spark, data_dir))


def tests_per_week_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tests per Monday-based week."""
    return profiles.tests_per_week(_analysis(spark, data_dir))


def shaping_crosstab_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Down x up verdicts as percentages of all analysis tests."""
    return profiles.shaping_crosstab(_analysis(spark, data_dir))


def daily_shaping_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day, the share of tests with upload and with download shaping."""
    return profiles.daily_shaping_rates(_analysis(spark, data_dir))


def hourly_shaping_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shaping rates by local hour of day."""
    return profiles.hourly_shaping_rates(_analysis(spark, data_dir))


def capacity_by_verdict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and mean capacity with and without shaping, per direction."""
    return profiles.capacity_by_verdict(_analysis(spark, data_dir))


def capacity_by_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median capacities per well-supported country."""
    return profiles.capacity_by_country(_analysis(spark, data_dir))


def capacity_by_isp_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median capacities per ISP and AS country."""
    return profiles.capacity_by_isp(_analysis(spark, data_dir))


def distribution_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median and deciles of burst midpoints and capacities."""
    return profiles.distribution_summary(_analysis(spark, data_dir))


def trimmed_mean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """20% trimmed means of burst midpoints and capacities."""
    return profiles.trimmed_mean(_analysis(spark, data_dir))


def capacity_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload and download capacity histograms in 29 equal bins from zero."""
    return profiles.capacity_histogram(_analysis(spark, data_dir))


def capacity_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of upload and download capacity."""
    return profiles.capacity_correlation(_analysis(spark, data_dir))


def calendar_grid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily test counts laid out on whole calendar years."""
    return profiles.calendar_grid(profiles.tests_per_day(_analysis(spark, data_dir)))


def box_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of capacity by shaping verdict."""
    return profiles.box_stats(_analysis(spark, data_dir))


def ecdf_capacity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empirical distribution function of upload and download capacity."""
    return profiles.ecdf(_analysis(spark, data_dir))


def kernel_density_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of upload capacity on a 512-point grid."""
    return stats.kernel_density(_analysis(spark, data_dir))


def capacity_quantiles_approx_job(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate capacity deciles per country and direction over the whole history."""
    t = common.tables(spark, data_dir)
    graded = common.graded_tests(t)
    kept = graded.filter(F.col("data_quality").isNull() | (F.col("data_quality") == 0))
    located = common.located_ips(t).select("ip", "country_code")
    return profiles.capacity_quantiles_approx(kept.join(located, "ip", "left"), accuracy)


# ---------------------------------------------------------------- detector reliability

def keep_frequent_ips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """IPs with at least 50 analysis tests."""
    return reliability.keep_frequent(_analysis(spark, data_dir))


def ip_error_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per frequent IP, the share of minority verdicts."""
    return reliability.ip_error_rates(_analysis(spark, data_dir))


def error_rate_interval_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean detector error rate across IPs with a 95% normal interval."""
    return reliability.error_rate_interval(ip_error_rates_job(spark, data_dir))


def error_rate_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-IP error rates in ten bins over [0, 0.5]."""
    return reliability.error_rate_histogram(ip_error_rates_job(spark, data_dir))


def majority_verdicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Majority verdict per frequent IP and IPs per verdict."""
    return reliability.majority_verdicts(ip_error_rates_job(spark, data_dir))


def confusion_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts scored against each IP's majority."""
    return reliability.confusion_matrix(majority_verdicts_job(spark, data_dir))


def detector_reliability_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the upload and the download verdict can be trusted, each by itself."""
    return reliability.detector_reliability(_analysis(spark, data_dir))


# ---------------------------------------------------------------- statistical tests

def pearson_residuals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed, expected counts and Pearson residuals of the down x up verdict table."""
    return stats.pearson_residuals(_analysis(spark, data_dir))


def chi_square_test_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of independence of the two verdicts."""
    return stats.chi_square_test(pearson_residuals_job(spark, data_dir))


def fisher_exact_test_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fisher's exact test of the 2 x 2 verdict table."""
    return stats.fisher_exact_test(pearson_residuals_job(spark, data_dir))


def t_test_capacity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch and pooled t tests of capacity without versus with shaping."""
    return stats.t_test(_analysis(spark, data_dir))


def variance_ratio_test_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """F test of capacity variance without versus with shaping."""
    return stats.variance_ratio_test(_analysis(spark, data_dir))


def rank_sum_test_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wilcoxon rank-sum test of capacity without versus with shaping."""
    return stats.rank_sum_test(_analysis(spark, data_dir))


def ks_test_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov test of capacity without versus with shaping."""
    return stats.ks_test(_analysis(spark, data_dir))


def correlation_test_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Significance test and 95% interval for the capacity correlation."""
    return stats.correlation_test(_analysis(spark, data_dir))


# ---------------------------------------------------------------- archives, logs and record lines

def _run_dir(spark: SparkSession, label: str) -> str:
    from ..session import new_work_dir

    return new_work_dir(spark, label)


def read_log_archives_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per text log of every archive; unreadable archives are filed as rejects."""
    t = common.tables(spark, data_dir)
    unpacked = materialize(archives.unpack_archives(t.probe_archives))
    writers.write_rejects(archives.corrupt_archives(unpacked), _run_dir(spark, "read-log-archives") + "/rejects")
    return unpacked.filter(F.col("status") == "ok").select("archive", "file_name", "text")


def classify_logs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of every log; logs that yield no record are filed as rejects by outcome."""
    t = common.tables(spark, data_dir)
    classified = materialize(logs.classify_logs(archives.read_log_archives(t.probe_archives))
                             .select("archive", "file_name", "outcome"))
    skipped = classified.filter(F.col("outcome") != "ok").select(
        F.col("outcome").alias("reason"), "archive", "file_name")
    writers.write_rejects(skipped, _run_dir(spark, "classify-logs") + "/rejects")
    return classified


def parse_probe_logs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The record of every ok log, with its validity; unsupported verdicts are written as warnings."""
    t = common.tables(spark, data_dir)
    parsed = materialize(logs.parse_probe_logs(archives.read_log_archives(t.probe_archives), keep_warnings=True))
    warnings = parsed.filter(F.col("up_unsupported") | F.col("down_unsupported")).select(
        "archive", "file_name", "up_unsupported", "down_unsupported")
    warnings.write.mode("overwrite").parquet(_run_dir(spark, "parse-probe-logs") + "/warnings")
    return parsed.drop("up_unsupported", "down_unsupported")


def archive_outcomes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per archive, its server and the number of logs by outcome, to watch over the probe servers."""
    t = common.tables(spark, data_dir)
    counted = logs.archive_outcomes(archives.unpack_archives(t.probe_archives))
    counts = ["logs", *logs.LOG_OUTCOMES]
    server = logs.server_name(F.regexp_extract("path", "[^/]*$", 0)).alias("server")
    return (t.probe_archives.select("path", server).join(counted, "path", "left")
            .fillna(False, ["corrupt"]).fillna(0, counts).select("path", "server", "corrupt", *counts))


def validate_record_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw record line checked against the 17-field grammar."""
    return records.validate_record_lines(common.tables(spark, data_dir).record_lines)


def load_record_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed staging rows of valid lines; failing lines are quarantined with their reason."""
    lines = common.tables(spark, data_dir).record_lines
    writers.write_rejects(records.record_line_rejects(lines), _run_dir(spark, "load-record-lines") + "/quarantine")
    return records.load_record_lines(lines)


def rejected_record_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines failing the grammar, as a multiset."""
    return records.rejected_record_lines(common.tables(spark, data_dir).record_lines)


def pending_archives_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed archives not yet finished."""
    t = common.tables(spark, data_dir)
    return ingest.pending_paths(t.probe_archives, t.archive_ledger)


# ---------------------------------------------------------------- the weekly run

def _open_store(spark: SparkSession, t, label: str) -> ingest.Store:
    return ingest.open_store(_run_dir(spark, label), t.probe_tests, t.archive_ledger, t.country_ranges)


def _ingest(spark: SparkSession, t, store: ingest.Store, rebuild_reports: bool = True) -> DataFrame:
    return ingest.weekly_ingest(spark, t.probe_archives, store, t.country_ranges, t.country_zones,
                                common.whois_records(t), common.isp_lookup(t), DEFAULT_AS_OF,
                                rebuild_reports=rebuild_reports)


def weekly_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly batch: pending archives to graded, localized records appended to the history."""
    t = common.tables(spark, data_dir)
    return _ingest(spark, t, _open_store(spark, t, "weekly-ingest"))


def append_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The test history after an idempotent append of this run's batch."""
    t = common.tables(spark, data_dir)
    store = _open_store(spark, t, "append-history")
    _ingest(spark, t, store, rebuild_reports=False)
    return store.history()


def reconcile_archives_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """After a weekly run, finished archives compared with the history: tests that are missing or loaded too often."""
    t = common.tables(spark, data_dir)
    store = _open_store(spark, t, "reconcile-archives")
    _ingest(spark, t, store, rebuild_reports=False)
    return ingest.reconcile_archives(t.probe_archives, store)


def deduplicate_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The test history with one row for each distinct test, stored as its new version."""
    root = _run_dir(spark, "history")
    writers.replace_snapshot(records.distinct_tests(common.tables(spark, data_dir).probe_tests), root)
    return writers.current_snapshot(spark, root)


def register_ips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """New IPs of this run's batch added to the location cache with an empty location."""
    t = common.tables(spark, data_dir)
    locations = _run_dir(spark, "register-ips")
    cache = enrich.register_ips(t.probe_tests, spark.createDataFrame([], ingest.LOCATION_CACHE_SCHEMA))
    writers.replace_snapshot(cache, locations)
    batch = ingest.ingest_archives(spark, ingest.pending_archives(t.probe_archives, t.archive_ledger),
                                   t.country_ranges, t.country_zones)
    return ingest.update_location_cache(spark, locations, batch.rows, t.country_ranges)


def pending_asn_ips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """IPs of the history or this run's batch that still have no AS record."""
    t = common.tables(spark, data_dir)
    batch = ingest.ingest_archives(spark, ingest.pending_archives(t.probe_archives, t.archive_ledger),
                                   t.country_ranges, t.country_zones)
    ips = t.probe_tests.select("ip").unionByName(batch.rows.select("ip"))
    return enrich.pending_asn_ips(ips, common.whois_records(t))


def write_clean_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes this run's clean records as a comma CSV with header and reads them back."""
    t = common.tables(spark, data_dir)
    batch = ingest.ingest_archives(spark, ingest.pending_archives(t.probe_archives, t.archive_ledger),
                                   t.country_ranges, t.country_zones)
    path = _run_dir(spark, "clean-records") + "/records"
    writers.write_clean_records(batch.rows, path)
    return writers.read_clean_records(spark, path)


def write_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everything the ingest refused, filed by reason, read back."""
    t = common.tables(spark, data_dir)
    batch = ingest.ingest_archives(spark, ingest.pending_archives(t.probe_archives, t.archive_ledger),
                                   t.country_ranges, t.country_zones)
    path = _run_dir(spark, "rejects") + "/rejects"
    writers.write_rejects(batch.rejects, path)
    return spark.read.schema(batch.rejects.schema).parquet(path).select("reason", "archive", "file_name")


def export_wide_fact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the wide table as gzip semicolon text and reads it back unchanged."""
    from ..schemas import FACT_SCHEMA

    path = _run_dir(spark, "export") + "/fact"
    writers.export_fact(common.wide_fact(common.tables(spark, data_dir)), path)
    return writers.read_export(spark, path, FACT_SCHEMA)


def refresh_dimensions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replaces every dimension snapshot with the new files; returns the new AS-to-ISP snapshot."""
    t = common.tables(spark, data_dir)
    root = _run_dir(spark, "dimensions")
    for name in ("country_ranges", "city_blocks", "city_locations", "region_names", "country_zones",
                 "isp_asn", "isp_names"):
        writers.replace_snapshot(getattr(t, name), f"{root}/{name}")
    writers.replace_snapshot(enrich.isp_map(t.isp_asn, t.isp_names), f"{root}/isp_map")
    return writers.current_snapshot(spark, f"{root}/isp_map")


def weekly_report_refresh_job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The scheduled run: ingest, then every country and ISP report slice (24 files written)."""
    t = common.tables(spark, data_dir)
    store = _open_store(spark, t, "weekly-refresh")
    whois, isp = common.whois_records(t), common.isp_lookup(t)
    ingest.weekly_ingest(spark, t.probe_archives, store, t.country_ranges, t.country_zones, whois, isp, as_of)
    return ingest.current_reports(spark, store, t.country_ranges, whois, isp, as_of)


# ---------------------------------------------------------------- models

def capacity_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares of upload capacity on verdict, server and client version."""
    return models.capacity_model(_analysis(spark, data_dir))


def shaping_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binomial regression of per-IP shaped and unshaped counts."""
    return models.shaping_model(_analysis(spark, data_dir))


def shaping_model_big_isps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shaping model over large ISPs with the ISP as a factor."""
    return models.shaping_model_big_isps(_analysis(spark, data_dir))


def shaping_model_by_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shaping model with the country as a factor: which countries shape more, other things equal."""
    return models.shaping_model_by_country(_analysis(spark, data_dir))


def isp_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized per-ISP profile of eight means."""
    return models.isp_profiles(_analysis(spark, data_dir))


def isp_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five groups of ISPs with similar shaping and capacity."""
    return clusters.ward_clusters(models.isp_profiles(_analysis(spark, data_dir)), "isp_name", 5)


def isp_tree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision tree predicting the ISP from the standardized profile; accuracy per ISP."""
    return models.isp_tree(_analysis(spark, data_dir))


# ---------------------------------------------------------------- streaming

def stream_daily_tests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily tests and shaping rates kept by a streaming aggregation over the test history."""
    t = common.tables(spark, data_dir)
    run = _run_dir(spark, "stream-daily")
    incremental.stream_daily_tests(spark, t.path("probe_tests"), run + "/checkpoint", run + "/daily")
    return incremental.read_daily_tests(spark, run + "/daily")


def stream_country_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The all-time ungraded country report, maintained from streamed per-IP partial sums."""
    t = common.tables(spark, data_dir)
    run = _run_dir(spark, "stream-country")
    incremental.stream_ip_partials(spark, t.path("probe_tests"), run + "/checkpoint", run + "/partials")
    return incremental.country_report_from_partials(spark, run + "/partials", t.country_ranges)


def stream_ingest_archives_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives ingested as a stream, each exactly once, with rejects per micro-batch."""
    t = common.tables(spark, data_dir)
    run = _run_dir(spark, "stream-ingest")
    source = incremental.table_stream(spark, t.path("probe_archives"), incremental.ARCHIVE_STREAM_SCHEMA)
    incremental.stream_ingest_archives(spark, source, run + "/checkpoint", run + "/out", t.country_ranges,
                                       t.country_zones)
    return incremental.read_ingested(spark, run + "/out")


# ---------------------------------------------------------------- the statistics report

def statistics_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds and exports the wide table, then computes and writes every figure of the report.

    The wide table is written once (compressed text export plus a Parquet copy) and
    every figure is computed from the Parquet copy, so the enrichment joins run once.
    Returns one row per figure: its name, row count and output folder.
    """
    t = common.tables(spark, data_dir)
    run = _run_dir(spark, "statistics")
    fact = common.wide_fact(t)
    fact.write.mode("overwrite").parquet(run + "/fact")
    stored = spark.read.parquet(run + "/fact")
    writers.export_fact(stored, run + "/export")
    analysis = stored.filter(common.is_analysis_row("data_quality"))
    rates = materialize(reliability.ip_error_rates(analysis))
    verdicts = reliability.majority_verdicts(rates)
    daily = profiles.tests_per_day(analysis)
    residuals = stats.pearson_residuals(analysis)
    figures = {
        "overview": profiles.overview(analysis),
        "tests_per_day": daily,
        "tests_per_week": profiles.tests_per_week(analysis),
        "shaping_crosstab": profiles.shaping_crosstab(analysis),
        "pearson_residuals": residuals,
        "daily_shaping_rates": profiles.daily_shaping_rates(analysis),
        "hourly_shaping_rates": profiles.hourly_shaping_rates(analysis),
        "capacity_by_verdict": profiles.capacity_by_verdict(analysis),
        "capacity_by_country": profiles.capacity_by_country(analysis),
        "distribution_summary": profiles.distribution_summary(analysis),
        "capacity_histogram": profiles.capacity_histogram(analysis),
        "capacity_correlation": profiles.capacity_correlation(analysis),
        "calendar_grid": profiles.calendar_grid(daily),
        "ip_error_rates": rates,
        "error_rate_interval": reliability.error_rate_interval(rates),
        "error_rate_histogram": reliability.error_rate_histogram(rates),
        "majority_verdicts": verdicts,
        "confusion_matrix": reliability.confusion_matrix(verdicts),
        "detector_reliability": reliability.detector_reliability(analysis),
        "capacity_by_isp": profiles.capacity_by_isp(analysis),
        "box_stats": profiles.box_stats(analysis),
        "trimmed_mean": profiles.trimmed_mean(analysis),
        "ecdf_capacity": profiles.ecdf(analysis),
        "kernel_density": stats.kernel_density(analysis),
        "chi_square_test": stats.chi_square_test(residuals),
        "fisher_exact_test": stats.fisher_exact_test(residuals),
        "t_test_capacity": stats.t_test(analysis),
        "variance_ratio_test": stats.variance_ratio_test(analysis),
        "rank_sum_test": stats.rank_sum_test(analysis),
        "ks_test": stats.ks_test(analysis),
        "correlation_test": stats.correlation_test(analysis),
    }
    out = []
    for name, figure in figures.items():
        path = f"{run}/figures/{name}"
        figure.write.mode("overwrite").parquet(path)
        out.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(out, "figure string, rows bigint, path string")
