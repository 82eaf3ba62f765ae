"""Time-zone localization and whois parsing against plain-Python computations."""

import datetime as dt
import zoneinfo

from pyspark.sql import functions as F

from throttlescope.operators import enrich
from throttlescope.plans import jobs
from throttlescope.schemas import FACT_COLUMNS


def _expected_zone(zones):
    known = zoneinfo.available_timezones()
    best = {}
    for r in sorted(zones, key=lambda r: r["id"]):
        cc, tz = r["country_code"], r["timezone"]
        if cc is not None and tz and tz in known and cc not in best:
            best[cc] = tz
    return best


def test_local_times_match_zoneinfo(spark, data_root):
    d = f"{data_root}/odd"
    got = jobs.localize_time_job(spark, d).collect()
    located = {r["ip"]: r["country_code"] for r in jobs.locate_country_job(spark, d).collect()}
    zone_of = _expected_zone(spark.read.parquet(f"{d}/country_zones.parquet").collect())
    assert len(got) == spark.read.parquet(f"{d}/probe_tests.parquet").count()
    for r in got:
        tz = zone_of.get(located[r["ip"]])
        assert r["timezone"] == tz
        if tz is None:
            assert r["local_date_test"] is None
        else:
            want = r["date_test"].replace(tzinfo=dt.timezone.utc).astimezone(zoneinfo.ZoneInfo(tz)).replace(tzinfo=None)
            assert r["local_date_test"] == want


def test_daylight_saving_and_unknown_zones(spark):
    # Made-up tests, ranges and zones covering the night clocks change in Paris.
    tests = spark.createDataFrame([("1.0.0.1", dt.datetime(2014, 3, 30, 1, 30)), ("2.0.0.1", dt.datetime(2014, 3, 30, 1, 30)),
                                   ("3.0.0.1", dt.datetime(2014, 3, 30, 1, 30)), ("4.0.0.1", dt.datetime(2014, 3, 30, 1, 30))],
                                  "ip string, date_test timestamp_ntz")
    located = spark.createDataFrame([("1.0.0.1", "FR"), ("2.0.0.1", "IN"), ("3.0.0.1", "XX"), ("4.0.0.1", "YY")],
                                    "ip string, country_code string")
    zones = spark.createDataFrame([(1, "FR", "Europe/Paris"), (2, "IN", "Asia/Kolkata"), (3, "XX", ""),
                                   (4, "YY", "Europe/Atlantis"), (5, "FR", "America/Cayenne")],
                                  "id long, country_code string, timezone string")
    out = {r["ip"]: r["local_date_test"] for r in
           enrich.localize_time(tests, located, enrich.country_zone(spark, zones)).collect()}
    assert out == {"1.0.0.1": dt.datetime(2014, 3, 30, 3, 30), "2.0.0.1": dt.datetime(2014, 3, 30, 7, 0),
                   "3.0.0.1": None, "4.0.0.1": None}


def test_whois_lines_resolve_to_lowest_as(spark):
    # Made-up bulk-whois reply lines.
    lines = spark.createDataFrame([
        ("r1", 1, "Bulk mode; whois lookup [2015-07-15 18:51:35 +0000]"),
        ("r1", 2, "Error: no ASN or IP match on line 4."),
        ("r1", 3, "64513   | 192.0.2.1        | NL | 2001-02-03 | EXAMPLE-AS Example, B.V. | extra"),
        ("r1", 4, "64512   | 192.0.2.1        | NL |            | OTHER-AS Other"),
        ("r2", 1, "NA      | 192.0.2.2        |    | 2001-02-30 | "),
    ], "reply string, line_no int, line string")
    got = {r["ip"]: r for r in enrich.parse_whois(lines).collect()}
    assert got["192.0.2.1"]["as_number"] == 64512 and got["192.0.2.1"]["alloc_date"] is None
    assert got["192.0.2.1"]["as_name"] == "OTHER-AS Other"
    two = got["192.0.2.2"]
    assert two["as_number"] is None and two["country_code"] is None and two["alloc_date"] is None
    assert two["as_name"] is None and len(got) == 2


def test_hourly_rates_match_plain_python(spark, data_root):
    from throttlescope.plans import common

    d = f"{data_root}/odd"
    rows = common.analysis_rows(common.tables(spark, d)).select(
        "local_date_test", "upshaper", "downshaper").collect()
    want = {}
    for r in rows:
        if r["local_date_test"] is None:
            continue
        h = want.setdefault(r["local_date_test"].hour, {"n": 0, "e": [], "u": [], "d": []})
        h["n"] += 1
        up, down = r["upshaper"], r["downshaper"]
        either = True if (up or down) else (False if up is False and down is False else None)
        for key, v in (("e", either), ("u", up), ("d", down)):
            if v is not None:
                h[key].append(float(v))
    got = {r["hour"]: r for r in jobs.hourly_shaping_rates_job(spark, d).collect()}
    assert set(got) == set(want)
    for hour, h in want.items():
        assert got[hour]["tests"] == h["n"]
        for key, col in (("e", "either_rate"), ("u", "up_rate"), ("d", "down_rate")):
            expected = sum(h[key]) / len(h[key]) if h[key] else None
            assert (got[hour][col] is None) if expected is None else abs(got[hour][col] - expected) < 1e-12


def test_wide_table_on_hand_worked_rows(spark):
    """Made-up tests of four IPs: located with an ISP, without an AS number, outside all ranges, and with an impossible address."""
    tests = spark.sql("""select ip, timestamp_ntz'2014-07-01 12:00:00' as date_test from values
                         ('1.0.0.5'), ('1.0.0.5'), ('1.0.0.6'), ('9.9.9.9'), ('300.1.1.1') as t(ip)""")
    ranges = spark.sql("select '1.0.0.0' as begin_ip, '1.0.0.255' as end_ip, 16777216L as begin_ip_num, 16777471L as end_ip_num, 'FR' as country_code, 'France' as country_name")
    zones = spark.sql("select 1L as id, 'FR' as country_code, 'Europe/Paris' as timezone")
    whois = spark.sql("""select ip, as_number, 'DE' as country_code, date'2001-01-01' as alloc_date, 'Made-up' as as_name
                         from values ('1.0.0.5', 1L), ('1.0.0.6', null), ('9.9.9.9', 1L) as t(ip, as_number)""")
    isp = spark.sql("select 1L as as_number, 7L as isp_id, 'Made-up' as isp_name")
    located = {"ip_num", "country_code", "country_name", "timezone", "as_number", "country_code_as", "alloc_date", "isp_id", "isp_name", "local_date_test"}
    graded = tests.select("*", *[F.lit(None).cast("int").alias(c) for c in FACT_COLUMNS if c not in located | set(tests.columns)])
    fact = enrich.build_fact(graded, enrich.ip_dimension(spark, tests.select("ip").distinct(), ranges, zones, whois, isp))
    assert fact.columns == list(FACT_COLUMNS)
    rows = [tuple(r) for r in fact.select("ip", "country_code", "country_code_as", "isp_id", "local_date_test").orderBy("ip").collect()]
    assert rows == [("1.0.0.5", "FR", "DE", 7, dt.datetime(2014, 7, 1, 14))] * 2 + [("9.9.9.9", None, "DE", 7, None)]
    assert {r.ip for r in enrich.pending_asn_ips(tests, whois).collect()} == {"300.1.1.1"}
    cache = enrich.register_ips(tests.where("ip = '1.0.0.5'"), tests.where("false"))
    new = enrich.register_ips(tests, cache).collect()
    assert {r.ip for r in new} == {"1.0.0.6", "9.9.9.9", "300.1.1.1"} and all(set(tuple(r)[1:]) == {None} for r in new)
