"""Enrichment of tests with location, local time, autonomous system and ISP.

All enrichment is keyed by IP address.  It is computed once per *distinct* IP
(a small fraction of the tests), stored, and joined back to the tests in a single
shuffle on ``ip``.  Being stored, it brings no partitioning of its own, which would
keep adaptive execution from splitting the partitions of very busy IPs.  IPv4 range lookups become equi-joins on an address bucket with the range
bounds kept as a residual condition, so no nested-loop join is planned.
"""

from __future__ import annotations

import zoneinfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.network import ip_to_num
from ..functions.sizing import DEFAULT_BROADCAST_ROWS, broadcast_if_small, materialize


# ---------------------------------------------------------------- range joins

BUCKET_BITS = tuple(range(4, 33, 4))


def range_buckets(ranges: DataFrame) -> DataFrame:
    """Ranges ``__b`` to ``__e`` by the one or two address buckets they touch: ``__bits`` and ``__bucket``.

    A bucket holds ``2**__bits`` addresses, the smallest of the ``BUCKET_BITS`` that are as long as the range. So the table at most
    doubles, whatever its ranges, and a bucket holds few ranges that do not overlap, whatever their density.
    """
    length = F.length(F.bin(F.col("__e") - F.col("__b")))
    bits = F.least(F.ceil(length / 4) * 4, F.lit(BUCKET_BITS[-1])).cast("int")
    return ranges.filter("__b <= __e").withColumn("__bits", bits).withColumn(
        "__bucket", F.explode(F.expr("sequence(shiftright(__b, __bits), shiftright(__e, __bits))")))


def range_lookup(keys: DataFrame, key: str, num: str, ranges: DataFrame, begin: str, end: str,
                 payload: list[str], broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """For each row of ``keys`` (unique in ``key``), the payload of the range holding ``num``.

    Ranges are inclusive.  When several hold the number, the narrowest wins, then the
    lowest start.  Keys without a match, or with a NULL number, get NULL payload.

    Each number is looked up in its bucket of every size, with the bounds as a residual condition.
    The buckets are broadcast up to ``broadcast_rows`` rows; beyond, both sides are shuffled.
    """
    r = range_buckets(ranges.select(F.col(begin).alias("__b"), F.col(end).alias("__e"), *payload))
    k = keys.withColumn("__size", F.explode(F.array(*map(F.lit, BUCKET_BITS))))
    same = (F.col("__size") == F.col("__bits")) & (F.expr(f"shiftright(`{num}`, __size)") == F.col("__bucket"))
    joined = k.join(broadcast_if_small(r, broadcast_rows), same & F.col(num).between(F.col("__b"), F.col("__e")), "left")
    found = F.struct((F.col("__e") - F.col("__b")).alias("w"), F.col("__b").alias("b"), *[F.col(p) for p in payload])
    best = F.min(F.when(F.col("__b").isNotNull(), found)).alias("__best")
    other = [c for c in keys.columns if c != key]
    return (joined.groupBy(key).agg(*[F.first(c).alias(c) for c in other], best)
            .select(*keys.columns, *[F.col("__best")[p].alias(p) for p in payload]))


def distinct_ips(tests: DataFrame) -> DataFrame:
    """Distinct IP texts of a test table with their 32-bit number (NULL if not valid IPv4)."""
    return tests.select("ip").distinct().withColumn("ip_num", ip_to_num("ip"))


def locate_country(ips: DataFrame, country_ranges: DataFrame) -> DataFrame:
    """ip, ip_num, country_code, country_name for each distinct IP (``ips`` has ip and ip_num)."""
    return range_lookup(ips.select("ip", "ip_num"), "ip", "ip_num", country_ranges, "begin_ip_num",
                        "end_ip_num", ["country_code", "country_name"])


def locate_city(ips: DataFrame, city_blocks: DataFrame) -> DataFrame:
    """ip, loc_id: the city block holding each IP (narrowest, then lowest start)."""
    return range_lookup(ips.select("ip", "ip_num"), "ip", "ip_num", city_blocks, "begin_ip_num",
                        "end_ip_num", ["loc_id"]).select("ip", "loc_id")


def attach_city(located: DataFrame, city_locations: DataFrame) -> DataFrame:
    """Adds city_name and region_code of each IP's loc_id (NULL when unknown)."""
    loc = broadcast_if_small(city_locations.select("loc_id", "city_name", "region_code"))
    return located.join(loc, "loc_id", "left").select(*located.columns, "city_name", "region_code")


def attach_region(df: DataFrame, region_names: DataFrame) -> DataFrame:
    """Adds region_name by (country_code, region_code); NULL if either is NULL or unmatched.

    The region list enforces no key, so a repeated pair keeps one of its names
    (the smallest non-NULL one).
    """
    names = (region_names.groupBy("country_code", "region_code")
             .agg(F.min("region_name").alias("region_name")))
    names = broadcast_if_small(names)
    return df.join(names, ["country_code", "region_code"], "left").select(*df.columns, "region_name")


def check_countries(tests: DataFrame, country_ranges: DataFrame, city_blocks: DataFrame, city_locations: DataFrame,
                    whois: DataFrame) -> DataFrame:
    """The country of each tested IP by three sources, and whether those that know one ``agree`` (NULL if fewer than two do)."""
    ips = materialize(tests.groupBy("ip").agg(F.count(F.lit(1)).alias("number_tests")).withColumn("ip_num", ip_to_num("ip")))
    places = broadcast_if_small(city_locations.select("loc_id", F.col("country_code").alias("city_country")))
    out = (ips.join(locate_country(ips, country_ranges).select("ip", F.col("country_code").alias("range_country")), "ip", "left")
           .join(locate_city(ips, city_blocks).join(places, "loc_id", "left").select("ip", "city_country"), "ip", "left")
           .join(whois.select("ip", F.col("country_code").alias("as_country")), "ip", "left"))
    known = F.array_compact(F.array("range_country", "city_country", "as_country"))
    agree = F.when(F.size(known) >= 2, F.size(F.array_distinct(known)) == 1)
    return out.select("ip", "range_country", "city_country", "as_country", agree.alias("agree"), "number_tests")


# ---------------------------------------------------------------- time zones

def known_zone_names(spark: SparkSession, zones: DataFrame) -> list[str]:
    """The distinct non-empty zone names of the (fixed-size) zone table that Spark accepts."""
    names = [r[0] for r in zones.select("timezone").where(F.col("timezone") != "").distinct().collect()]
    try:
        jvm_ids = set(spark.sparkContext._jvm.java.time.ZoneId.getAvailableZoneIds())
    except Exception:
        jvm_ids = set()
    known = jvm_ids or zoneinfo.available_timezones()
    return sorted(n for n in names if n in known)


def country_zone(spark: SparkSession, zones: DataFrame) -> DataFrame:
    """country_code, timezone: the lowest-id row of each country whose zone is known."""
    known = known_zone_names(spark, zones)
    valid = zones.filter(F.col("country_code").isNotNull() & F.col("timezone").isin(known))
    return (valid.groupBy("country_code")
            .agg(F.min(F.struct("id", "timezone"))["timezone"].alias("timezone")))


def local_time(ts: str = "date_test", zone: str = "timezone"):
    """UTC wall-clock ``ts`` shown in ``zone`` (daylight saving applied); NULL without a zone."""
    return F.when(F.col(zone).isNotNull(),
                  F.convert_timezone(F.lit("UTC"), F.coalesce(F.col(zone), F.lit("UTC")), F.col(ts)))


# ---------------------------------------------------------------- AS and ISP

WHOIS_ERROR_PREFIX = "Error: "


def parse_whois(whois_lines: DataFrame) -> DataFrame:
    """Bulk whois replies to one AS record per IP: ip, as_number, country_code, alloc_date, as_name.

    Data lines have at least four '|' and do not start with 'Error: '.  The first four
    '|' split the line; each part is trimmed of spaces.  A non-numeric AS (such as NA)
    is NULL.  Per IP the lowest AS number wins, NULL last, then the earliest line.
    """
    line = F.col("line")
    data = whois_lines.filter((F.size(F.split(line, r"\|", -1)) >= 5) & ~line.startswith(WHOIS_ERROR_PREFIX))
    parts = F.split(line, r"\|", 5)
    trimmed = [F.trim(F.get(parts, i)) for i in range(5)]
    as_text, ip, cc, alloc, name = trimmed
    rec = data.select(
        "reply", "line_no",
        F.when(as_text.rlike(r"^[0-9]+\z"), as_text.try_cast("bigint")).alias("as_number"),
        ip.alias("ip"),
        F.when(cc != "", cc).alias("country_code"),
        F.when(alloc.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), alloc.try_cast("date")).alias("alloc_date"),
        F.when(name != "", name).alias("as_name"),
    )
    best = F.min(F.struct(F.col("as_number").isNull().alias("nul"), "as_number", "reply", "line_no",
                          "country_code", "alloc_date", "as_name")).alias("w")
    return (rec.groupBy("ip").agg(best)
            .select("ip", "w.as_number", "w.country_code", "w.alloc_date", "w.as_name"))


def isp_map(isp_asn: DataFrame, isp_names: DataFrame) -> DataFrame:
    """as_number, isp_id, isp_name: for repeated keys the earliest file line wins."""
    asn = isp_asn.groupBy("as_number").agg(F.min(F.struct("line_no", "isp_id"))["isp_id"].alias("isp_id"))
    names = isp_names.groupBy("isp_id").agg(F.min(F.struct("line_no", "isp_name"))["isp_name"].alias("isp_name"))
    return asn.join(names, "isp_id", "left").select("as_number", "isp_id", "isp_name")


def ip_isp(whois: DataFrame, isp: DataFrame) -> DataFrame:
    """ip, as_number, country_code_as, alloc_date, isp_id, isp_name for IPs whose AS maps to an ISP."""
    isp = broadcast_if_small(isp)
    return (whois.filter(F.col("as_number").isNotNull())
            .join(isp, "as_number", "inner")
            .select("ip", "as_number", F.col("country_code").alias("country_code_as"), "alloc_date",
                    "isp_id", "isp_name"))


def attach_isp(tests: DataFrame, whois: DataFrame, isp: DataFrame) -> DataFrame:
    """Tests with AS number, AS country, allocation date and ISP; tests of unknown ISP drop out."""
    return tests.join(materialize(ip_isp(whois, isp)), "ip", "inner")


# ---------------------------------------------------------------- caches

def register_ips(batch: DataFrame, cache: DataFrame) -> DataFrame:
    """Distinct IPs of ``batch`` absent from the location cache, with an empty location."""
    new = batch.select("ip").distinct().join(cache.select("ip"), "ip", "left_anti")
    return new.select(
        "ip",
        F.lit(None).cast("string").alias("country_code"), F.lit(None).cast("string").alias("country_name"),
        F.lit(None).cast("int").alias("loc_id"), F.lit(None).cast("string").alias("city_name"),
        F.lit(None).cast("string").alias("region_code"), F.lit(None).cast("string").alias("region_name"),
    )


def fill_cache_countries(cache: DataFrame, country_ranges: DataFrame) -> DataFrame:
    """Locate only cache rows without a country; located rows are left untouched."""
    todo = cache.filter(F.col("country_code").isNull())
    done = cache.filter(F.col("country_code").isNotNull())
    located = locate_country(todo.select("ip").withColumn("ip_num", ip_to_num("ip")), country_ranges)
    filled = (todo.drop("country_code", "country_name")
              .join(located.select("ip", "country_code", "country_name"), "ip", "left")
              .select(*cache.columns))
    return done.unionByName(filled)


def pending_asn_ips(ips: DataFrame, whois: DataFrame) -> DataFrame:
    """Distinct IPs with no AS record yet (a record with a NULL AS number counts as one)."""
    return ips.select("ip").distinct().join(whois.select("ip"), "ip", "left_anti")


# ---------------------------------------------------------------- per-IP dimension and wide fact

def ip_dimension(spark: SparkSession, ips: DataFrame, country_ranges: DataFrame, zones: DataFrame,
                 whois: DataFrame | None = None, isp: DataFrame | None = None,
                 isp_how: str = "inner") -> DataFrame:
    """Everything known per IP: country, time zone and (optionally) AS and ISP.

    ``ips`` holds distinct ip texts.  With ``isp_how='inner'`` IPs without an ISP drop out.
    """
    ipn = ips.select("ip").withColumn("ip_num", ip_to_num("ip"))
    loc = locate_country(ipn, country_ranges)
    tz = broadcast_if_small(country_zone(spark, zones))
    dim = loc.join(tz, "country_code", "left").select("ip", "ip_num", "country_code", "country_name", "timezone")
    if whois is not None and isp is not None:
        dim = dim.join(ip_isp(whois, isp), "ip", isp_how)
    return dim


def build_fact(graded: DataFrame, dim: DataFrame) -> DataFrame:
    """The wide analysis table: graded tests joined to their per-IP dimension (one shuffle on ip)."""
    from ..schemas import FACT_COLUMNS
    joined = graded.join(materialize(dim), "ip", "inner")
    return joined.withColumn("local_date_test", local_time()).select(*FACT_COLUMNS)


def localize_time(tests: DataFrame, located: DataFrame, zone_by_country: DataFrame) -> DataFrame:
    """Adds timezone and local_date_test; tests of unknown country or zone keep NULL."""
    tz = broadcast_if_small(zone_by_country)
    ipz = located.select("ip", "country_code").join(tz, "country_code", "left").select("ip", "timezone")
    return tests.join(materialize(ipz), "ip", "left").withColumn("local_date_test", local_time())
