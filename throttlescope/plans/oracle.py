"""Reference SQL (DuckDB dialect) stating independently what some jobs return.

Each constant is a complete query over the raw tables, registered as views under
their names (``probe_tests``, ``country_ranges``, ...).  They are written from
the job descriptions, not from the Spark code, and the tests compare every job
listed in ``ORACLE_SQL`` with its query.  Report rates use scaled 128-bit
integers so that rounding matches the jobs' exact decimal arithmetic (DuckDB
would otherwise average decimals as doubles).
"""

from __future__ import annotations

from ..schemas import RECORD_COLUMNS

# ---------------------------------------------------------------- shared fragments

_FIRES = "COALESCE({}, FALSE)"


def _any(conds: list[str]) -> str:
    return " OR ".join(_FIRES.format(c) for c in conds)


_DOUBTFUL = _any([
    "upcapacity <= 20", "upmedianrate <= 20", "upshapingrate <= 20",
    "downcapacity <= 35", "downmedianrate <= 35", "downshapingrate <= 35",
    "upcapacity >= 300000", "downcapacity >= 300000",
    "3 * upmedianrate < 2 * upcapacity", "2 * upmedianrate > 3 * upcapacity",
    "3 * downmedianrate < 2 * downcapacity", "2 * downmedianrate > 3 * downcapacity",
])
_ABSURD = _any([
    "upcapacity <= 5", "upmedianrate <= 5", "upshapingrate <= 5",
    "downcapacity <= 10", "downmedianrate <= 10", "downshapingrate <= 10",
    "2 * upmedianrate < upcapacity", "upmedianrate > 2 * upcapacity",
    "2 * downmedianrate < downcapacity", "downmedianrate > 2 * downcapacity",
    "upcapacity <= upshapingrate", "downcapacity <= downshapingrate",
    "year(date_test) < 2009",
])
GRADE_EXPR = f"CAST(CASE WHEN {_ABSURD} THEN 2 WHEN {_DOUBTFUL} THEN 1 ELSE NULL END AS INTEGER)"

GRADED_CTE = f"graded AS (SELECT *, {GRADE_EXPR} AS data_quality FROM probe_tests)"

_OCTET = "TRY_CAST(split_part(ip, '.', {}) AS BIGINT)"
IP_NUM_EXPR = (
    "CASE WHEN regexp_full_match(ip, '[0-9]+\\.[0-9]+\\.[0-9]+\\.[0-9]+') AND "
    + " AND ".join(f"{_OCTET.format(i)} BETWEEN 0 AND 255" for i in range(1, 5))
    + f" THEN {_OCTET.format(1)} * 16777216 + {_OCTET.format(2)} * 65536 + {_OCTET.format(3)} * 256 + "
    + f"{_OCTET.format(4)} END"
)

LOCATED_CTE = f"""
ipn AS (SELECT ip, {IP_NUM_EXPR} AS ip_num FROM (SELECT DISTINCT ip FROM probe_tests)),
ranked_ranges AS (
  SELECT ipn.ip, ipn.ip_num, r.country_code, r.country_name,
         ROW_NUMBER() OVER (PARTITION BY ipn.ip ORDER BY r.end_ip_num - r.begin_ip_num, r.begin_ip_num,
                            r.country_code, r.country_name) AS rn
  FROM ipn LEFT JOIN country_ranges r ON ipn.ip_num BETWEEN r.begin_ip_num AND r.end_ip_num),
located AS (SELECT ip, ip_num, country_code, country_name FROM ranked_ranges WHERE rn = 1)"""

WHOIS_CTE = """
wl AS (
  SELECT reply, line_no, string_split(line, '|') AS p FROM whois_lines
  WHERE len(string_split(line, '|')) >= 5 AND NOT starts_with(line, 'Error: ')),
wf AS (
  SELECT reply, line_no, trim(p[1]) AS a, trim(p[2]) AS ip, trim(p[3]) AS cc, trim(p[4]) AS al,
         trim(array_to_string(list_slice(p, 5, len(p)), '|')) AS nm FROM wl),
wr AS (
  SELECT ip,
         CASE WHEN regexp_full_match(a, '[0-9]+') THEN TRY_CAST(a AS BIGINT) END AS as_number,
         NULLIF(cc, '') AS country_code,
         CASE WHEN regexp_full_match(al, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(al AS DATE) END AS alloc_date,
         NULLIF(nm, '') AS as_name, reply, line_no FROM wf),
whois AS (
  SELECT ip, as_number, country_code, alloc_date, as_name FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY ip ORDER BY as_number NULLS LAST, reply, line_no) AS rn FROM wr)
  WHERE rn = 1)"""

ISP_MAP_CTE = """
asn1 AS (SELECT as_number, isp_id FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY as_number ORDER BY line_no) AS rn FROM isp_asn) WHERE rn = 1),
nm1 AS (SELECT isp_id, isp_name FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY isp_id ORDER BY line_no) AS rn FROM isp_names) WHERE rn = 1),
ispmap AS (SELECT asn1.as_number, asn1.isp_id, nm1.isp_name FROM asn1 LEFT JOIN nm1 USING (isp_id))"""

IP_ISP_CTE = """
ipisp AS (SELECT w.ip, w.as_number, w.country_code AS country_code_as, w.alloc_date, m.isp_id, m.isp_name
          FROM whois w JOIN ispmap m ON w.as_number = m.as_number)"""

ANALYSIS_CTE = """
fact AS (SELECT g.*, l.country_code, l.country_name, i.as_number, i.country_code_as, i.isp_id, i.isp_name
         FROM graded g JOIN located l USING (ip) JOIN ipisp i USING (ip)),
analysis AS (SELECT * FROM fact WHERE data_quality IS NULL OR data_quality = 0)"""

ANALYSIS_WITH = "WITH " + ",".join([GRADED_CTE, LOCATED_CTE, WHOIS_CTE, ISP_MAP_CTE, IP_ISP_CTE, ANALYSIS_CTE])

# Scaled integers: one unit is 1e-18; division rounds half away from zero, like Spark decimals.
_E18 = "CAST(1000000000000000000 AS HUGEINT)"


def _div_half_up(num: str, den: str) -> str:
    return (f"(CASE WHEN ({den}) = 0 THEN NULL ELSE sign({num}) * ((abs({num}) * 2 + ({den})) // (2 * ({den}))) END)")


_UP_RED = f"CASE WHEN upshapingrate IS NOT NULL AND upcapacity <> 0 THEN {_div_half_up(f'(CAST(upcapacity * 100 AS HUGEINT) - CAST(upshapingrate AS HUGEINT) * 100) * {_E18}', 'CAST(upcapacity * 100 AS HUGEINT)')} END"
_DOWN_RED = f"CASE WHEN downshapingrate IS NOT NULL AND downcapacity <> 0 THEN {_div_half_up(f'(CAST(downcapacity * 100 AS HUGEINT) - CAST(downshapingrate AS HUGEINT) * 100) * {_E18}', 'CAST(downcapacity * 100 AS HUGEINT)')} END"
_EITHER = ("CASE WHEN upshaper IS NOT NULL AND downshaper IS NOT NULL THEN "
           "CAST(upshaper OR downshaper AS INTEGER) END")


def _per_ip_scaled(source: str, keys: str = "") -> str:
    """Per-IP means as scaled integers over ``source`` rows, grouped by ip and ``keys``."""
    k = f", {keys}" if keys else ""
    return f"""
SELECT ip{k},
  {_div_half_up(f'SUM(CAST(upshaper AS INTEGER))::HUGEINT * {_E18}', 'COUNT(upshaper)')} AS up_shape_rate,
  {_div_half_up(f'SUM(CAST(downshaper AS INTEGER))::HUGEINT * {_E18}', 'COUNT(downshaper)')} AS down_shape_rate,
  {_div_half_up(f'SUM({_EITHER})::HUGEINT * {_E18}', f'COUNT({_EITHER})')} AS up_or_down_shape_rate,
  {_div_half_up(f'SUM({_UP_RED})', f'COUNT({_UP_RED})')} AS up_speed_reduction_rate,
  {_div_half_up(f'SUM({_DOWN_RED})', f'COUNT({_DOWN_RED})')} AS down_speed_reduction_rate,
  COUNT(*) AS number_tests, CAST(MIN(date_test) AS DATE) AS begin_date, CAST(MAX(date_test) AS DATE) AS end_date
FROM {source} GROUP BY ip{k}"""


_RATES = ["up_shape_rate", "down_shape_rate", "up_or_down_shape_rate", "up_speed_reduction_rate",
          "down_speed_reduction_rate"]


def _group_rates() -> str:
    out = []
    for r in _RATES:
        mean = _div_half_up(f"SUM({r})", f"COUNT({r})")
        to3 = _div_half_up(mean, "CAST(1000000000000000 AS HUGEINT)")
        out.append(f"CAST(CAST({to3} AS DECIMAL(38,0)) / 1000 AS DECIMAL(18,3)) AS {r}")
    return ",\n  ".join(out)


_GROUP_TAIL = ("COUNT(*) AS number_ip, CAST(SUM(number_tests) AS BIGINT) AS number_tests, "
               "MIN(begin_date) AS begin_date, MAX(end_date) AS end_date")

# ---------------------------------------------------------------- grading and per-IP means

GRADE_QUALITY_SQL = f"SELECT ip, date_test, archive, {GRADE_EXPR} AS data_quality FROM probe_tests"

MARK_REPEAT_TESTERS_SQL = f"""
SELECT ip, date_test, archive,
  CAST(CASE WHEN {_ABSURD} THEN 2 WHEN {_DOUBTFUL} THEN 1
       WHEN COUNT(*) OVER (PARTITION BY ip) >= 3 THEN 0 END AS INTEGER) AS data_quality
FROM probe_tests"""

PER_IP_MEANS_SQL = f"""
WITH {GRADED_CTE}
SELECT ip,
  AVG(CAST(upshaper AS DOUBLE)) AS up_shape_rate,
  AVG(CAST(downshaper AS DOUBLE)) AS down_shape_rate,
  AVG(CAST({_EITHER} AS DOUBLE)) AS up_or_down_shape_rate,
  AVG(CASE WHEN upshapingrate IS NOT NULL AND upcapacity <> 0
      THEN (CAST(upcapacity AS DOUBLE) - upshapingrate) / CAST(upcapacity AS DOUBLE) END) AS up_speed_reduction_rate,
  AVG(CASE WHEN downshapingrate IS NOT NULL AND downcapacity <> 0
      THEN (CAST(downcapacity AS DOUBLE) - downshapingrate) / CAST(downcapacity AS DOUBLE) END)
      AS down_speed_reduction_rate,
  COUNT(*) AS number_tests, CAST(MIN(date_test) AS DATE) AS begin_date, CAST(MAX(date_test) AS DATE) AS end_date
FROM graded WHERE data_quality IS NULL GROUP BY ip"""

# ---------------------------------------------------------------- location and ISP

LOCATE_COUNTRY_SQL = f"WITH {LOCATED_CTE} SELECT ip, ip_num, country_code, country_name FROM located"

PARSE_WHOIS_SQL = f"WITH {WHOIS_CTE} SELECT ip, as_number, country_code, alloc_date, as_name FROM whois"

ISP_MAP_SQL = f"WITH {ISP_MAP_CTE} SELECT as_number, isp_id, isp_name FROM ispmap"

ATTACH_ISP_SQL = f"""
WITH {WHOIS_CTE}, {ISP_MAP_CTE}, {IP_ISP_CTE}
SELECT t.ip, t.date_test, t.archive, i.as_number, i.country_code_as, i.alloc_date, i.isp_id, i.isp_name
FROM probe_tests t JOIN ipisp i USING (ip)"""

CITY_CTE = f"""
ipc AS (SELECT ip, {IP_NUM_EXPR} AS ip_num FROM (SELECT DISTINCT ip FROM probe_tests)),
ranked_blocks AS (
  SELECT ipc.ip, b.loc_id,
         ROW_NUMBER() OVER (PARTITION BY ipc.ip ORDER BY b.end_ip_num - b.begin_ip_num, b.begin_ip_num, b.loc_id) AS rn
  FROM ipc LEFT JOIN city_blocks b ON ipc.ip_num BETWEEN b.begin_ip_num AND b.end_ip_num),
city AS (SELECT r.ip, r.loc_id, l.city_name, l.region_code FROM ranked_blocks r
         LEFT JOIN city_locations l ON r.loc_id = l.loc_id WHERE r.rn = 1)"""

LOCATE_CITY_SQL = f"WITH {CITY_CTE} SELECT ip, loc_id FROM city"

ATTACH_CITY_SQL = f"WITH {CITY_CTE} SELECT ip, loc_id, city_name, region_code FROM city"

ATTACH_REGION_SQL = f"""
WITH {LOCATED_CTE}, {CITY_CTE},
names AS (SELECT country_code, region_code, MIN(region_name) AS region_name FROM region_names
          GROUP BY country_code, region_code)
SELECT l.ip, l.country_code, c.region_code, n.region_name
FROM located l JOIN city c USING (ip)
LEFT JOIN names n ON l.country_code = n.country_code AND c.region_code = n.region_code"""

# ---------------------------------------------------------------- reports

COUNTRY_SHAPING_REPORT_SQL = f"""
WITH {GRADED_CTE}, {LOCATED_CTE},
per_ip AS ({_per_ip_scaled("(SELECT * FROM graded WHERE data_quality IS NULL)")}),
names AS (SELECT country_code, MIN(country_name) AS country_name FROM located
          WHERE country_code IS NOT NULL GROUP BY country_code)
SELECT l.country_code, n.country_name,
  {_group_rates()},
  {_GROUP_TAIL}
FROM per_ip p JOIN located l USING (ip) LEFT JOIN names n ON l.country_code = n.country_code
GROUP BY l.country_code, n.country_name"""

ISP_SHAPING_REPORT_SQL = f"""
WITH {GRADED_CTE}, {WHOIS_CTE}, {ISP_MAP_CTE}, {IP_ISP_CTE},
rows_ AS (SELECT g.*, i.isp_id, i.isp_name, i.country_code_as FROM graded g JOIN ipisp i USING (ip)
          WHERE g.data_quality IS NULL AND CAST(g.date_test AS DATE) >= i.alloc_date),
per_ip AS ({_per_ip_scaled("rows_", "isp_id, isp_name, country_code_as")})
SELECT isp_id, MIN(isp_name) AS isp_name, country_code_as AS country_code,
  {_group_rates()},
  {_GROUP_TAIL}
FROM per_ip GROUP BY isp_id, country_code_as"""

_SLICES = """
slices AS (SELECT * FROM (VALUES ('all', 'good', 0, NULL), ('all', 'ungraded', 1, NULL), ('all', 'doubtful', 2, NULL),
  ('all', 'all', 3, NULL), ('6_months', 'good', 0, 6), ('6_months', 'ungraded', 1, 6), ('6_months', 'doubtful', 2, 6),
  ('6_months', 'all', 3, 6), ('3_months', 'good', 0, 3), ('3_months', 'ungraded', 1, 3), ('3_months', 'doubtful', 2, 3),
  ('3_months', 'all', 3, 3)) s(period, tier, tier_limit, months))"""
_RANK = "CASE WHEN data_quality IS NULL THEN 1 WHEN data_quality = 0 THEN 0 WHEN data_quality = 1 THEN 2 ELSE 3 END"
_IN_PERIOD = ("(s.months IS NULL OR g.date_test >= CASE s.months WHEN 6 THEN TIMESTAMP '2015-07-01 00:00:00' - "
              "INTERVAL 6 MONTH ELSE TIMESTAMP '2015-07-01 00:00:00' - INTERVAL 3 MONTH END)")

COUNTRY_REPORT_GRID_SQL = f"""
WITH {GRADED_CTE}, {LOCATED_CTE}, {_SLICES},
sliced AS (SELECT g.*, s.period, s.tier FROM graded g JOIN slices s ON {_RANK} <= s.tier_limit AND {_IN_PERIOD}),
per_ip AS ({_per_ip_scaled("sliced", "period, tier")}),
names AS (SELECT country_code, MIN(country_name) AS country_name FROM located
          WHERE country_code IS NOT NULL GROUP BY country_code)
SELECT p.period, p.tier, l.country_code, n.country_name,
  {_group_rates()},
  {_GROUP_TAIL}
FROM per_ip p JOIN located l USING (ip) LEFT JOIN names n ON l.country_code = n.country_code
GROUP BY p.period, p.tier, l.country_code, n.country_name"""

ISP_REPORT_GRID_SQL = f"""
WITH {GRADED_CTE}, {WHOIS_CTE}, {ISP_MAP_CTE}, {IP_ISP_CTE}, {_SLICES},
sliced AS (SELECT g.*, s.period, s.tier, i.isp_id, i.isp_name, i.country_code_as
           FROM graded g JOIN ipisp i USING (ip) JOIN slices s ON {_RANK} <= s.tier_limit AND {_IN_PERIOD}
           WHERE s.tier IN ('doubtful', 'all') OR CAST(g.date_test AS DATE) >= i.alloc_date),
per_ip AS ({_per_ip_scaled("sliced", "period, tier, isp_id, isp_name, country_code_as")})
SELECT period, tier, isp_id, MIN(isp_name) AS isp_name, country_code_as AS country_code,
  {_group_rates()},
  {_GROUP_TAIL}
FROM per_ip GROUP BY period, tier, isp_id, country_code_as"""

_PCT = ", ".join(f"CAST({r} * 100 AS DECIMAL(18,1)) AS {r}" for r in
                 ["up_or_down_shape_rate", "up_shape_rate", "down_shape_rate", "up_speed_reduction_rate",
                  "down_speed_reduction_rate"])

COUNTRY_REPORT_TABLE_SQL = f"""
SELECT country_code, country_name, {_PCT}, number_ip, number_tests FROM ({COUNTRY_SHAPING_REPORT_SQL})
WHERE number_ip > 50 AND number_tests > 100 AND country_code IS NOT NULL AND country_code <> 'A1'"""

ISP_REPORT_TABLE_SQL = f"""
SELECT isp_id, isp_name, country_code, {_PCT}, number_ip, number_tests FROM ({ISP_SHAPING_REPORT_SQL})
WHERE number_ip > 20 AND number_tests > 50 AND country_code IS NOT NULL AND country_code <> 'A1'"""

# ---------------------------------------------------------------- record lines and archives

RECORD_LINE_RE = (
    '"[0-9]+\\.[0-9]+\\.[0-9]+\\.[0-9]+","[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",'
    '"[a-zA-Z0-9-]+",(NULL|[0-9]+),(NULL|[0-9]*\\.[0-9]*),("TRUE"|"FALSE"|NULL),(NULL|[0-9]+),(NULL|[0-9]+),'
    '(NULL|[0-9]+),("TRUE"|"FALSE"|NULL),(NULL|[0-9]+),(NULL|[0-9]+),(NULL|[0-9]+),(NULL|[0-9]+),(NULL|[0-9]+),'
    '(NULL|[0-9]+\\.[0-9]+),(NULL|[0-9]+\\.[0-9]*)'
)
_VALID = f"regexp_full_match(line, '{RECORD_LINE_RE}')"

VALIDATE_RECORD_LINES_SQL = f"SELECT archive, line_no, {_VALID} AS valid FROM record_lines"

REJECTED_RECORD_LINES_SQL = f"SELECT archive, line_no, line FROM record_lines WHERE NOT {_VALID}"

PENDING_ARCHIVES_SQL = """
SELECT path FROM probe_archives WHERE path NOT IN (SELECT path FROM archive_ledger WHERE path IS NOT NULL)"""

# ---------------------------------------------------------------- profiles and reliability

TESTS_PER_DAY_SQL = f"{ANALYSIS_WITH} SELECT CAST(date_test AS DATE) AS day, COUNT(*) AS tests FROM analysis GROUP BY 1"

TESTS_PER_WEEK_SQL = (f"{ANALYSIS_WITH} SELECT CAST(date_trunc('week', CAST(date_test AS DATE)) AS DATE) AS week_start,"
                      " COUNT(*) AS tests FROM analysis GROUP BY 1")

OVERVIEW_SQL = f"""{ANALYSIS_WITH}
SELECT CAST(MIN(date_test) AS DATE) AS first_date, CAST(MAX(date_test) AS DATE) AS last_date,
  COUNT(*) AS number_tests,
  COUNT(DISTINCT ip) + MAX(CAST(ip IS NULL AS INTEGER)) AS number_ips,
  COUNT(DISTINCT country_code) + MAX(CAST(country_code IS NULL AS INTEGER)) AS number_countries,
  COUNT(DISTINCT isp_name) + MAX(CAST(isp_name IS NULL AS INTEGER)) AS number_isps,
  COUNT(DISTINCT server) + MAX(CAST(server IS NULL AS INTEGER)) AS number_servers
FROM analysis"""

SHAPING_CROSSTAB_SQL = f"""{ANALYSIS_WITH}
SELECT downshaper, upshaper, COUNT(*) AS tests, 100.0 * COUNT(*) / (SELECT COUNT(*) FROM analysis) AS percent
FROM analysis WHERE downshaper IS NOT NULL AND upshaper IS NOT NULL GROUP BY 1, 2"""

DAILY_SHAPING_RATES_SQL = f"""{ANALYSIS_WITH}
SELECT CAST(date_test AS DATE) AS day, AVG(CAST(upshaper AS DOUBLE)) AS up_rate,
  AVG(CAST(downshaper AS DOUBLE)) AS down_rate, COUNT(*) AS tests FROM analysis GROUP BY 1"""

KEEP_FREQUENT_IPS_SQL = f"{ANALYSIS_WITH} SELECT ip, COUNT(*) AS tests FROM analysis GROUP BY ip HAVING COUNT(*) >= 50"

_TF = """
per_ip AS (SELECT ip, COUNT(*) AS tests,
  COUNT(*) FILTER (WHERE upshaper OR downshaper) AS t,
  COUNT(*) FILTER (WHERE NOT (upshaper OR downshaper)) AS f
  FROM analysis GROUP BY ip HAVING COUNT(*) >= 50)"""

IP_ERROR_RATES_SQL = f"""{ANALYSIS_WITH}, {_TF}
SELECT ip, tests, t, f, CASE WHEN t + f > 0 THEN CAST(LEAST(t, f) AS DOUBLE) / (t + f) END AS error_rate FROM per_ip"""

ERROR_RATE_INTERVAL_SQL = f"""{ANALYSIS_WITH}, {_TF},
r AS (SELECT CAST(LEAST(t, f) AS DOUBLE) / (t + f) AS e FROM per_ip WHERE t + f > 0)
SELECT COUNT(*) AS n, AVG(e) AS mean,
  CASE WHEN COUNT(*) >= 2 THEN STDDEV_SAMP(e) END AS sd,
  CASE WHEN COUNT(*) >= 2 THEN AVG(e) - 1.959963984540054 * STDDEV_SAMP(e) / SQRT(COUNT(*)) END AS low,
  CASE WHEN COUNT(*) >= 2 THEN AVG(e) + 1.959963984540054 * STDDEV_SAMP(e) / SQRT(COUNT(*)) END AS high
FROM r"""

ERROR_RATE_HISTOGRAM_SQL = f"""{ANALYSIS_WITH}, {_TF},
b AS (SELECT GREATEST(1, CAST((LEAST(t, f) * 20 + t + f - 1) // (t + f) AS INTEGER)) AS bin FROM per_ip WHERE t + f > 0),
spine AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 11))
SELECT spine.bin, (spine.bin - 1) / 20.0 AS lower, spine.bin / 20.0 AS upper_edge,
  COUNT(b.bin) AS count FROM spine LEFT JOIN b USING (bin) GROUP BY spine.bin"""

_MAJ = """
adj AS (SELECT ip, CASE WHEN t = f THEN t + 1 ELSE t END AS t_adj, CASE WHEN t = f THEN f - 1 ELSE f END AS f_adj
        FROM per_ip WHERE t + f > 0),
maj AS (SELECT *, t_adj > f_adj AS majority FROM adj)"""

MAJORITY_VERDICTS_SQL = f"""{ANALYSIS_WITH}, {_TF}, {_MAJ}
SELECT ip, t_adj, f_adj, majority, COUNT(*) OVER (PARTITION BY majority) AS ips_with_verdict FROM maj"""

CONFUSION_MATRIX_SQL = f"""{ANALYSIS_WITH}, {_TF}, {_MAJ},
c AS (SELECT CAST(COALESCE(SUM(t_adj) FILTER (WHERE majority), 0) AS BIGINT) AS tp,
             CAST(COALESCE(SUM(f_adj) FILTER (WHERE majority), 0) AS BIGINT) AS fn,
             CAST(COALESCE(SUM(f_adj) FILTER (WHERE NOT majority), 0) AS BIGINT) AS tn,
             CAST(COALESCE(SUM(t_adj) FILTER (WHERE NOT majority), 0) AS BIGINT) AS fp FROM maj)
SELECT tp, fn, tn, fp, tp / (tp + fn + tn + fp)::DOUBLE AS tp_share, fn / (tp + fn + tn + fp)::DOUBLE AS fn_share,
  tn / (tp + fn + tn + fp)::DOUBLE AS tn_share, fp / (tp + fn + tn + fp)::DOUBLE AS fp_share,
  (fn - fp) / (tp + fn + tn + fp)::DOUBLE AS correction FROM c"""

CAPACITY_HISTOGRAM_SQL = f"""{ANALYSIS_WITH},
m AS (SELECT 'upcapacity' AS measure, 20000 AS upper, upcapacity AS x FROM analysis
      UNION ALL SELECT 'downcapacity', 120000, downcapacity FROM analysis),
b AS (SELECT measure, GREATEST(1, CAST(CEIL(x * 29 / upper) AS INTEGER)) AS bin FROM m WHERE x >= 0 AND x < upper),
spine AS (SELECT measure, upper, CAST(range AS INTEGER) AS bin
          FROM (VALUES ('upcapacity', 20000), ('downcapacity', 120000)) v(measure, upper), range(1, 30))
SELECT spine.measure, spine.bin, (spine.bin - 1) * spine.upper / 29.0 AS lower, spine.bin * spine.upper / 29.0 AS upper_edge,
  COUNT(b.bin) AS count FROM spine LEFT JOIN b ON spine.measure = b.measure AND spine.bin = b.bin
GROUP BY spine.measure, spine.bin, spine.upper"""

CAPACITY_CORRELATION_SQL = f"""{ANALYSIS_WITH}
SELECT COUNT(*) AS n,
  CASE WHEN STDDEV_SAMP(CAST(upcapacity AS DOUBLE)) > 0 AND STDDEV_SAMP(CAST(downcapacity AS DOUBLE)) > 0
       THEN CORR(CAST(upcapacity AS DOUBLE), CAST(downcapacity AS DOUBLE)) END AS r
FROM analysis WHERE upcapacity IS NOT NULL AND downcapacity IS NOT NULL"""

PEARSON_RESIDUALS_SQL = f"""{ANALYSIS_WITH},
b AS (SELECT downshaper, upshaper FROM analysis WHERE downshaper IS NOT NULL AND upshaper IS NOT NULL),
g AS (SELECT d.downshaper, u.upshaper FROM (SELECT DISTINCT downshaper FROM b) d, (SELECT DISTINCT upshaper FROM b) u),
o AS (SELECT g.downshaper, g.upshaper, COUNT(b.downshaper) AS observed FROM g LEFT JOIN b
      ON g.downshaper = b.downshaper AND g.upshaper = b.upshaper GROUP BY 1, 2),
e AS (SELECT *, (SUM(observed) OVER (PARTITION BY downshaper)) * (SUM(observed) OVER (PARTITION BY upshaper))
      / CAST(SUM(observed) OVER () AS DOUBLE) AS expected FROM o)
SELECT downshaper, upshaper, observed, expected, (observed - expected) / SQRT(expected) AS residual FROM e"""

DISTRIBUTION_SUMMARY_SQL = f"""{ANALYSIS_WITH},
m AS (SELECT 'up_burst' AS measure, (minupburstsize + maxupburstsize) / 2.0 AS v FROM analysis
      UNION ALL SELECT 'down_burst', (mindownburstsize + maxdownburstsize) / 2.0 FROM analysis
      UNION ALL SELECT 'upcapacity', CAST(upcapacity AS DOUBLE) FROM analysis
      UNION ALL SELECT 'downcapacity', CAST(downcapacity AS DOUBLE) FROM analysis),
s AS (SELECT measure, COUNT(v) AS n, AVG(v) AS mean, quantile_cont(v, 0.5) AS median,
      quantile_cont(v, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]) AS deciles
      FROM m WHERE v IS NOT NULL GROUP BY measure),
spine AS (SELECT * FROM (VALUES ('up_burst'), ('down_burst'), ('upcapacity'), ('downcapacity')) v(measure))
SELECT spine.measure, COALESCE(s.n, 0) AS n, s.mean, s.median, s.deciles FROM spine LEFT JOIN s USING (measure)"""

CAPACITY_BY_COUNTRY_SQL = f"""{ANALYSIS_WITH}
SELECT country_code, quantile_cont(CAST(upcapacity AS DOUBLE), 0.5) AS median_up,
  quantile_cont(CAST(downcapacity AS DOUBLE), 0.5) AS median_down,
  COUNT(DISTINCT ip) AS number_ip, COUNT(*) AS number_tests
FROM analysis WHERE country_code IS NOT NULL AND country_code NOT IN ('A1', 'A2')
GROUP BY country_code HAVING COUNT(DISTINCT ip) > 50 AND COUNT(*) > 100"""

ECDF_CAPACITY_SQL = f"""{ANALYSIS_WITH},
m AS (SELECT 'up' AS direction, upcapacity AS value FROM analysis WHERE upcapacity IS NOT NULL
      UNION ALL SELECT 'down', downcapacity FROM analysis WHERE downcapacity IS NOT NULL),
c AS (SELECT direction, value, COUNT(*) AS k FROM m GROUP BY 1, 2)
SELECT direction, value, CAST(SUM(k) OVER (PARTITION BY direction ORDER BY value) AS BIGINT) AS cum_count,
  SUM(k) OVER (PARTITION BY direction ORDER BY value) / CAST(SUM(k) OVER (PARTITION BY direction) AS DOUBLE) AS fraction
FROM c"""

TRIMMED_MEAN_SQL = f"""{ANALYSIS_WITH},
m AS (SELECT 'up_burst' AS measure, (minupburstsize + maxupburstsize) / 2.0 AS v FROM analysis
      UNION ALL SELECT 'down_burst', (mindownburstsize + maxdownburstsize) / 2.0 FROM analysis
      UNION ALL SELECT 'upcapacity', CAST(upcapacity AS DOUBLE) FROM analysis
      UNION ALL SELECT 'downcapacity', CAST(downcapacity AS DOUBLE) FROM analysis),
r AS (SELECT measure, v, ROW_NUMBER() OVER (PARTITION BY measure ORDER BY v) AS k,
      COUNT(*) OVER (PARTITION BY measure) AS n FROM m WHERE v IS NOT NULL),
t AS (SELECT measure, MAX(n) AS n, AVG(v) FILTER (WHERE k > FLOOR(0.2 * n) AND k <= n - FLOOR(0.2 * n)) AS trimmed_mean
      FROM r GROUP BY measure),
spine AS (SELECT * FROM (VALUES ('up_burst'), ('down_burst'), ('upcapacity'), ('downcapacity')) v(measure))
SELECT spine.measure, COALESCE(t.n, 0) AS n, t.trimmed_mean FROM spine LEFT JOIN t USING (measure)"""

CALENDAR_GRID_SQL = f"""{ANALYSIS_WITH},
d AS (SELECT CAST(date_test AS DATE) AS day, COUNT(*) AS tests FROM analysis GROUP BY 1),
span AS (SELECT MIN(year(day)) AS y0, MAX(year(day)) AS y1 FROM d),
days AS (SELECT CAST(g.generate_series AS DATE) AS day FROM span,
         generate_series(make_date(y0, 1, 1), make_date(y1, 12, 31), INTERVAL 1 DAY) g)
SELECT days.day, d.tests AS value, CAST(dayofweek(days.day) AS INTEGER) AS weekday,
  CAST(strftime(days.day, '%U') AS INTEGER) + 1 AS week, CAST(year(days.day) AS INTEGER) AS year,
  CAST(month(days.day) AS INTEGER) AS month, CAST(dayofyear(days.day) AS INTEGER) AS day_of_year
FROM days LEFT JOIN d USING (day)"""

MONTHLY_COUNTRY_SHAPING_SQL = f"""
WITH {GRADED_CTE}, {LOCATED_CTE},
monthly AS (SELECT *, CAST(date_trunc('month', date_test) AS DATE) AS month FROM graded WHERE data_quality IS NULL),
per_ip AS ({_per_ip_scaled("monthly", "month")})
SELECT month, country_code,
  {_group_rates()},
  COUNT(*) AS number_ip, CAST(SUM(number_tests) AS BIGINT) AS number_tests
FROM per_ip JOIN located USING (ip) GROUP BY month, country_code"""

CAPACITY_BY_ISP_SQL = f"""{ANALYSIS_WITH}
SELECT isp_id, MIN(isp_name) AS isp_name, country_code_as AS country_code,
  quantile_cont(CAST(upcapacity AS DOUBLE), 0.5) AS median_up, quantile_cont(CAST(downcapacity AS DOUBLE), 0.5) AS median_down,
  COUNT(DISTINCT ip) AS number_ip, COUNT(*) AS number_tests
FROM analysis GROUP BY isp_id, country_code_as"""

ANALYSIS_COVERAGE_SQL = f"""
WITH {GRADED_CTE}, {LOCATED_CTE}, {WHOIS_CTE},
fates AS (
  SELECT l.country_code, g.upshaper OR g.downshaper AS shaped,
    CASE WHEN g.data_quality = 2 THEN 'absurd' WHEN g.data_quality = 1 THEN 'doubtful' WHEN w.as_number IS NULL THEN 'no_as'
         WHEN w.as_number NOT IN (SELECT as_number FROM isp_asn WHERE as_number IS NOT NULL) THEN 'no_isp' ELSE 'analysed' END AS fate
  FROM graded g LEFT JOIN located l USING (ip) LEFT JOIN whois w USING (ip))
SELECT country_code, COUNT(*) AS tests, COUNT(*) FILTER (fate = 'absurd') AS absurd, COUNT(*) FILTER (fate = 'doubtful') AS doubtful,
  COUNT(*) FILTER (fate = 'no_as') AS no_as, COUNT(*) FILTER (fate = 'no_isp') AS no_isp, COUNT(*) FILTER (fate = 'analysed') AS analysed,
  AVG(shaped::INT) FILTER (fate = 'analysed') AS analysed_rate, AVG(shaped::INT) FILTER (fate IN ('no_as', 'no_isp')) AS unmapped_rate
FROM fates GROUP BY country_code"""

UNMAPPED_AS_NUMBERS_SQL = f"""
WITH {WHOIS_CTE}, {ISP_MAP_CTE}
SELECT w.as_number, m.isp_id,
  COALESCE(list_sort(list(DISTINCT w.as_name) FILTER (w.as_name IS NOT NULL)), []) AS as_names,
  COALESCE(list_sort(list(DISTINCT w.country_code) FILTER (w.country_code IS NOT NULL)), []) AS country_codes,
  COUNT(DISTINCT t.ip) AS number_ip, COUNT(*) AS number_tests
FROM probe_tests t JOIN whois w USING (ip) LEFT JOIN ispmap m USING (as_number)
WHERE w.as_number IS NOT NULL AND m.isp_name IS NULL
GROUP BY w.as_number, m.isp_id ORDER BY number_tests DESC, w.as_number"""

CHECK_IP_COUNTRIES_SQL = f"""
WITH {LOCATED_CTE}, {CITY_CTE}, {WHOIS_CTE},
tested AS (SELECT ip, COUNT(*) AS number_tests FROM probe_tests GROUP BY ip),
codes AS (SELECT t.ip, l.country_code AS r, p.country_code AS c, w.country_code AS a, t.number_tests
  FROM tested t JOIN located l USING (ip) JOIN city USING (ip) LEFT JOIN city_locations p ON p.loc_id = city.loc_id
  LEFT JOIN whois w ON w.ip = t.ip)
SELECT ip, r AS range_country, c AS city_country, a AS as_country,
  CASE WHEN r <> c OR r <> a OR c <> a THEN FALSE WHEN r = c OR r = a OR c = a THEN TRUE END AS agree, number_tests
FROM codes"""

_RECORD = ", ".join(RECORD_COLUMNS)
DISTINCT_TESTS_SQL = f"SELECT {_RECORD}, MIN(archive) AS archive FROM probe_tests GROUP BY {_RECORD}"

DETECTOR_RELIABILITY_SQL = f"""{ANALYSIS_WITH},
often AS (SELECT ip FROM analysis GROUP BY ip HAVING COUNT(*) >= 50),
flags AS (SELECT ip, 'up' AS direction, upshaper AS shaper FROM analysis UNION ALL SELECT ip, 'down', downshaper FROM analysis),
per_ip AS (SELECT direction, COUNT(*) FILTER (WHERE shaper) AS t, COUNT(*) FILTER (WHERE NOT shaper) AS f
  FROM flags JOIN often USING (ip) WHERE shaper IS NOT NULL GROUP BY direction, ip),
rates AS (SELECT direction, COUNT(*) AS ips, AVG(least(t, f) / (t + f)) AS m, stddev_samp(least(t, f) / (t + f)) AS sd
  FROM per_ip GROUP BY direction),
moved AS (SELECT direction, CASE WHEN t = f THEN t + 1 ELSE t END AS t, CASE WHEN t = f THEN f - 1 ELSE f END AS f FROM per_ip),
cells AS (SELECT direction, COUNT(*) FILTER (WHERE t > f) AS shaped_ips,
  CAST(COALESCE(SUM(t) FILTER (WHERE t > f), 0) AS BIGINT) AS tp, CAST(COALESCE(SUM(f) FILTER (WHERE t > f), 0) AS BIGINT) AS fn,
  CAST(COALESCE(SUM(t) FILTER (WHERE t <= f), 0) AS BIGINT) AS fp, CAST(COALESCE(SUM(f) FILTER (WHERE t <= f), 0) AS BIGINT) AS tn
  FROM moved GROUP BY direction)
SELECT d.direction, COALESCE(ips, 0) AS ips, m AS mean_error, m - 1.959963984540054 * sd / sqrt(ips) AS low,
  m + 1.959963984540054 * sd / sqrt(ips) AS high, COALESCE(shaped_ips, 0) AS shaped_ips, COALESCE(tp, 0) AS tp, COALESCE(fn, 0) AS fn,
  COALESCE(fp, 0) AS fp, COALESCE(tn, 0) AS tn, (fn - fp) / (tp + fn + fp + tn) AS correction
FROM (VALUES ('up'), ('down')) d(direction) LEFT JOIN rates USING (direction) LEFT JOIN cells USING (direction)"""

# Jobs with reference SQL, by job name.
ORACLE_SQL = {
    "grade_quality": GRADE_QUALITY_SQL,
    "mark_repeat_testers": MARK_REPEAT_TESTERS_SQL,
    "per_ip_means": PER_IP_MEANS_SQL,
    "locate_country": LOCATE_COUNTRY_SQL,
    "parse_whois": PARSE_WHOIS_SQL,
    "isp_map": ISP_MAP_SQL,
    "attach_isp": ATTACH_ISP_SQL,
    "locate_city": LOCATE_CITY_SQL,
    "attach_city": ATTACH_CITY_SQL,
    "attach_region": ATTACH_REGION_SQL,
    "country_shaping_report": COUNTRY_SHAPING_REPORT_SQL,
    "isp_shaping_report": ISP_SHAPING_REPORT_SQL,
    "country_report_grid": COUNTRY_REPORT_GRID_SQL,
    "isp_report_grid": ISP_REPORT_GRID_SQL,
    "country_report_table": COUNTRY_REPORT_TABLE_SQL,
    "isp_report_table": ISP_REPORT_TABLE_SQL,
    "validate_record_lines": VALIDATE_RECORD_LINES_SQL,
    "rejected_record_lines": REJECTED_RECORD_LINES_SQL,
    "pending_archives": PENDING_ARCHIVES_SQL,
    "tests_per_day": TESTS_PER_DAY_SQL,
    "tests_per_week": TESTS_PER_WEEK_SQL,
    "overview": OVERVIEW_SQL,
    "shaping_crosstab": SHAPING_CROSSTAB_SQL,
    "daily_shaping_rates": DAILY_SHAPING_RATES_SQL,
    "keep_frequent_ips": KEEP_FREQUENT_IPS_SQL,
    "ip_error_rates": IP_ERROR_RATES_SQL,
    "error_rate_interval": ERROR_RATE_INTERVAL_SQL,
    "error_rate_histogram": ERROR_RATE_HISTOGRAM_SQL,
    "majority_verdicts": MAJORITY_VERDICTS_SQL,
    "confusion_matrix": CONFUSION_MATRIX_SQL,
    "capacity_histogram": CAPACITY_HISTOGRAM_SQL,
    "capacity_correlation": CAPACITY_CORRELATION_SQL,
    "pearson_residuals": PEARSON_RESIDUALS_SQL,
    "distribution_summary": DISTRIBUTION_SUMMARY_SQL,
    "capacity_by_country": CAPACITY_BY_COUNTRY_SQL,
    "ecdf_capacity": ECDF_CAPACITY_SQL,
    "trimmed_mean": TRIMMED_MEAN_SQL,
    "calendar_grid": CALENDAR_GRID_SQL,
    "monthly_country_shaping": MONTHLY_COUNTRY_SHAPING_SQL,
    "capacity_by_isp": CAPACITY_BY_ISP_SQL,
    "check_ip_countries": CHECK_IP_COUNTRIES_SQL,
    "deduplicate_history": DISTINCT_TESTS_SQL,
    "detector_reliability": DETECTOR_RELIABILITY_SQL,
    "analysis_coverage": ANALYSIS_COVERAGE_SQL,
    "unmapped_as_numbers": UNMAPPED_AS_NUMBERS_SQL,
}
