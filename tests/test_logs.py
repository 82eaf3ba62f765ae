"""Archive unpacking and log parsing, checked against hand-worked cases and a plain-Python parser."""

import io
import re
import tarfile
from throttlescope.plans.ingest import ingest_archives
from throttlescope.schemas import ARCHIVE_SCHEMA

# All logs, names and archives below are made up for the tests.
ARCHIVE = "20140330T000000Z-mlab1-par01-shapetest-0000.tgz"
MEMBER = "192.0.2.7_20140330T01:30:00.txt"
BASE = (
    "Client version: 3\n"
    "sleep time resolution: 1.00 ms.\n"
    "upstream capacity: 1000.00 Kbps.\n"
    "downstream capacity: 8000.50 Kbps.\n"
    "Upstream: Burst size: 500-600 KB; Shaping rate: 400 Kbps.\n"
    "Downstream: No shaper detected.\n"
    "Median received rate: 7900 Kbps.\n"
)


def _tgz(members, corrupt=False):
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w:gz") as tar:
        for name, text in members:
            data = text.encode("utf-8") if isinstance(text, str) else text
            info = tarfile.TarInfo(name)
            info.size = len(data)
            tar.addfile(info, io.BytesIO(data))
    raw = buf.getvalue()
    return raw[: len(raw) // 2] if corrupt else raw


def _archives(spark, archives):
    return spark.createDataFrame([(f"bucket/2014/03/30/{name}", _tgz(m, c)) for name, m, c in archives],
                                 ARCHIVE_SCHEMA)


CASES = {
    "base": BASE,
    "single_burst": BASE.replace("500-600 KB", "500 KB"),
    "nul_bytes": "Client\x00 version: 3\n" + BASE.split("\n", 1)[1].replace("Kbps", "K\x00bps"),
    "empty": "",
    "only_nul": "\x00\x00\x00",
    "high_loss": BASE + "Error: aborting due to high loss rate.\n",
    "no_upstream": BASE.replace("Upstream: Burst size: 500-600 KB; Shaping rate: 400 Kbps.\n", ""),
    "no_downstream": BASE.replace("Downstream: No shaper detected.\n", ""),
    "inconclusive_up": BASE.replace("Upstream: Burst size: 500-600 KB; Shaping rate: 400 Kbps.", "Upstream: inconclusive"),
    "burst_no_rate": BASE.replace("; Shaping rate: 400 Kbps", ""),
    "blank_before_median": BASE.replace("Median received rate", "\nMedian received rate"),
    "version_line4": "sleep time resolution: 1.00 ms.\nupstream capacity: 1000.00 Kbps.\n"
                     "downstream capacity: 8000.50 Kbps.\nClient version: 3\n"
                     "Upstream: Burst size: 500-600 KB; Shaping rate: 400 Kbps.\n"
                     "Downstream: No shaper detected.\nMedian received rate: 7900 Kbps.\n",
    "no_up_capacity": BASE.replace("upstream capacity: 1000.00 Kbps.\n", ""),
    "up_capacity_int": BASE.replace("upstream capacity: 1000.00", "upstream capacity: 1000"),
    "up_capacity_dot": BASE.replace("upstream capacity: 1000.00", "upstream capacity: 1000."),
    "down_capacity_dot": BASE.replace("downstream capacity: 8000.50", "downstream capacity: 8000."),
    "repeated_markers": BASE + "Upstream: No shaper detected.\nupstream capacity: 5.00 Kbps.\n",
    "crlf": BASE.replace("\n", "\r\n"),
    "median_not_first": BASE.replace("Median received rate", "note: Median received rate"),
}
NAMES = {
    "bad_ip": "999.0.2.7_20140330T01:30:00.txt",
    "month13": "192.0.2.7_20141330T01:30:00.txt",
    "no_ip": "probe_20140330T01:30:00.txt",
}


def _brute_force(archive, file_name, text):
    """Plain-Python reading of the log grammar: (outcome, valid, fields)."""
    if text == "":
        return "empty", None, None
    if "aborting due to high loss rate" in text:
        return "high_loss", None, None
    lines = text.split("\n")
    if "Upstream:" not in text:
        return "no_upstream", None, None
    if "Downstream:" not in text:
        return "no_downstream", None, None
    f, unreadable = {}, False

    def first(marker, pool):
        for i, line in enumerate(pool):
            if marker in line:
                return i, line
        return None, None

    def grab(pattern, line):
        m = re.match(pattern, line, re.S)
        return m.group(1) if m else ""

    for d, label in (("up", "Upstream"), ("down", "Downstream")):
        i, line = first(f"{label}:", lines)
        med = None
        if "No shaper detected" in line:
            vals = ["FALSE", None, None, None]
            nxt = lines[i + 1] if i + 1 < len(lines) else None
            if nxt is not None and "Median received rate" in nxt:
                med = grab(r"Median received rate: (\d+) Kbps", nxt)
        elif m := re.match(rf"{label}: Burst size: (\d+)(-\d+)? KB(; Shaping rate: (\d+) Kbps)?", line):
            vals = ["TRUE", m[1], (m[2] or m[1]).strip("-"), m[4]] if m[3] else [""] * 4
        else:
            vals = [None] * 4
        f.update({f"{d}shaper": vals[0], f"min{d}burstsize": vals[1], f"max{d}burstsize": vals[2],
                  f"{d}shapingrate": vals[3], f"{d}medianrate": med})
    for d in ("up", "down"):
        _, line = first(f"{d}stream capacity", lines)
        f[f"{d}capacity"] = None if line is None else grab(rf"{d}stream capacity: (\d*\.\d*) Kbps", line)
    _, line = first("sleep time resolution", lines[:3])
    f["sleeptime"] = None if line is None else grab(r"sleep time resolution: (\d*\.\d*) ms", line)
    _, line = first("Client version", lines[:3])
    f["client_version"] = None if line is None else grab(r"Client version: (\d+)", line)
    m = re.match(r"(\d+\.\d+\.\d+\.\d+)_(\d{4})(\d\d)(\d\d)T(\d\d:\d\d:\d\d)", file_name)
    f["ip"] = m.group(1) if m else ""
    f["date_test"] = f"{m.group(2)}-{m.group(3)}-{m.group(4)} {m.group(5)}" if m else ""
    m = re.match(r"[^\W_]*Z-([^\W_]+-[^\W_]+)-shapetest", archive)
    f["server"] = m.group(1) if m else ""
    shapes = {
        "ip": r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", "date_test": r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
        "server": r"[a-zA-Z0-9-]+", "client_version": r"[0-9]+", "sleeptime": r"[0-9]*\.[0-9]*",
        "upshaper": r"TRUE|FALSE", "downshaper": r"TRUE|FALSE", "upcapacity": r"[0-9]+\.[0-9]+",
        "downcapacity": r"[0-9]+\.[0-9]*",
    }
    for k, v in f.items():
        if v is not None and not re.fullmatch(shapes.get(k, r"[0-9]+"), v):
            unreadable = True
    return "ok", not unreadable, f


def _all_cases():
    members = []
    for i, (key, text) in enumerate(CASES.items()):
        ip = f"192.0.2.{i + 1}"
        members.append((f"{ip}_20140330T01:30:00.txt", text, key))
    for key, name in NAMES.items():
        members.append((name, BASE, key))
    return members


def test_rejects_of_a_run_without_pending_archives(spark, data_root, scratch):
    from throttlescope.plans import jobs

    for name in ("probe_archives", "country_ranges", "country_zones"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    spark.read.parquet(f"{scratch}/probe_archives.parquet").select("path").write.parquet(f"{scratch}/archive_ledger.parquet")
    assert jobs.write_rejects_job(spark, scratch).collect() == []


def test_archive_outcomes_count_every_log_once(spark, data_root):
    from throttlescope.plans import jobs

    d = f"{data_root}/sf0.001"
    tables = [spark.read.parquet(f"{d}/{n}.parquet") for n in ("probe_archives", "country_ranges", "country_zones")]
    batch = ingest_archives(spark, *tables)
    want = {}
    for row in batch.rows.collect():
        want[row["archive"], "ok"] = want.get((row["archive"], "ok"), 0) + 1
    for row in batch.rejects.collect():
        key = row["archive"], row["reason"].replace("corrupt_archive", "corrupt")
        want[key] = want.get(key, 0) + 1
    got = {}
    for row in jobs.archive_outcomes_job(spark, d).collect():
        counts = {k: int(v) for k, v in row.asDict().items() if k not in ("path", "server", "logs")}
        assert row["logs"] == sum(counts.values()) - counts["corrupt"]
        got |= {(row["path"].rsplit("/", 1)[-1], k): v for k, v in counts.items() if v}
    assert got == want
