"""Secret scans over every version of a text, with a ledger of what has been scanned already.

A version's content address is the SHA-256 of its text. The ledger holds a row for each pair of content and rule set that was
scanned, with the findings. A scan reads only contents the ledger lacks, each once however many paths
hold it, and joins the findings back to all paths. Everything is Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.sizing import materialize
from ..sources.fs import exists
from .frames import column, without

#: Kinds in the order of the report, with pattern, the group whose length counts, and the least length.
RULES = [
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
    ("pem", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+", 0, 64),
]
BASE_KINDS = ("assign", "access", "hex")
#: Names the rules above in the ledger; another name has every content scanned anew.
RULE_VERSION = "1"
#: A text without a match of this has no finding, so that most texts are read once.
HINT = r"(?i:passw(?:or)?d|secret|token|api_?key)|AKIA[A-Z0-9]{14}|[0-9a-f]{16}|-----BEGIN "
SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"


def found_spans(text: Column, rank: int) -> Column:
    """The spans of one rule: matches are taken leftmost first and do not overlap; those too short are left out afterwards.

    The text between the matches and the matches themselves give the positions, counted in characters.
    """
    kind, pattern, group, least = RULES[rank]
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.zip_with(F.split(text, pattern, -1), hits, lambda gap, hit: F.struct(F.length(gap).alias("gap"), hit.alias("hit")))
    if group:
        parts = F.zip_with(parts, F.regexp_extract_all(text, F.lit(pattern), F.lit(group)),
                           lambda part, value: F.struct(part["gap"].alias("gap"), part["hit"].alias("hit"), F.length(value).alias("size")))
    else:
        parts = F.transform(parts, lambda part: F.struct(part["gap"].alias("gap"), part["hit"].alias("hit"), F.length(part["hit"]).alias("size")))
    empty = F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as {SPANS})").alias("spans"))
    step = lambda done, part: F.struct(
        (done["at"] + part["gap"] + F.length(part["hit"])).alias("at"),
        F.when(part["size"] >= least, F.concat(done["spans"], F.array(F.struct(
            (done["at"] + part["gap"]).alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), (done["at"] + part["gap"] + F.length(part["hit"])).alias("end")))))
        .otherwise(done["spans"]).alias("spans"))
    return F.aggregate(F.filter(parts, lambda part: part["hit"].isNotNull()), empty, step, lambda done: done["spans"])


def scan(contents: DataFrame) -> DataFrame:
    """Findings of every content (``blob``, ``text``) under the current rules."""
    return contents.select("blob", F.lit(RULE_VERSION).alias("rules"), F.sort_array(F.concat(*(found_spans(F.col("text"), i) for i in range(len(RULES))))).alias("spans"))


def scan_versions(versions: DataFrame, ledger: DataFrame | None = None, text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Scans the versions whose content the ledger lacks.

    Returns the versions with ``blob`` and ``spans`` in place of their text, and the ledger's new rows (``blob``, ``rules``,
    ``spans``) to append. A null text counts as an empty one; repeated rows stay; columns named as the new ones are replaced.
    """
    body = F.coalesce(column(text), F.lit(""))
    addressed = versions.select(*(column(c) for c in without(versions, [text, "blob", "spans"])), F.sha2(body, 256).alias("blob"))
    contents = versions.select(F.sha2(body, 256).alias("blob"), body.alias("text")).where(F.col("text").rlike(HINT))
    if ledger is not None:
        seen = ledger.where(F.col("rules") == RULE_VERSION).select("blob")
        contents = contents.join(seen, "blob", "left_anti")
    found = materialize(scan(contents.dropDuplicates(["blob"])))
    scanned = addressed.select("blob").distinct() if ledger is None else addressed.select("blob").distinct().join(seen, "blob", "left_anti")
    nothing = F.expr(f"cast(array() as {SPANS})")
    new = scanned.join(found, "blob", "left").select("blob", F.lit(RULE_VERSION).alias("rules"), F.coalesce("spans", nothing).alias("spans"))
    known = found if ledger is None else found.unionByName(ledger.where(F.col("rules") == RULE_VERSION).select("blob", "rules", "spans"))
    with_findings = known.where(F.size("spans") > 0).select("blob", "spans")
    return addressed.join(with_findings, "blob", "left").withColumn("spans", F.coalesce("spans", nothing)), new


def scan_with_ledger(versions: DataFrame, path: str, text: str = "text") -> DataFrame:
    """As ``scan_versions``, with a ledger that is kept as Parquet under ``path`` from run to run.

    A first run starts the ledger; each further one scans only what it lacks. A run that stops leaves its contents to the next one, and two runs at a time
    may both enter a content, which counts once.
    """
    spark = versions.sparkSession
    ledger = spark.read.schema(f"blob string, rules string, spans {SPANS}").parquet(path).dropDuplicates(["blob", "rules"]) if exists(spark, path) else None
    found, new = scan_versions(versions, ledger, text)
    new.write.mode("append").parquet(path)
    return found
