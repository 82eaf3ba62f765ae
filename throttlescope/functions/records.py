"""The 17-field probe record: its line grammar and typed conversion.

A record line is ``"ip","yyyy-MM-dd HH:mm:ss","server",version,sleep,"FLAG",...``
with bare ``NULL`` for nulls.  The grammar is lexical: impossible dates, octets
and oversized numbers pass it and are caught when the fields are converted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import RECORD_FIELDS, RECORD_SCHEMA

# Field patterns of the record grammar, in field order.
_NUM = r"(NULL|[0-9]+)"
_FLAG = r"(\"TRUE\"|\"FALSE\"|NULL)"
FIELD_PATTERNS = [
    r"\"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+\"",                    # ip
    r"\"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\"",  # date_test
    r"\"[a-zA-Z0-9-]+\"",                                        # server
    _NUM,                                                        # client_version
    r"(NULL|[0-9]*\.[0-9]*)",                                    # sleeptime
    _FLAG, _NUM, _NUM, _NUM,                                     # upload verdict
    _FLAG, _NUM, _NUM, _NUM,                                     # download verdict
    _NUM, _NUM,                                                  # median rates
    r"(NULL|[0-9]+\.[0-9]+)",                                    # upcapacity
    r"(NULL|[0-9]+\.[0-9]*)",                                    # downcapacity
]
# The whole line, nothing before or after (``\z``: a trailing carriage return fails).
RECORD_LINE_PATTERN = "^" + ",".join(FIELD_PATTERNS) + r"\z"

# Unquoted text of each field, as produced by the log parser (NULL is a SQL null).
TEXT_FIELD_PATTERNS = [
    r"^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+\z",
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z",
    r"^[a-zA-Z0-9-]+\z",
    r"^[0-9]+\z",
    r"^[0-9]*\.[0-9]*\z",
    r"^(TRUE|FALSE)\z", r"^[0-9]+\z", r"^[0-9]+\z", r"^[0-9]+\z",
    r"^(TRUE|FALSE)\z", r"^[0-9]+\z", r"^[0-9]+\z", r"^[0-9]+\z",
    r"^[0-9]+\z", r"^[0-9]+\z",
    r"^[0-9]+\.[0-9]+\z",
    r"^[0-9]+\.[0-9]*\z",
]
FIELD_NAMES = [name for name, _ in RECORD_FIELDS]

# Typed record schema with a column that receives lines whose fields do not all convert.
BAD_VALUE_COLUMN = "__unconverted"
TYPED_RECORD_DDL = T.StructType(RECORD_SCHEMA.fields + [T.StructField(BAD_VALUE_COLUMN, T.StringType())]).simpleString()
CSV_OPTIONS = {
    "nullValue": "NULL",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": BAD_VALUE_COLUMN,
}
_QUOTED = {"ip", "date_test", "server", "upshaper", "downshaper"}


def is_valid_record_line(line: Column | str) -> Column:
    line = F.col(line) if isinstance(line, str) else line
    return F.coalesce(line.rlike(RECORD_LINE_PATTERN), F.lit(False))


def record_line(texts: dict[str, Column]) -> Column:
    """The record line of 17 field texts: strings and flags quoted, NULL for nulls."""
    parts = []
    for name in FIELD_NAMES:
        t = texts[name]
        value = F.concat(F.lit('"'), t, F.lit('"')) if name in _QUOTED else t
        parts.append(F.coalesce(value, F.lit("NULL")))
    return F.concat_ws(",", *parts)


def typed_record_columns(line: Column | str) -> tuple[list[Column], Column]:
    """Typed fields of a grammar-valid record line, and whether every field converted.

    Spark's CSV parser converts all fields in one pass; a field that does not convert
    (month 13, an 11-digit version, a sleep time beyond ``decimal(4,2)``) is NULL and
    marks the line, which makes the record a ``bad_value``.
    """
    line = F.col(line) if isinstance(line, str) else line
    rec = F.from_csv(line, TYPED_RECORD_DDL, CSV_OPTIONS)
    return [rec[name].alias(name) for name in FIELD_NAMES], rec[BAD_VALUE_COLUMN].isNull()
