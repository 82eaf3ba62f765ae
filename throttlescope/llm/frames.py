"""Shared plumbing of the text operators: Arrow functions over a text column, and texts in pieces."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ship_package

#: Bytes of text that a task's function gets at once; longer texts come alone.
SLICE_BYTES = 4 << 20


def column(name: str):
    """The column of exactly this name, dots included."""
    return F.col("`" + name.replace("`", "``") + "`")


def without(df: DataFrame, names: list[str]) -> list[str]:
    """The columns of ``df`` but those named (letter case aside, as Spark resolves names)."""
    gone = {n.lower() for n in names}
    return [c for c in df.columns if c.lower() not in gone]


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def slices(batch: pa.RecordBatch, text: pa.Array) -> Iterator[pa.RecordBatch]:
    """Cuts a batch into runs of rows with at most about ``SLICE_BYTES`` of text, or list items."""
    measure = pc.list_value_length if pa.types.is_list(text.type) else pc.binary_length
    sizes = pc.fill_null(measure(text), 0).to_numpy(zero_copy_only=False)
    at = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > SLICE_BYTES:
            yield batch.slice(at, i - at)
            at, total = i, 0
        total += int(size)
    if at < batch.num_rows:
        yield batch.slice(at)


def map_text(df: DataFrame, text: str, new: str, make: Callable[[], Callable[[pa.Array], list]], keep_text: bool = False) -> DataFrame:
    """Adds columns that are computed from the text column alone.

    ``new`` is the schema of the added columns; they replace columns of the same name. ``make`` builds,
    once per task, the function from an Arrow array of texts to the arrays of the new columns.
    The text column itself goes unless ``keep_text``, which spares sending it back from Python.
    """
    ship_package(df.sparkSession)
    fields = T._parse_datatype_string(new).fields
    others = without(df, [f.name for f in fields] + [text] * (not keep_text))
    packed = df.select(F.struct(F.lit(0).alias("_"), *(column(c).alias(f"c{i}") for i, c in enumerate(others))).alias("row"), column(text).alias("text"))
    schema = T.StructType([packed.schema["row"], *(T.StructField(f"n{i}", f.dataType) for i, f in enumerate(fields))])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for part in slices(batch, batch.column(1)):
                yield pa.RecordBatch.from_arrays([part.column(0), *compute(part.column(1))], names=schema.names)

    out = packed.mapInArrow(task, schema)
    return out.select(*(F.col(f"row.c{i}").alias(c) for i, c in enumerate(others)), *(F.col(f"n{i}").alias(f.name) for i, f in enumerate(fields)))


def pieces(df: DataFrame, text: str, size: int) -> DataFrame:
    """Cuts each text into pieces of about ``size`` characters that tokenizers may read one by one.

    Returns ``key`` (of the row), ``row`` (its other columns, in the first piece alone), ``no`` and
    ``piece``. A cut lies before a blank, or within a long run of ASCII letters, so that a
    piece after the first begins with a letter exactly if the cut went through a word. Runs without any such
    place stay whole.
    """
    before_blank, in_word = "(?<=[!-~])(?=[ \\n])", "(?<=[A-Za-z]{12})(?=[A-Za-z])"
    pattern = f"(?s).{{1,{size}}}\\z|.{{1,{size}}}{before_blank}|.{{1,{size}}}{in_word}|.+?{before_blank}|.+"
    others = without(df, [text])
    keyed = df.select(F.monotonically_increasing_id().alias("key"), F.struct(F.lit(0).alias("_"), *(column(c).alias(f"c{i}") for i, c in enumerate(others))).alias("row"),
                      F.regexp_extract_all(column(text), F.lit(pattern), F.lit(0)).alias("all"))
    return keyed.select("key", "row", F.posexplode("all").alias("no", "piece")).select(
        "key", F.when(F.col("no") == 0, F.col("row")).alias("row"), "no", "piece").repartition("key", "no")
