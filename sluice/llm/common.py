"""What the text operators share: kept tables, slices of texts, word rules."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import run_folder

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Bytes of text that a Python task works on at a time.
SLICE_BYTES = 4 << 20

_TEXT = "__text"


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps start from these files, whichever executors are lost.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(df: DataFrame, *names: str) -> list[str]:
    """The columns of ``df`` other than ``names``, whatever their case."""
    taken = {n.lower() for n in names}
    return [c for c in df.columns if c.lower() not in taken]


def quoted(name: str):
    """The column of that very name, dots and all."""
    return F.col("`" + name.replace("`", "``") + "`")


def numbered_columns(df: DataFrame) -> tuple[DataFrame, list[Column]]:
    """``df`` with plain column names that clash with no others, and the columns that give the old names back."""
    names = [f"own_column_{i}" for i in range(len(df.columns))]
    return df.toDF(*names), [F.col(n).alias(c) for n, c in zip(names, df.columns)]


def slices(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``SLICE_BYTES`` of text, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = int(ends[at - 1]) if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
            yield batch.slice(at, to - at)
            at = to


def map_texts(docs: DataFrame, text: str, kept: list[str], outputs: str,
              start: Callable[[], Callable]) -> DataFrame:
    """Run a function over whole texts, some megabytes at a time.

    ``start`` is called once in each task and returns the function.  That
    gets a list of texts (None where null) and returns the output columns by
    name and, unless there is one output row per text, for each output row
    the number of its text.  ``kept`` columns are carried along.
    """
    added = T.StructType.fromDDL(outputs)
    carried = [c for c in kept if c.lower() not in {n.lower() for n in added.names}]
    schema = T.StructType([docs.schema[c] for c in carried] + added.fields)

    def run(batches):
        work = start()
        for part in slices(batches, _TEXT):
            columns, rows = work(part.column(_TEXT).to_pylist())
            old = [part.column(i) for i in range(len(carried))]
            if rows is not None:
                old = [c.take(pa.array(rows, pa.int64())) for c in old]
            new = [c if isinstance(c, pa.Array) else pa.array(c) for c in (columns[n] for n in added.names)]
            yield pa.RecordBatch.from_arrays(old + new, names=carried + added.names)

    source = docs.select(*[quoted(c) for c in carried], quoted(text).cast("string").alias(_TEXT))
    return source.mapInArrow(run, schema)
