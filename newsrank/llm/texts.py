"""Texts as bytes and words inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Rows of an output batch, few enough for rows that hold a text.
ROWS = 1 << 12
#: Rows whose texts are held as Python objects at a time.
SLICE = 1000


class Values:
    """An Arrow column whose values become Python objects a slice at a time."""

    def __init__(self, column: pa.Array):
        self.column = column

    def __len__(self) -> int:
        return len(self.column)

    def __iter__(self) -> Iterator:
        for start in range(0, len(self.column), SLICE):
            yield from self.column.slice(start, SLICE).to_pylist()


def map_texts(
    docs: DataFrame, rows: Callable[..., Iterable[tuple]], schema: str, id_col: str, text_col: str, *more: str, lean: bool = False
) -> DataFrame:
    """Rows that ``rows(ids, texts, ...)`` makes of each Arrow batch.

    Texts are whole, as UTF-8 bytes; null is empty. ``more`` names further
    columns to pass. No other column is read. With ``lean``, fewer texts and
    results are held as Python objects at a time; ``rows`` can then only go
    through its arguments, not index them.
    """
    size = SLICE if lean else ROWS
    out = StructType.fromDDL(schema)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        kinds = to_arrow_schema(out)
        for part in parts:
            made = iter(rows(*(Values(c) if lean else c.to_pylist() for c in part.columns)))
            while some := list(islice(made, size)):
                columns = [pa.array(c, k.type) for c, k in zip(zip(*some), kinds)]
                yield pa.RecordBatch.from_arrays(columns, schema=kinds)

    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    return docs.select(F.col(id_col).alias("id"), text.alias("text"), *more).mapInArrow(batches, out)


def add_columns(docs: DataFrame, rows: Callable[[list[bytes]], Iterable[tuple]], schema: str, text_col: str) -> DataFrame:
    """``docs`` with the columns of ``schema``, which ``rows(texts)`` makes.

    Each text stays in its row, so nothing is shuffled and ids don't matter.
    """
    new = StructType.fromDDL(schema)
    at = docs.columns.index(text_col)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        for part in (p.slice(i, SLICE) for p in parts for i in range(0, p.num_rows, SLICE)):
            texts = part.column(at).cast(pa.binary()).to_pylist()
            made = list(rows([t or b"" for t in texts]))
            for k, field in enumerate(to_arrow_schema(new)):
                part = part.append_column(field, pa.array([m[k] for m in made], field.type))
            yield part

    return docs.mapInArrow(batches, StructType([*docs.schema.fields, *new.fields]))


def words(text: bytes) -> list[bytes]:
    """Runs of anything but space, tab, line feed, vertical tab, form feed and
    carriage return: what ``bytes.split`` calls words."""
    return text.split()


def sample_documents(docs: DataFrame, size: int, id_col: str) -> DataFrame:
    """About ``size`` documents that a hash of the id picks; twice as many at most."""
    share = max(1, docs.count() // size)
    return docs.where(F.pmod(F.xxhash64(id_col), F.lit(share)) == 0).limit(2 * size)
