"""Shared helpers: tables kept in the cluster's shared folder, and Arrow work on texts."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ARROW_TYPES = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
               "string": pa.string(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()),
               "array<string>": pa.list_(pa.string())}
# Rows that a Python worker holds as objects at a time.
SLICE_ROWS = 500
# ASCII letters in lower case and digits stay; all other ASCII characters part words.
PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
# Bits that mark wanted keys: at most 524,288 rows of 64 bits are broadcast, some 20 MB.
MARK_BITS = 2**25


def shared_folder(spark: SparkSession) -> str:
    """The folder that driver and executors share, as the session names it."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir")
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a folder that driver and executors share")
    return root.rstrip("/")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table once into a fresh shared folder and read it back.

    This cuts the lineage: what follows neither recomputes the table nor
    depends on the executors that made it.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def likely_wanted(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """Drop most rows whose whole-number key isn't in wanted, so that a join after it moves less.

    wanted has one column. Its keys' hashes are marked in MARK_BITS bits, whose
    size doesn't grow with the table. No wanted row is lost; unwanted ones that
    share a bit stay, more of them the more keys there are.
    """
    place = lambda column: F.pmod(F.xxhash64(column.cast("long")), F.lit(MARK_BITS))
    marks = (wanted.select(place(wanted[wanted.columns[0]]).alias("place"))
             .groupBy(F.shiftright("place", 6).alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("marked")))
    here = place(rows[key])
    found = (F.shiftright(here, 6) == marks.word) & (F.getbit(marks.marked, (here % 64).cast("int")) == 1)
    return rows.join(F.broadcast(marks), found, "left_semi")


def fields_of(df: DataFrame, without: str = "") -> list[Column]:
    """A table's columns, whatever characters their names hold, except one."""
    return [F.col(quoted(c)) for c in df.columns if c != without]


def quoted(name: str) -> str:
    """A column name as it stands in a schema text, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def ddl_type(kind: T.DataType) -> str:
    """A type as a schema text, with the names of nested columns quoted."""
    if isinstance(kind, T.StructType):
        return "struct<" + ", ".join(f"{quoted(f.name)}: {ddl_type(f.dataType)}" for f in kind.fields) + ">"
    if isinstance(kind, T.ArrayType):
        return f"array<{ddl_type(kind.elementType)}>"
    if isinstance(kind, T.MapType):
        return f"map<{ddl_type(kind.keyType)}, {ddl_type(kind.valueType)}>"
    return kind.simpleString()


_shared: dict = {}


def worker_shared(name: str, make: Callable[[], object]) -> object:
    """An object that the tasks of one Python worker share, such as a cache of words.

    A worker holds one of them at a time: what an earlier stage left is freed.
    """
    if name not in _shared:
        _shared.clear()
        _shared[name] = make()
    return _shared[name]


def arrow_schema(ddl: str) -> pa.Schema:
    """The Arrow schema of a plain "name type, name type" column list."""
    return pa.schema([(name, ARROW_TYPES[kind]) for name, kind in (c.split() for c in ddl.split(", "))])


def utf8(column: str = "text") -> Column:
    """A text column as UTF-8 bytes, the form in which Python workers get texts."""
    return F.col(column).cast("binary")


def plain_words(text: bytes | None) -> list[bytes]:
    """Words of ASCII letters, digits and all characters beyond ASCII, with A-Z in lower case."""
    return (text or b"").translate(PLAIN).split()


def map_texts(df: DataFrame, make: Callable[[], Callable[[list], list]], ddl: str, keep: bool = False,
              rows: int = SLICE_ROWS) -> DataFrame:
    """Add columns computed from the last column, and drop that column unless it is to be kept.

    make() is called once in each task and returns a function from a list of up
    to ``rows`` texts (bytes, or None) to one list for each column named in ddl.
    All other columns pass through as they are.
    """
    fields = df.schema.fields if keep else df.schema.fields[:-1]
    added = arrow_schema(ddl)
    # Plain names on the way, since names with dots can't be passed to Python workers.
    names = [*[f"c{i}" for i in range(len(fields))], *added.names]
    kept_ddl = ", ".join(f"{name} {ddl_type(f.dataType)}" for name, f in zip(names, fields, strict=False))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                columns = work(part.column(part.num_columns - 1).cast(pa.binary()).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    part.columns[:len(fields)] + [pa.array(c, f.type) for c, f in zip(columns, added, strict=True)],
                    names=names)

    plain = df.toDF(*[f"c{i}" for i in range(len(df.columns))])
    return (plain.mapInArrow(run, f"{kept_ddl}, {ddl}" if fields else ddl)
            .toDF(*[f.name for f in fields], *added.names))
