"""Helpers shared by the text operators: tables, word rules and written intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Rows that one step of a Python task holds as Python objects.
SLICE_ROWS = 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def id_remainder(doc_id: Column, divisor: int) -> Column:
    """CRC-32 of the id's decimal text, modulo divisor: a fixed, even split of documents into folds."""
    return F.crc32(doc_id.cast("string").cast("binary")) % divisor


def shared_folder(spark: SparkSession) -> str:
    """The folder that driver and executors share: spark.checkpoint.dir.

    A session on one machine gets a temporary folder if it names none; any
    other session must name one.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    folder = tempfile.mkdtemp(prefix="seatflow-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def written(df: DataFrame) -> DataFrame:
    """df, computed once, written to the shared folder and read from there."""
    path = f"{shared_folder(df.sparkSession).rstrip('/')}/{uuid.uuid4()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_texts(df: DataFrame, compute: Callable[[list[str]], list], fields: str) -> DataFrame:
    """df without its column text, with the columns that compute makes of the texts.

    compute gets a list of whole texts (null as an empty text) and returns a
    list or array for each field of the DDL string fields. Columns of df with
    the name of such a field are replaced.
    """
    made = T.StructType.fromDDL(fields).fields
    kept = [f for f in df.schema.fields if f.name not in {"text", *(m.name for m in made)}]
    names = [f.name for f in kept]
    out = [f.name for f in made]
    types = [_arrow_type(f.dataType) for f in made]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                values = compute([x or "" for x in part.column("text").to_pylist()])
                arrays = [part.column(n) for n in names] + [pa.array(v, t) for v, t in zip(values, types, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, names=names + out)

    return df.mapInArrow(run, T.StructType(kept + made))


def _arrow_type(kind: T.DataType) -> pa.DataType:
    if isinstance(kind, T.ArrayType):
        return pa.list_(_arrow_type(kind.elementType))
    simple = {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(), "boolean": pa.bool_(), "binary": pa.binary()}
    return simple[kind.simpleString()]


_MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LETTERS = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SEGMENT = 1 << 18


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]), dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, 2 * _SEGMENT), _powers(pow(_BASE, -1, 2**64), 2 * _SEGMENT)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range; different values stay different."""
    x = (x ^ (x >> np.uint64(31))) * _MIX
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word of a text in order, A-Z taken as a-z.

    Hashes are polynomials of the word's bytes, read off running sums, so that
    no Python object is made for a word. Long texts go in segments that end
    between words.
    """
    data = text.encode("utf-8", "replace").lower()
    if len(data) <= _SEGMENT:
        return _segment_hashes(data)
    parts, at = [], 0
    while at < len(data):
        end = at + _SEGMENT
        while end < len(data) and not _SPACE[data[end]]:
            end += 1
        parts.append(_segment_hashes(data[at:end]))
        at = end
    return np.concatenate(parts)


def _segment_hashes(data: bytes) -> np.ndarray:
    if not data:
        return np.empty(0, np.uint64)
    raw = np.frombuffer(data, np.uint8)
    up, down = (_UP, _DOWN) if len(data) < len(_UP) else (_powers(_BASE, len(data)), _powers(pow(_BASE, -1, 2**64), len(data)))
    edges = np.flatnonzero(np.diff(np.concatenate([[True], _SPACE[raw], [True]]).astype(np.int8)))
    first, end = edges[::2], edges[1::2]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_LETTERS[raw] * up[: len(raw)], dtype=np.uint64)])
    return scramble((sums[end] - sums[first]) * down[first])


def shingle_set(text: str, words: int) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of so many words.

    A shorter text counts as one run; one without words has none.
    """
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    runs = np.full(len(hashes) - size + 1, size, np.uint64)
    for k in range(size):
        runs = runs * np.uint64(_BASE) + hashes[k : k + len(runs)]
    return np.unique(scramble(runs))
