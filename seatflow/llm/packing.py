"""Pack tokenized documents into sequences of fixed length with little padding."""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatflow.llm.common import read_table

#: How byte-level vocabularies of this kind split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Documents that are packed together.
GROUP_DOCS = 8192

PIECES = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, pack bigint"
PLACED = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"


@lru_cache(maxsize=2)
def byte_encoder(path: str) -> tiktoken.Encoding:
    """The encoder of a byte-level BPE vocabulary file in JSON.

    Ids in such a file are merge ranks, so the faster encoder of tiktoken
    gives the same ids. Special tokens are those that the file adds, and count
    as such within a text. The file writes printable bytes as themselves and the
    others, in order, as the characters from U+0100 on.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(x for x in range(256) if x not in plain)}
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", ())}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


class Bins:
    """Bins of equal capacity in a tournament tree: every node holds the most room below it."""

    def __init__(self, items: int, capacity: int) -> None:
        self.leaves = 1 << max(1, items - 1).bit_length()
        self.room = [capacity] * (2 * self.leaves)

    def place(self, length: int) -> tuple[int, int]:
        """Put an item into the first bin with room for it; the bin and the room it had."""
        room, node = self.room, 1
        while node < self.leaves:
            node *= 2
            if room[node] < length:
                node += 1
        had, at = room[node], node - self.leaves
        room[node] -= length
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
        return at, had


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """First-fit decreasing: the bin of each length and its offset there."""
    bins = Bins(len(lengths), capacity)
    where, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable"):
        where[i], had = bins.place(int(lengths[i]))
        offset[i] = capacity - had
    return where, offset


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 0, seed: int = 17) -> DataFrame:
    """Cut documents (doc_id, text) into pieces and place these in sequences of capacity tokens.

    A document is its token ids and end_id. Pieces of full length fill a
    sequence each; the rests of documents are packed by first-fit decreasing
    within random groups of about GROUP_DOCS documents, so no task sees more.

    Returns a row for each piece: doc_id, start (ids of the document before
    it), length, ids_crc32 (of its ids as little-endian 32-bit numbers),
    doc_tokens, sequence_id and offset, gapless from 0 in each sequence. A null
    or empty text is end_id alone; repeated rows are packed as often as they
    occur; other columns are ignored.
    """
    groups = docs.count() // GROUP_DOCS + 1
    group = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(groups))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(vocabulary)
        for batch in batches:
            rows = []
            for doc_id, text, pack in zip(*(c.to_pylist() if i == 1 else c for i, c in enumerate(batch.columns)), strict=True):
                ids = np.append(encoder.encode_to_numpy(text or "", allowed_special="all").astype("<u4"), np.array([end_id], "<u4"))
                rows += [(doc_id.as_py(), at, len(part := ids[at : at + capacity]), zlib.crc32(part.tobytes()), len(ids), pack.as_py()) for at in range(0, len(ids), capacity)]
            columns = zip(*rows, strict=True) if rows else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "pack"])

    def place(key: tuple, table: pa.Table) -> pa.Table:
        pieces = table.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        lengths = pieces.column("length").to_numpy()
        full = lengths == capacity
        where, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        where[full] = np.arange(full.sum())
        where[~full], offset[~full] = pack_lengths(lengths[~full], capacity)
        where[~full] += full.sum()
        placed = pieces.drop_columns(["pack"])
        return placed.append_column("sequence_id", pa.array((key[0].as_py() << 32) + where)).append_column("offset", pa.array(offset))

    pieces = docs.select("doc_id", "text", group.alias("pack")).mapInArrow(cut, PIECES)
    return pieces.groupBy("pack").applyInArrow(place, PLACED)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as pieces of training sequences of 1024 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_table(spark, data_dir, "documents"), f"{folder}/byte_bpe_50k.json")
