"""Find secrets in texts: fixed patterns, and strings that compression can't explain.

Passwords, tokens and keys follow a few known patterns, which miss whatever
has a form of its own. The second part measures novelty: how many bytes a
string adds to a zstandard frame that already holds the text around it, with
identifiers of common code as the dictionary. Names, words and repeated
strings add little; a random key adds nearly its own length.
"""

from __future__ import annotations

import builtins
import hashlib
import keyword
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import zstandard
from pyspark.sql import DataFrame, SparkSession

from seatflow.llm.common import map_texts, read_table

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")

#: Words that make a string near them sensitive.
CONTEXT_WORDS = ("passw", "secret", "token", "key", "credential", "bearer", "auth", "private")
CONTEXT = re.compile("|".join(CONTEXT_WORDS), re.IGNORECASE | re.ASCII)
#: An equals sign belongs to a string only as padding at its end, so a name and its value are two.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{16,}(?:={1,2}(?![A-Za-z0-9+/_=-]))?")

#: Characters between a candidate and a context word on either side, and those compared on either side of it.
REACH, AROUND = 40, 256

#: Spans in this order where they start together.
KINDS = ("assign", "access", "hex", "novel")


def code_identifiers() -> list[str]:
    """Names that any code may hold: Python's keywords and built-in names."""
    return sorted({*keyword.kwlist, *dir(builtins)})


def known_spans(text: str) -> Iterator[tuple[int, int, int]]:
    """(start, kind, end) of what the fixed patterns match, from left to right for each kind."""
    lower = text.lower()
    if any(w in lower for w in ASSIGN_WORDS):
        yield from ((m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8)
    if "AKIA" in text:
        yield from ((m.start(), 1, m.end()) for m in ACCESS.finditer(text))
    yield from ((m.start(), 2, m.end()) for m in HEX.finditer(text))


def adds_bytes(text: str, start: int, end: int, compressor: zstandard.ZstdCompressor, bytes_per_char: float) -> bool:
    """Whether a part of text takes so many bytes a character more than its surroundings alone."""
    before, after = text[max(0, start - AROUND) : start], text[end : end + AROUND]
    without = len(compressor.compress((before + after).encode("utf-8", "replace")))
    added = len(compressor.compress((before + text[start:end] + after).encode("utf-8", "replace"))) - without
    return added >= bytes_per_char * (end - start)


def novel_spans(text: str, compressor: zstandard.ZstdCompressor, bytes_per_char: float) -> Iterator[tuple[int, int, int]]:
    """(start, kind, end) of strings near a sensitive word that add too many bytes to their surroundings.

    A string that holds sensitive words is measured whole and, if that explains
    it, in pieces: what follows each of them, up to the next.
    """
    lower = text.lower()
    if not any(w in lower for w in CONTEXT_WORDS):
        return
    words = [m.span() for m in CONTEXT.finditer(text)]
    ends = [end for _, end in words]
    for whole in CANDIDATE.finditer(text):
        first, end = whole.span()
        at = bisect_left(ends, first - REACH)
        if at == len(words) or words[at][0] > end + REACH:
            continue
        if adds_bytes(text, first, end, compressor, bytes_per_char):
            yield first, 3, end
            continue
        inner = words[bisect_left(ends, first + 1) : bisect_left(ends, end - 15)]
        stops = [*(start for start, _ in inner[1:]), end]
        for (_, start), stop in zip(inner, stops, strict=False):
            if stop - start >= 16 and adds_bytes(text, start, stop, compressor, bytes_per_char):
                yield start, 3, stop


def scan_secrets(docs: DataFrame, identifiers: Iterable[str] | None = None, bytes_per_char: float = 0.7) -> DataFrame:
    """Secrets in each text of docs (doc_id, text): one row for every row of docs.

    Returns doc_id; n_assign, n_access, n_hex and n_novel, the spans of each
    kind; base_sha256, the SHA-256 of the first three kinds' spans; spans, all
    of them as kind:start:end, comma-joined. Positions count code points, ends
    are exclusive. A null text counts as empty and has no span. Other columns
    are ignored; repeated rows give repeated results.
    """
    words = " ".join(code_identifiers() if identifiers is None else identifiers).encode()

    def compute(texts: list[str]) -> list[list]:
        entries = zstandard.ZstdCompressionDict(words, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if len(words) >= 8 else None
        compressor = zstandard.ZstdCompressor(level=3, dict_data=entries, write_content_size=False)
        rows = []
        for text in texts:
            base = sorted(known_spans(text))
            every = sorted([*base, *novel_spans(text, compressor, bytes_per_char)])
            counts = [sum(k == kind for _, k, _ in every) for kind in range(4)]
            said = [",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in found) for found in (base, every)]
            rows.append((*counts, hashlib.sha256(said[0].encode()).hexdigest(), said[1]))
        return list(zip(*rows, strict=True)) if rows else [[]] * 6

    fields = "n_assign bigint, n_access bigint, n_hex bigint, n_novel bigint, base_sha256 string, spans string"
    return map_texts(docs.select("doc_id", "text"), compute, fields)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every secret in the documents table, so that the texts can be withheld or masked."""
    return scan_secrets(read_table(spark, data_dir, "documents"))
