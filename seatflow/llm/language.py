"""Tell a text's language: multinomial naive Bayes over hashed character trigrams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatflow.llm.common import SLICE_ROWS, id_remainder, map_texts, read_table

#: Trigrams fall into so many buckets, which bounds the model to this many numbers for a language.
BUCKETS = 1 << 15

#: The bucket in which a language's documents are counted.
DOCUMENTS = -1

#: The prediction for a text without letters, and for any text if nothing was learned.
UNKNOWN = "und"


def trigram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all texts' trigrams, one text after another, and where each text's begin.

    A text is lower-cased and enclosed in blanks, so even an empty one has a trigram.
    """
    codes = [np.frombuffer(f"  {x.lower()} ".encode("utf-32-le", "replace"), np.uint32) for x in texts]
    joined = np.concatenate(codes)
    hashed = joined[:-2] * np.uint32(0x9E3779B1) + joined[1:-1] * np.uint32(0x85EBCA77) + joined[2:] * np.uint32(0xC2B2AE3D)
    starts = np.cumsum([0, *(len(c) for c in codes[:-1])])
    return ((hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x27D4EB2F)) >> np.uint32(17), starts


def count_trigrams(docs: DataFrame) -> DataFrame:
    """How often each language (column lang) has each bucket: lang, bucket, n.

    Tasks add up their own documents before anything is shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        documents: dict[str, int] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS).to_pydict()
                by_lang: dict[str, list[str]] = {}
                for lang, text in zip(part["lang"], part["text"], strict=True):
                    by_lang.setdefault(lang, []).append(text)
                for lang, texts in by_lang.items():
                    found = np.bincount(trigram_buckets(texts)[0], minlength=BUCKETS)
                    counts[lang] = counts.get(lang, 0) + found
                    documents[lang] = documents.get(lang, 0) + len(texts)
        for lang, found in counts.items():
            used = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * (len(used) + 1), pa.string()), pa.array(np.append(used, DOCUMENTS)), pa.array(np.append(found[used], documents[lang]))],
                names=["lang", "bucket", "n"],
            )

    rows = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("lang", "text")
    return rows.mapInArrow(run, "lang string, bucket bigint, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


class LanguageModel:
    """Log-probabilities of buckets by language; at most BUCKETS numbers for each."""

    def __init__(self, counts: DataFrame, smoothing: float = 0.5) -> None:
        table = counts.toArrow()
        lang = table.column("lang").to_numpy(zero_copy_only=False)
        self.languages = sorted(set(lang))
        at = np.searchsorted(self.languages, lang) if len(lang) else np.empty(0, np.int64)
        counted = np.zeros((len(self.languages), BUCKETS + 1))
        counted[at, table.column("bucket").to_numpy()] = table.column("n").to_numpy()
        grams, documents = counted[:, :BUCKETS] + smoothing, counted[:, BUCKETS]
        self.grams = np.log(grams / grams.sum(1, keepdims=True)).astype(np.float32) if self.languages else grams
        self.prior = np.log(documents / documents.sum()) if self.languages else documents

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its posterior probability; ties go to the first in order."""
        lettered = np.array([any(map(str.isalpha, x)) for x in texts], bool)
        if not self.languages or not len(texts):
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        buckets, starts = trigram_buckets(texts)
        scores = np.stack([p + np.add.reduceat(row[buckets], starts, dtype=np.float64) for p, row in zip(self.prior, self.grams, strict=True)])
        best = scores.argmax(0)
        sure = 1 / np.exp(scores - scores.max(0)).sum(0)
        return [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered, strict=True)], np.where(lettered, sure, 0.0)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace column text by lang_pred and score (0 to 1).

    A text that is null or has no letter is UNKNOWN with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, lambda texts: list(shared.value.predict(texts)), "lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of those that name theirs.

    Returns doc_id, held_out (no training text), lang_pred and score.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(id_remainder(F.col("doc_id"), 3) == 1, F.lit(True))
    model = LanguageModel(count_trigrams(docs.where(~held_out)))
    return predict_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
