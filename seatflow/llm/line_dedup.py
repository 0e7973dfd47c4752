"""Remove passages that an earlier text has, in chunks of whole lines whose bounds depend on their content alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatflow.llm.common import WORD, read_table, written

#: Passages with fewer words stay, repeated or not: headings, licence lines and signatures.
LEAST_WORDS = 25


def named(value: Column, body) -> Column:
    """body(value), with value computed once for a row."""
    return F.get(F.transform(F.array(value), body), 0)


def line_hash(line: Column) -> Column:
    return F.xxhash64(line)


def chunks(text: Column, least_words: int) -> Column:
    """The chunks of a text: start and end (numbers of lines) and lines (their hashes, without blank lines).

    From each line that isn't blank a chunk runs down until it holds least_words
    words, and another runs up, if that isn't a chunk already. So texts that
    share a passage of so many words share the chunks that cover it, whatever
    stands around it. No chunk has more than least_words lines.
    """
    facts = F.transform(F.split(text, "\n", -1), lambda x, i: F.struct(i.alias("at"), line_hash(x).alias("hash"), F.regexp_count(x, F.lit(WORD)).alias("words")))

    def enough(lines: Column) -> Column:
        """How many of the lines it takes to reach least_words, and the words that these hold."""
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("words"))
        return F.aggregate(lines, start, lambda sofar, x: F.when(sofar.words >= least_words, sofar).otherwise(F.struct((sofar.n + 1).alias("n"), (sofar.words + x.words).alias("words"))))

    def chunk(lines: Column) -> Column:
        return named(lines, lambda c: F.struct(F.get(c, F.lit(0)).at.alias("start"), F.element_at(c, -1).at.alias("end"), F.transform(c, lambda x: x.hash).alias("lines")))

    def down(a: Column, x: Column, i: Column) -> Column:
        ahead = F.slice(a, i + 1, F.lit(least_words))
        longer = named(enough(ahead), lambda e: F.when(e.words >= least_words, chunk(F.slice(a, i + 1, e.n))))
        return F.when(x.words >= least_words, chunk(F.array(x))).otherwise(longer)

    def up(a: Column, x: Column, i: Column) -> Column:
        first = F.greatest(i + 2 - least_words, F.lit(1))
        behind = F.reverse(F.slice(a, first, i + 2 - first))
        longer = named(enough(behind), lambda e: F.when(e.words - x.words >= least_words, chunk(F.slice(a, i + 2 - e.n, e.n))))
        return F.when(x.words < least_words, longer)

    both = named(F.filter(facts, lambda x: x.words > 0), lambda a: F.concat(F.transform(a, lambda x, i: down(a, x, i)), F.transform(a, lambda x, i: up(a, x, i))))
    return F.filter(both, lambda c: c.isNotNull())


def clashing_hashes(texts: DataFrame) -> DataFrame:
    """Hashes (column _clash) that different lines have: none, as a rule."""
    lines = texts.select(F.explode(F.split("text", "\n", -1)).alias("_line")).distinct()
    return lines.groupBy(line_hash(F.col("_line")).alias("_clash")).count().where("count > 1").select("_clash")


def remove_repeated_chunks(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """docs (doc_id, text, ...) with every repeated passage left only where it stands first.

    A line goes if it lies in a run of lines that holds least_words words or
    more and stands as a whole in a text of a smaller doc_id, or further up in
    the same one without touching it. Passages that are shorter stay. Blank
    lines don't count when passages are compared, and go only from within a
    chunk. Lines are the same only if their bytes are: a run with a line whose
    hash a different line has stays. Returns all columns and rows of docs, text
    changed, with n_removed, the number of gaps that this leaves. Null and empty
    texts stay as they are, and so do rows without doc_id. Of different texts
    with one doc_id, always the same comes first; equal rows are treated alike.
    """
    own = ["_doc", "_text"]
    texts = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text")
    units = texts.select(F.col("doc_id").alias("_doc"), F.xxhash64("text").alias("_text"), F.inline(chunks(F.col("text"), least_words)))
    # Written, as it is read twice and takes longer to find than to store.
    units = written(units)

    found = units.groupBy("lines").agg(F.min(F.struct(*own, "start", "end")).alias("_first"), F.count("*").alias("_count")).where("_count > 1")
    elsewhere = F.struct(*own) > F.struct("_first._doc", "_first._text")
    below = (F.struct(*own) == F.struct("_first._doc", "_first._text")) & (F.col("start") > F.col("_first.end"))
    again = units.join(found.select("lines", "_first"), "lines").where(elsewhere | below)

    clashes = written(clashing_hashes(texts))
    if not clashes.isEmpty():
        doubtful = again.select("lines", F.explode("lines").alias("_clash")).join(clashes, "_clash").select("lines").distinct()
        again = again.join(doubtful, "lines", "left_anti")

    # Chunks that overlap or touch make one gap.
    so_far = F.max("end").over(Window.partitionBy(*own).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1))
    opened = again.select(*own, "start", "end", so_far.alias("_so_far"))
    gap = F.sum(F.when(F.col("start") <= F.col("_so_far") + 1, 0).otherwise(1)).over(Window.partitionBy(*own).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, 0))
    gaps = opened.withColumn("_gap", gap).groupBy(*own, "_gap").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    gaps = gaps.groupBy(*own).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_gaps"))

    # The row goes along as one value, so that no name in it meets those made here.
    rows = docs.select(F.struct("*").alias("row"))
    joined = rows.join(gaps, (F.col("row.doc_id") == F.col("_doc")) & (F.xxhash64("row.text") == F.col("_text")), "left")

    def kept(lines: Column) -> Column:
        """What stands before, between and after the gaps."""

        def part(i: Column) -> Column:
            start = F.when(i == 0, 0).otherwise(F.get("_gaps", i - 1).end + 1)
            return F.slice(lines, start + 1, F.coalesce(F.get("_gaps", i).start, F.size(lines)) - start)

        return F.flatten(F.transform(F.sequence(F.lit(0), F.size("_gaps")), part))

    text = F.when(F.col("_gaps").isNull(), F.col("row.text")).otherwise(F.array_join(named(F.split("row.text", "\n", -1), kept), "\n"))
    n_removed = F.coalesce(F.size("_gaps"), F.lit(0))
    return joined.select(*(text.alias("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns if c != "n_removed"), n_removed.alias("n_removed"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that an earlier document has."""
    return remove_repeated_chunks(read_table(spark, data_dir, "documents"))
