"""Removal of repeated passages: content-defined chunks of lines, and every pair of neighbouring lines.

A text is cut into chunks of lines where a rolling hash over two neighbouring
lines hits a fixed pattern. The cuts depend on nearby lines only, so a passage
is cut alike wherever it stands and whatever was inserted before it. Long
passages are compared by such chunks. Short ones, and the edges of long ones,
share a chunk with other lines; they are found by comparing each line together
with the next. So any two lines that follow each other at an earlier place too
(lowest ``doc_id``, then the earliest line) are removed, and every line stays
at least where it stands first.

Passages are first counted by hash, which moves no text. Those whose hash
repeats are then compared byte by byte: each wording is sent once per task, so
a passage that a third of all documents share is no task's burden. If one hash
turns out to stand for several wordings, only repeats of the same wording go.
Pairs inside a repeated chunk go with it and aren't compared again.

Defined results: null and empty texts have no passages and stay as they are; a
single repeated line stays; lines without words don't count as neighbours, and
go if they lie inside a removed passage; rows with equal id and text are
treated alike; an empty table stays empty; other columns are passed through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.llm.tables import A_WORD_CHARACTER, join_grouped, read_table, stored

# One line pair in this many ends a chunk.
ONE_CUT_IN = 4
HASH = "xxhash64({})"
# Rows are told apart by id and text. What is joined to them by these columns grows with the corpus, so it is
# never sent to every task as a whole: merge joins keep the plan alike at every size.
ROW = ["row_id", "row_text"]


def with_row_key(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.coalesce("doc_id", F.lit(-(1 << 63))).alias("row_id"), F.xxhash64("text").alias("row_text"), F.struct("*").alias("input")
    )


def spoken_lines(keyed: DataFrame, *columns: str) -> DataFrame:
    """The lines with words of each text, as `lines`. Passages are a first line and a number of lines among them."""
    lines = F.filter(F.split("input.text", "\n"), lambda line: line.rlike(A_WORD_CHARACTER))
    return keyed.select(*ROW, *columns, lines.alias("lines"))


def wording(passage: str) -> str:
    return f"array_join(slice(lines, {passage}.first + 1, {passage}.n), '\\n')"


def hashed_passages(keyed: DataFrame) -> DataFrame:
    """`first`, `n` and `hash` of all pairs of lines and of all chunks that are longer."""
    # A cut before line i depends on the two lines before it.
    df = spoken_lines(keyed).withColumn("cuts", F.expr(f"""
        concat(array(0), filter(sequence(1, size(lines)), i ->
            i = size(lines) OR (i > 1 AND pmod(xxhash64(get(lines, i - 2), get(lines, i - 1)), {ONE_CUT_IN}) = 0)))
    """))
    df = df.withColumn("passages", F.expr("""
        concat(filter(transform(slice(cuts, 2, size(cuts)), (cut, i) -> struct(get(cuts, i) AS first, cut - get(cuts, i) AS n)), c -> c.n > 2),
            transform(slice(lines, 2, size(lines)), (line, i) -> struct(i AS first, 2 AS n)))
    """))
    hashed = F.expr(f"transform(passages, p -> struct(p.first AS first, p.n AS n, {HASH.format(wording('p'))} AS hash))")
    return df.select(*ROW, F.explode(hashed).alias("p")).select(*ROW, "p.first", "p.n", "p.hash")


def repeated_passages(keyed: DataFrame) -> DataFrame:
    """For each row key the passages to remove, as `removed`: an array of first line and number of lines."""
    place = F.struct(*ROW, "first")
    hashed = hashed_passages(keyed)
    suspects = hashed.groupBy("hash").agg(F.min(place).alias("kept"), F.max(place).alias("last")).where("kept <> last").select("hash", "kept")
    copied, pair = place != F.col("kept"), F.col("n") == 2
    rows = join_grouped(hashed, suspects, "hash").groupBy(*ROW).agg(
        F.collect_set(F.when(pair, F.col("first"))).alias("pairs"),
        F.collect_set(F.when(pair & copied, F.col("first"))).alias("copied_pairs"),
        F.collect_set(F.when(~pair, F.struct("first", "n"))).alias("chunks"),
        F.collect_set(F.when(~pair & copied, F.struct("first", "n"))).alias("copied_chunks"),
    )
    inside = "flatten(transform(copied_chunks, c -> sequence(c.first, c.first + c.n - 2)))"
    passages = lambda chunks, pairs: F.expr(f"concat({chunks}, transform(array_except({pairs}, {inside}), i -> struct(i AS first, 2 AS n)))")
    rows = stored(rows.select(*ROW, passages("chunks", "pairs").alias("compared"), passages("copied_chunks", "copied_pairs").alias("removed")), "repeated-passages")
    return without_clashes(keyed, rows).select(*ROW, "removed").where(F.size("removed") > 0)


def without_clashes(keyed: DataFrame, rows: DataFrame) -> DataFrame:
    """`rows`, where passages whose hash also belongs to another wording are only removed if their own wording was seen before."""
    texts = spoken_lines(keyed.join(rows.select(*ROW, "compared").hint("merge"), ROW), "compared")
    texts = texts.select(*ROW, "lines", F.explode("compared").alias("p")).select(*ROW, "p.first", "p.n", F.expr(wording("p")).alias("text"))
    texts = texts.withColumn("hash", F.expr(HASH.format("text")))
    clashes = texts.select("hash", "text").distinct().groupBy("hash").agg(F.count("*").alias("wordings")).where("wordings > 1").select("hash")
    clashes = stored(clashes, "clashing-passages")
    if clashes.isEmpty():
        return rows
    first = texts.join(clashes, "hash").groupBy("text").agg(F.min(F.struct(*ROW, "first", "n")).alias("p")).select("p.*")
    first = first.groupBy(*ROW).agg(F.collect_list(F.struct("first", "n")).alias("original"))
    originals = F.coalesce("original", F.array().cast("array<struct<first: int, n: int>>"))
    return rows.join(first, ROW, "left").withColumn("removed", F.array_except("removed", originals))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Each row as struct `input`, with `text` as it is after the removal and `n_removed` lines gone."""
    keyed = with_row_key(docs)
    df = keyed.join(repeated_passages(keyed).hint("merge"), ROW, "left").select("input", "removed")
    df = df.withColumn("lines", F.when(F.col("removed").isNotNull(), F.split("input.text", "\n")))
    df = df.withColumn("spoken", F.filter(F.sequence(F.lit(0), F.size("lines") - 1), lambda i: F.get("lines", i).rlike(A_WORD_CHARACTER)))
    df = df.withColumn("left", F.expr("""
        array_except(sequence(0, size(lines) - 1),
            flatten(transform(removed, p -> sequence(get(spoken, p.first), get(spoken, p.first + p.n - 1)))))
    """))
    left = F.array_join(F.transform("left", lambda i: F.get("lines", i)), "\n")
    n = (F.size("lines") - F.size("left")).cast("long")
    unchanged = F.col("removed").isNull()
    return df.select("input", F.when(unchanged, F.col("input.text")).otherwise(left).alias("text"), F.when(unchanged, 0).otherwise(n).alias("n_removed"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents without repeated passages; a document of which no word is left is dropped."""
    # A filter right on the text would be moved before the steps that make it, and repeat them for
    # every line in its condition; it can't be moved before an explode.
    df = without_repeats(docs).select(F.explode(F.array(F.struct("input", "text", "n_removed"))).alias("row")).select("row.*")
    df = df.where((F.col("n_removed") == 0) | F.col("text").rlike(A_WORD_CHARACTER))
    changed = {"text": F.col("text"), "n_chars": F.when(F.col("n_removed") == 0, F.col("input")["n_chars"]).otherwise(F.char_length("text"))}
    return df.select(*[(changed[c] if c in changed else F.col("input")[c]).alias(c) for c in docs.columns])


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the passages that stand elsewhere before it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return without_repeats(docs).select("input.doc_id", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"), "text")
