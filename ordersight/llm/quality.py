"""Line-first cleaning of documents.

Every line is judged by itself: by its punctuation, by whether it looks like
navigation, and by whether it is boilerplate. Where a sentence runs on over
several lines, as in text wrapped at a fixed width, one sentence mark counts
for all of them. Lines that fail are removed, and
a document that loses too much of its text is rejected as a whole. A few
counts over the whole text reject very short and highly repetitive documents
before that.

Everything is a column expression over one row, so the job is a single pass
over the input without a shuffle, whatever the sizes of sources or documents.

Defined results: a null or blank text has no words and is rejected; repeated
rows are judged alike; other columns of the input are passed through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.llm.tables import A_WORD_CHARACTER, read_table, words_of

WINDOW = 5
# Windows are sorted by the rest of their hash beside this many bits for their place, or more in long texts.
PLACE_BITS = 16
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
# A document is rejected when its failed lines hold more than this share of its text.
MAX_REMOVED_PERCENT = 30

# Prose ends a sentence somewhere in the line, or in those that it runs on to. With the marks of Greek, Armenian, Arabic,
# Urdu, Indic, Tibetan, Burmese, Ethiopic, Khmer and East Asian scripts.
SENTENCE_MARK = "[.!?…\u037e\u0589\u061f\u06d4\u0964\u0965\u0f0d\u0f0e\u104a\u104b\u1362\u1367\u17d4\u17d5\u203c-\u203d\u2047-\u2049。｡．！？]"
# A blank line, or one that goes on in lower case.
GOES_ON = r"^[\x20\x09-\x0D]*(?:\p{Ll}|\z)"
# Shorter lines aren't taken for text wrapped at a fixed width.
MIN_WRAPPED = 30
# Doubled marks, as in shouted advertising.
SHOUT = r"[!?]{2}"
# Separators between the entries of a menu or a breadcrumb trail.
MENU_SEPARATOR = "[|>»›•·]"
SYMBOL = "[#*$%&|<>]"
# Phrases of notices that sites repeat on every page. A notice is short; a long line that mentions one is prose.
NOTICE_LENGTH = 150
NOTICE = (
    "(?i)all rights reserved|cookie policy|we use cookies|accept (?:all )?cookies|privacy policy|terms of (?:use|service)"
    "|enable javascript|javascript is disabled|lorem ipsum|(?:subscribe to|sign up for) our newsletter"
)


def runs_on(before: Column, line: Column, after: Column) -> Column:
    """Whether a line's last sentence goes on in the line after it.

    It does if that starts in lower case, or if its first word had no room left
    in this line, going by the lines around.
    """
    length = F.char_length(line)
    needed = length + 1 + F.char_length(F.substring_index(F.trim(after), " ", 1))
    wrapped = (length >= MIN_WRAPPED) & (needed > F.char_length(after)) & (needed > F.coalesce(F.char_length(before), F.lit(0)))
    return ~F.substring(line, -3, 3).rlike(SENTENCE_MARK) & (after.rlike(GOES_ON) | wrapped)


def line_passes(line: Column, ends: Column, run_length: Column) -> Column:
    """Whether one line is kept. Lines without a word are layout and always pass.

    `ends` says whether the lines that run on into each other hold a sentence mark, `run_length` how long they are.
    Marks are only counted in lines that hold any, which few lines do.
    """
    length = F.char_length(line)
    few = lambda mark, apart: F.regexp_count(line, F.lit(mark)) * apart <= length
    marks = few(SHOUT, 30) & few(MENU_SEPARATOR, 36) & few(SYMBOL, 30)
    passes = ends & (~line.rlike(f"{SHOUT}|{MENU_SEPARATOR}|{SYMBOL}") | marks) & ((run_length > NOTICE_LENGTH) | ~line.rlike(NOTICE))
    return passes | ~line.rlike(A_WORD_CHARACTER)


def _with_good_lines(df: DataFrame) -> DataFrame:
    """Adds `good`: the lines that pass, in order."""
    line = lambda i: F.get("lines", i)
    last = lambda i: (i == F.size("lines")) | ~runs_on(line(i - 2), line(i - 1), line(i))
    df = df.withColumn("ends", F.filter(F.sequence(F.lit(1), F.size("lines")), last))
    df = df.withColumn("runs", F.expr("transform(ends, (end, i) -> slice(lines, coalesce(get(ends, i - 1), 0) + 1, end - coalesce(get(ends, i - 1), 0)))"))
    df = df.withColumn("runs", F.transform("runs", lambda run: F.struct(
        run.alias("lines"), F.exists(run, lambda x: x.rlike(SENTENCE_MARK)).alias("ends"), F.char_length(F.array_join(run, " ")).alias("length")
    )))
    return df.withColumn("good", F.flatten(F.transform("runs", lambda run: F.filter(run["lines"], lambda x: line_passes(x, run["ends"], run["length"])))))


def _with_repeated_words(df: DataFrame) -> DataFrame:
    """Adds `n_repeat_words`: words inside a five-word window that the same text holds at least twice.

    Windows are compared by hash. Only texts with a repeated hash go on to sort
    their windows, which finds their places in n log n steps.
    """
    starts = F.when(F.size("words") >= WINDOW, F.sequence(F.lit(0), F.size("words") - WINDOW))
    df = df.withColumn("hashes", F.transform(starts, lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)])))
    # A hash and its place share one number, so that plain numbers are sorted: `bits` low bits hold the place.
    df = df.withColumn("bits", F.when(F.size(F.array_distinct("hashes")) < F.size("hashes"), F.greatest(F.length(F.bin(F.size("hashes"))), F.lit(PLACE_BITS))))
    numbered = F.expr("transform(hashes, (h, i) -> shiftleft(h, bits) | i)")
    df = df.withColumn("windows", F.when(F.col("bits").isNotNull(), F.sort_array(numbered)))
    df = df.withColumn("order", F.expr("transform(windows, w -> int(w & (shiftleft(1L, bits) - 1)))"))
    # In very long texts different hashes can agree in the bits left for them. Whole hashes are sorted then.
    mixed = F.expr("""
        exists(sequence(1, size(windows) - 1), i -> shiftright(get(windows, i) ^ get(windows, i - 1), bits) = 0
            AND get(hashes, get(order, i)) <> get(hashes, get(order, i - 1)))
    """)
    exact = F.expr("transform(sort_array(transform(hashes, (h, i) -> struct(h, i AS place))), w -> w.place)")
    df = df.withColumn("order", F.when(mixed, exact).otherwise(F.col("order")))
    df = df.withColumn("second", F.expr("""
        filter(sequence(1, size(order) - 1), i -> get(hashes, get(order, i)) = get(hashes, get(order, i - 1)))
    """))
    df = df.withColumn("places", F.expr("""
        sort_array(array_distinct(transform(concat(second, transform(second, i -> i - 1)), i -> bigint(get(order, i)))))
    """))
    covered = F.transform("places", lambda p, i: F.least(F.lit(WINDOW).cast("long"), F.get("places", i + 1) - p))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda a, n: a + n)
    return df.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long")))


def judge_documents(docs: DataFrame) -> DataFrame:
    """One row per document: the input row as struct `input`, its counts, `kept` and the cleaned `text`.

    Counts cover the whole original text. `bytes_removed` is the size of the
    lines that failed; `text` holds the other lines, unchanged and in order.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    df = docs.select(F.struct("*").alias("input"), words_of(F.col("text")).alias("words"), F.split(text, "\n").alias("lines"))
    df = _with_repeated_words(df)
    df = df.withColumn("spoken", F.filter("lines", lambda line: line.rlike(A_WORD_CHARACTER)))
    df = _with_good_lines(df)
    original = F.coalesce(F.col("input.text"), F.lit(""))
    df = df.select(
        "input",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count(original, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        (F.size("spoken") - F.size(F.array_distinct("spoken"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        (F.size("lines") - F.size("good")).cast("long").alias("n_lines_removed"),
        F.array_join("good", "\n").alias("text"),
    )
    size = lambda text: F.octet_length(F.coalesce(text, F.lit(""))).cast("long")
    df = df.withColumn("bytes", size(F.col("input.text"))).withColumn("bytes_removed", F.col("bytes") - size(F.col("text")))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    df = df.withColumn("base_failed", failed)
    return df.withColumn("kept", ~failed & (100 * F.col("bytes_removed") <= MAX_REMOVED_PERCENT * F.col("bytes")))


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, without their failed lines; all other columns unchanged but for `n_chars`."""
    # A filter right on the verdict would be moved before the steps above and repeat them all
    # in its condition; it can't be moved before an explode.
    judged = judge_documents(docs).select(F.explode(F.array(F.struct("kept", "text", "input"))).alias("judged")).where("judged.kept")
    changed = {"text": F.col("judged.text"), "n_chars": F.char_length("judged.text").cast("long")}
    return judged.select(*[(changed[c] if c in changed else F.col("judged.input")[c]).alias(c) for c in docs.columns])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the line-first cleaning for every document."""
    judged = judge_documents(read_table(spark, folder, "documents").select("doc_id", "text"))
    return judged.select(
        "input.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "n_lines_removed", "bytes_removed",
    )
