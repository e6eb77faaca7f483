"""Line-first cleaning of documents, with DataFrame functions only.

Every line is judged by itself: by its punctuation, as navigation, and as
boilerplate. Lines that fail are removed. A document that loses too much of its
text that way is rejected, as are very short and very repetitive documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.llm.frames import once, pack, unpack

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
# Marks that running prose uses rarely: symbols, menu separators, and loud stops. One stop that ends a line is none.
MARKS = r"[#*$%&|<>{}\[\]\\^~=_+»›•·]|[!?](?![\"'”’)]*\s*$)|(?<=[!?])[!?]"
# A separator stands between two items. At the start of a line it marks a list.
MENU = r"(?<=[^\s|»›•·]\s{0,3})[|»›•·]"
# Phrases of page furniture rather than of a page's text.
BOILERPLATE = (
    r"(?i)\b(all rights reserved|terms of (use|service)|privacy policy|cookie (policy|settings)|"
    r"accept (all )?cookies|enable javascript|skip to (main )?content|sign in to continue|lorem ipsum)\b"
)

WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
# Per line: marks per 100 characters, and separators of a menu's short items per 100 characters.
MAX_MARKS = 8
# Fewer marks never fail a line, however short it is.
MIN_MARKS = 3
MAX_MENU = 5
# A phrase of page furniture fails a line only when the line holds little else.
BOILERPLATE_LINE_CHARS = 200
MIN_KEPT_PERCENT = 50

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept_percent", "kept"]


def judge_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures of each document, the verdict ``kept`` and the cleaned text ``clean_text``.

    A NULL or blank text has no words: all counts are 0, ``kept_percent`` is 0 and
    the document fails. Repeated rows are judged alike, each by itself. Input
    columns named like an added one are replaced.
    """
    return unpack(_judged(docs, text), docs.columns, *MEASURES, "clean_text")


def clean_documents(docs: DataFrame, text: str = "text", length: str = "n_chars") -> DataFrame:
    """The documents that pass, with their failed lines removed and ``length`` brought up to date."""
    passed = _judged(docs, text).where("kept")
    new = {text: F.col("clean_text"), length: F.length("clean_text").cast("long")}
    return passed.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def _judged(docs: DataFrame, text: str) -> DataFrame:
    rows = pack(docs, body=F.coalesce(docs[text], F.lit("")))
    rows = once(rows, words=F.array_remove(F.split("body", SPACE), ""), lines=F.split("body", "\n"))
    # Two hashes are equal only for equal windows, but for a chance of about 1 in 2**64 a pair.
    rows = once(
        rows,
        hashes=F.transform("words", lambda word: F.xxhash64(word)),
        worded=F.filter("lines", lambda line: line.rlike(WORD)),
        # Most texts have nothing that a line could fail for.
        clean_text=F.when(
            F.col("body").rlike(MARKS) | F.col("body").rlike(BOILERPLATE),
            F.array_join(F.filter("lines", lambda line: ~_fails(line)), "\n"),
        ).otherwise(F.col("body")),
    )
    starts = F.sequence(F.lit(0), F.size("hashes") - WINDOW)
    windows = F.transform(starts, lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(WINDOW)]))
    rows = once(rows, windows=F.when(F.size("hashes") >= WINDOW, windows).otherwise(F.array().cast("array<bigint>")))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    rows = once(
        rows,
        n_words=F.size("words").cast("long"),
        word_chars=F.length(F.array_join("words", "")).cast("long"),
        n_symbols=F.regexp_count("body", F.lit(SYMBOLS)).cast("long"),
        n_dup_lines=(F.size("worded") - F.size(F.array_distinct("worded"))).cast("long"),
        n_repeat_words=F.when(repeats, _repeated_words()).otherwise(0).cast("long"),
        kept_percent=F.coalesce(F.try_divide(100.0 * F.length("clean_text"), F.length("body")), F.lit(0.0)),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    rows = rows.withColumn("base_failed", failed)
    return rows.withColumn("kept", ~F.col("base_failed") & (F.col("kept_percent") >= MIN_KEPT_PERCENT))


def _fails(line: Column) -> Column:
    size = F.length(line)
    count = F.regexp_count(line, F.lit(MARKS))
    marks = (count >= MIN_MARKS) & (100 * count > MAX_MARKS * size)
    menu = 100 * F.regexp_count(line, F.lit(MENU)) > MAX_MENU * size
    furniture = (size <= BOILERPLATE_LINE_CHARS) & line.rlike(BOILERPLATE)
    return line.rlike(WORD) & (marks | menu | furniture)


def _repeated_words() -> Column:
    """Words inside windows that occur twice or more: equal windows are neighbours once sorted."""

    def repeated(placed: Column) -> Column:
        same = lambda x, i: F.coalesce(x["h"] == F.get(placed, i)["h"], F.lit(False))
        found = F.filter(placed, lambda x, i: same(x, i - 1) | same(x, i + 1))
        return F.sort_array(F.transform(found, lambda x: x["i"]))

    def covered(starts: Column) -> Column:
        new = F.transform(starts, lambda x, i: F.coalesce(F.least(F.lit(WINDOW), x - F.get(starts, i - 1)), F.lit(WINDOW)))
        return F.aggregate(new, F.lit(0), lambda total, n: total + n)

    # A one-element array gives its value a name, so that it is worked out once.
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.transform(F.transform(F.array(placed), repeated), covered)[0]
