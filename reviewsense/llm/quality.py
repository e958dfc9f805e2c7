"""Quality rules that clean line by line before they judge a document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewsense.llm.common import let, words

#: Phrases of page furniture; a line that has one is boilerplate.
BOILERPLATE = (
    "all rights reserved",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "use of cookies",
    "enable javascript",
    "click here",
    "skip to content",
    "subscribe to our newsletter",
    "lorem ipsum",
)
#: Signs that part the entries of menus and breadcrumb trails.
MENU_SIGNS = r"[|»›•·>]"
#: Signs that end or part sentences, in any script: punctuation that is neither a
#: bracket, dash or quotation mark nor one of the signs listed.
SENTENCE_SIGNS = r"[\p{Po}&&[^#%&*/@\\'\"·•†‡§¶‰]]"


def repeated_words(tokens: Column) -> Column:
    """Words that lie in a three-word window found twice or more in ``tokens``."""

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def count(rows: Column) -> Column:
            def twin(x: Column, k: Column) -> Column:
                before = F.get(rows, k - 1)["h"] == x["h"]
                after = F.get(rows, k + 1)["h"] == x["h"]
                return F.coalesce(before, F.lit(False)) | F.coalesce(after, F.lit(False))

            starts = F.array_sort(F.transform(F.filter(rows, twin), lambda x: x["i"]))
            return F.aggregate(
                starts,
                F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n")),
                lambda seen, i: F.struct(
                    i.alias("last"), (seen["n"] + F.least(F.lit(3), i - seen["last"])).alias("n")
                ),
                lambda seen: seen["n"],
            )

        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(
            let(placed, count)
        )

    windows = F.transform(
        F.sequence(F.lit(0), F.size(tokens) - 3),
        lambda i: F.xxhash64(F.get(tokens, i), F.get(tokens, i + 1), F.get(tokens, i + 2)),
    )
    return F.when(F.size(tokens) < 3, F.lit(0).cast("long")).otherwise(let(windows, covered))


def good_line(line: Column) -> Column:
    """Whether a line with words passes the three line rules.

    - navigation: a menu sign for at least every fourth word;
    - boilerplate: one of the furniture phrases;
    - punctuation: ten words or more without any sentence sign, or more than
      one character in ten from ``#*$%&|<>``.
    """
    n_words = F.size(words(line))
    menu = F.length(line) - F.length(F.regexp_replace(line, MENU_SIGNS, ""))
    signs = F.length(line) - F.length(F.translate(line, "#*$%&|<>", ""))
    furniture = F.lower(line).rlike("|".join(BOILERPLATE))
    unpunctuated = (n_words >= 10) & ~line.rlike(SENTENCE_SIGNS)
    return ~((menu * 4 >= n_words) & (menu > 0)) & ~furniture & ~unpunctuated & (signs * 10 <= F.length(line))


def judged_documents(docs: DataFrame, most_lost: float = 0.5) -> DataFrame:
    """Counts, cleaned text and verdict of every document.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, cleaned, kept``. ``cleaned`` has
    the lines that pass ``good_line``; blank lines stay. A document is rejected
    if it has fewer than 50 words, if over half of them are repeated, or if its
    failed lines hold more than ``most_lost`` of its characters. Null texts
    count as empty and are rejected. Every input row gives one row.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    lines = F.split(text, "\n")
    full = F.filter(lines, lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.select(
        "doc_id",
        text.alias("text"),
        let(
            words(text),
            lambda w: F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.aggregate(w, F.lit(0).cast("long"), lambda n, x: n + F.length(x)).alias("word_chars"),
                repeated_words(w).alias("n_repeat_words"),
            ),
        ).alias("w"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        let(full, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")).alias("n_dup_lines"),
        F.array_join(F.filter(lines, lambda x: ~x.rlike(r"[^\x20\x09-\x0D]") | good_line(x)), "\n").alias("cleaned"),
    )
    n, repeated = F.col("w.n_words"), F.col("w.n_repeat_words")
    failed = (n < 50) | (100 * repeated > 50 * n)
    return counted.select(
        "doc_id",
        n.alias("n_words"),
        F.col("w.word_chars").alias("word_chars"),
        "n_symbols",
        "n_dup_lines",
        repeated.alias("n_repeat_words"),
        failed.alias("base_failed"),
        "cleaned",
        (~failed & (F.length("cleaned") >= (1 - most_lost) * F.length("text"))).alias("kept"),
    )
