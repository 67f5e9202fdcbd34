"""Line-first cleaning: drop bad lines, then documents that lose too much.

Every line is judged alone by its punctuation, by signs of navigation and by
boilerplate phrases.  Lines that fail are removed; a document is rejected if
the removed lines hold too much of its text, or if the whole text is too
short or too repetitive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .arrow import quoted, without
from .expressions import count_matches, let, split_words

WORD_BREAK = r"[\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
#: What separates the entries of menus and link lists.
MENU_MARK = r"[|»›•·]"
SENTENCE_MARK = r"[.!?…:;。！？؟۔।]"
#: Phrases of page furniture, in lower case.
BOILERPLATE = ("all rights reserved", "enable javascript", "javascript is disabled", "cookie policy",
               "we use cookies", "privacy policy", "terms of use", "terms of service", "click here",
               "sign up for our newsletter", "subscribe to our", "lorem ipsum", "back to top")
JUDGED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines_removed",
          "chars_removed", "clean_text", "base_failed", "kept")


def line_fails(line: Column) -> Column:
    """Whether a line breaks the punctuation, navigation or boilerplate rule.

    Punctuation: a symbol run or a doubled ``!`` or ``?`` for every third word,
    or over 30 words without any sentence mark.  Navigation: at least three
    menu marks, and one for every third word.
    """
    words = F.size(split_words(line, WORD_BREAK))
    marks = F.size(F.split(line, r"[#*$%&<>]{2,}|[!?]{2,}")) - 1
    menu = count_matches(line, MENU_MARK)
    return ((marks >= 2) & (marks * 3 >= words)
            | (menu >= 3) & (menu * 3 >= words)
            | (words > 30) & ~line.rlike(SENTENCE_MARK)
            | F.lower(line).rlike("|".join(BOILERPLATE)))


def repeated_words(words: Column, window: int = 8) -> Column:
    """Words inside any run of ``window`` words that the array holds at least twice."""

    def covered(starts: Column) -> Column:
        first = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        step = lambda a, i: F.struct(
            (a["n"] + F.least(F.lit(window), i + window - a["end"])).alias("n"), (i + window).alias("end"))
        return F.aggregate(starts, first, step, lambda a: a["n"])

    def twice(runs: Column) -> Column:
        same = lambda x, k: F.coalesce(F.get(runs, k)["run"] == x["run"], F.lit(False))
        found = F.filter(runs, lambda x, k: same(x, k - 1) | same(x, k + 1))
        return F.sort_array(F.transform(found, lambda x: x["at"]))

    runs = F.transform(F.sequence(F.lit(1), F.size(words) - window + 1),
                       lambda i: F.xxhash64(F.slice(words, i, window)))
    count = let(runs, lambda r: F.when(
        F.size(F.array_distinct(r)) < F.size(r),
        covered(let(F.sort_array(F.transform(r, lambda h, i: F.struct(h.alias("run"), i.alias("at")))), twice)))
        .otherwise(0))
    return F.when(F.size(words) < window, 0).otherwise(count)


def judge_lines(docs: DataFrame, text: str = "text", min_words: int = 20,
                max_repeat_percent: int = 30, max_lost_percent: int = 50) -> DataFrame:
    """``docs`` with text measures, the cleaned text and the verdict ``kept``.

    ``base_failed`` marks texts under ``min_words`` words or with over
    ``max_repeat_percent`` of them in repeated runs of eight.  ``kept`` is false
    for those and for texts whose failing lines hold over ``max_lost_percent``
    of their characters.  A null text counts as empty and fails; its
    ``clean_text`` is empty.  Input columns named like an added one are replaced.
    """
    count = lambda c: c.cast("long")
    body = F.coalesce(quoted(text).cast("string"), F.lit(""))
    rows = (docs.withColumn("_text", body)
            .withColumn("_words", split_words(F.col("_text"), WORD_BREAK))
            .withColumn("_lines", F.split("_text", "\n"))
            .withColumn("_bad", F.transform("_lines", line_fails)))
    filled = F.filter("_lines", lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    good = F.filter("_lines", lambda x, i: ~F.get(F.col("_bad"), i))
    kept = without(docs, list(JUDGED))
    rows = rows.select(
        *[quoted(c) for c in kept.columns],
        count(F.size("_words")).alias("n_words"),
        count(F.length(F.array_join("_words", ""))).alias("word_chars"),
        count(count_matches(F.col("_text"), SYMBOL)).alias("n_symbols"),
        count(let(filled, lambda x: F.size(x) - F.size(F.array_distinct(x)))).alias("n_dup_lines"),
        count(repeated_words(F.col("_words"))).alias("n_repeat_words"),
        count(F.size(F.filter("_bad", lambda b: b))).alias("n_lines_removed"),
        count(F.length("_text")).alias("_chars"),
        F.array_join(good, "\n").alias("clean_text"))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    lost = F.col("_chars") - F.length("clean_text")
    return (rows.withColumn("chars_removed", count(lost))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (100 * F.col("chars_removed") <= max_lost_percent * F.col("_chars")))
            .select(*[quoted(c) for c in kept.columns], *JUDGED))
