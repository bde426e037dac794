"""Quality rules for documents: a table of thresholds, one projection.

``RULES`` bounds ratios of a text; ``judge`` compiles the table into column
expressions, so a whole corpus is judged in one scan without a shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.words import SPACE, window_hashes, words

SYMBOLS = "#*$%&|<>"
REPEAT_WORDS = 5

#: Frequent short words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is that it for with "
    "le la les de des et un une que est "
    "der die das und ein eine ist nicht von mit "
    "el los las y en por con para del se"
).split()

#: Ratio, least and greatest value that a kept text may have.
RULES = (
    ("mean_word_chars", 2.0, 16.0),
    ("symbols_per_word", None, 0.3),
    ("stop_word_share", 0.02, None),
    ("repeated_line_share", None, 0.3),
)


def measure(documents: DataFrame) -> DataFrame:
    """doc_id and the counts that the rules compare; a null text is empty.

    Words are runs without ASCII white space.  Lines count if they hold a word.
    ``n_repeat_words`` is the number of words in five-word windows that the
    text has twice or more: sorted by hash, equal windows are neighbours, and
    their places, sorted again, cover the words.
    """
    count = lambda column: column.cast("long")
    text = F.coalesce("text", F.lit(""))
    without = lambda chars: F.char_length(F.translate(text, chars, ""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    near = lambda j: F.get(F.col("ordered"), j)["hash"]
    repeated = F.filter("ordered", lambda x, j: (x["hash"] == near(j - 1)) | (x["hash"] == near(j + 1)))
    cover = F.aggregate(
        F.sort_array(F.transform(repeated, lambda x: x["at"])),
        F.struct(F.lit(0).alias("covered"), F.lit(0).alias("end")),
        lambda s, at: F.struct((s["covered"] + at + REPEAT_WORDS - F.greatest(at, s["end"])).alias("covered"),
                               (at + REPEAT_WORDS).alias("end")))
    return (
        documents.select(
            "doc_id", words(F.col("text")).alias("words"), lines.alias("lines"),
            count(without(SPACE)).alias("word_chars"),
            count(F.char_length(text) - without(SYMBOLS)).alias("n_symbols"))
        .select(
            "doc_id", "word_chars", "n_symbols", count(F.size("words")).alias("n_words"),
            count(F.size("lines")).alias("n_lines"),
            count(F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
            count(F.size(F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS)))).alias("n_stop_words"),
            F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
        .withColumn("windows", window_hashes("hashes", REPEAT_WORDS))
        .withColumn("ordered", F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))))
        .withColumn("n_repeat_words", count(F.coalesce(cover["covered"], F.lit(0))))
        .drop("hashes", "windows", "ordered"))


def ratios() -> dict[str, Column]:
    """The ratios that rules may bound, over the columns of ``measure``."""
    per = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return {
        "mean_word_chars": per("word_chars", "n_words"),
        "symbols_per_word": per("n_symbols", "n_words"),
        "stop_word_share": per("n_stop_words", "n_words"),
        "repeated_line_share": per("n_dup_lines", "n_lines"),
    }


def judge(documents: DataFrame, rules=RULES, least_words: int = 10, most_repeated: int = 20) -> DataFrame:
    """Measure documents and say which to keep.

    ``base_failed``: fewer than ``least_words`` words, or over ``most_repeated``
    percent of them repeated.  ``broken`` names the other rules a text breaks;
    ``kept`` needs neither.
    """
    value = ratios()
    breaks = [F.when(reduce(Column.__or__, [test for test in (
        value[name] < low if low is not None else None,
        value[name] > high if high is not None else None) if test is not None]), F.lit(name))
        for name, low, high in rules]
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    broken = F.array_compact(F.array(*breaks)) if breaks else F.array().cast("array<string>")
    return (measure(documents).withColumns({"base_failed": failed, "broken": broken})
            .withColumn("kept", ~F.col("base_failed") & (F.size("broken") == 0)))
