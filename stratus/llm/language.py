"""Language identification by known words, with character n-grams as fallback.

A known word counts with its log frequency in each language.  A word that training
never saw is scored by its character n-grams, the longest first: the first
length of which any n-gram is known decides.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.session import new_work_dir
from stratus.store import write_parquet

UNKNOWN = "und"
LONGEST_GRAM = 4
TRAINING_ROWS, KNOWN_WORDS, KNOWN_GRAMS = 20_000, 50_000, 50_000
_WORD = re.compile(r"[^\W\d_]+")
_REMEMBERED = 200_000


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies per language of words and n-grams, rows of one table."""
    languages: tuple[str, ...]
    known: dict[str, int]
    grams: dict[str, int]
    logs: np.ndarray

    def score(self, word: str) -> np.ndarray:
        """The log frequency of a word in each language."""
        row = self.known.get(word)
        if row is not None:
            return self.logs[row]
        marked = f"^{word}$"
        for size in range(min(LONGEST_GRAM, len(marked)), 0, -1):
            rows = [self.grams[gram] for gram in (marked[i:i + size] for i in range(len(marked) - size + 1))
                    if gram in self.grams]
            if rows:
                return self.logs[rows].mean(axis=0)
        return np.zeros(len(self.languages))


class _Scores(dict):
    """Rows of a table of word scores, filled as words are met.  Row 0 is for
    words without a letter, which say nothing."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.table = np.zeros((1024, len(model.languages)))
        self.used = 1

    def __missing__(self, word: str) -> int:
        if not any(map(str.isalpha, word)):
            self[word] = 0
            return 0
        if self.used == len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        self.table[self.used] = self.model.score(word)
        self[word] = self.used
        self.used += 1
        return self.used - 1


def predictor(model: LanguageModel) -> Callable[[str | None], tuple[str, float]]:
    """A function from text to the likeliest language and its share of the
    belief, 0 to 1.  Ties go to the first name; a text without letters, or a
    model without languages, gives ``UNKNOWN`` and 0."""
    scores = _Scores(model)

    def predict(text: str | None) -> tuple[str, float]:
        nonlocal scores
        if len(scores) > _REMEMBERED:
            scores = _Scores(model)
        rows = np.array(list(map(scores.__getitem__, _WORD.findall((text or "").lower()))), np.int64)
        count = np.count_nonzero(rows)
        if not count or not model.languages:
            return UNKNOWN, 0.0
        # Words of a text aren't independent: evidence grows with the root of their number.
        total = scores.table[rows].sum(axis=0) / count ** 0.5
        belief = np.exp(total - total.max())
        best = int(belief.argmax())
        return model.languages[best], float(belief[best] / belief.sum())

    return predict


def _most_frequent(counts: DataFrame, item: str, most: int) -> tuple[list[str], dict[tuple[str, str], int]]:
    """The ``most`` frequent items and their counts by language: a bounded table."""
    top = (counts.groupBy(item).agg(F.sum("n").alias("all"), F.collect_list(F.struct("lang", "n")).alias("each"))
           .orderBy(F.desc("all"), item).limit(most).select(item, "each").collect())
    return sorted(row[0] for row in top), {(row[0], each.lang): each.n for row in top for each in row[1]}


def train(labelled: DataFrame, rows: int = TRAINING_ROWS, words: int = KNOWN_WORDS,
          grams: int = KNOWN_GRAMS) -> LanguageModel:
    """Learn from text and lang of about ``rows`` labelled documents, chosen by
    a hash of their text.  Rows without text or lang teach nothing.  The model keeps
    the ``words`` and ``grams`` most frequent, which bounds its size."""
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    count = labelled.select("lang").count()
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(max(count, 1))) < rows)
    counted = (sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
               .groupBy("word", "lang").agg(F.count("*").alias("n")))
    found = write_parquet(counted, new_work_dir(labelled.sparkSession, "language"))
    marked = F.concat(F.lit("^"), "word", F.lit("$"))

    def pieces_of(size: int) -> Column:
        starts = F.sequence(F.lit(1), F.char_length(marked) - size + 1)
        return F.when(F.char_length(marked) >= size, F.transform(starts, lambda at: F.substr(marked, at, F.lit(size)))).otherwise(
            F.array().cast("array<string>"))

    pieces = F.flatten(F.array(*map(pieces_of, range(1, LONGEST_GRAM + 1))))
    parts = found.select("lang", "n", F.explode(pieces).alias("gram")).groupBy("gram", "lang").agg(F.sum("n").alias("n"))
    known, word_counts = _most_frequent(found, "word", words)
    short, gram_counts = _most_frequent(parts, "gram", grams)

    languages = tuple(sorted({lang for _, lang in word_counts}))
    column = {lang: i for i, lang in enumerate(languages)}

    def table(items: list[str], counts: dict[tuple[str, str], int]) -> np.ndarray:
        place = {item: i for i, item in enumerate(items)}
        values = np.full((len(items), len(languages)), 0.5)
        for (item, lang), n in counts.items():
            values[place[item], column[lang]] += n
        return np.log(values / np.maximum(values.sum(axis=0), 1))

    logs = np.concatenate([table(known, word_counts), table(short, gram_counts)])
    return LanguageModel(languages, {word: i for i, word in enumerate(known)},
                         {gram: len(known) + i for i, gram in enumerate(short)}, logs)


def predict(text: Column, model: LanguageModel, spark) -> Column:
    """The language of a text column, as a struct of lang_pred and score."""
    # Plain values, which executors can read without this library.
    shared = spark.sparkContext.broadcast((model.languages, model.known, model.grams, model.logs))

    @F.pandas_udf("lang_pred string, score double")
    def languages(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        guess = predictor(LanguageModel(*shared.value))
        for texts in batches:
            yield pd.DataFrame([guess(text) for text in texts], columns=["lang_pred", "score"])

    return languages(text)


def held_out(doc_id: Column) -> Column:
    """A quarter of all ids, never learned from, to measure accuracy on.  Null is not among them."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_languages(documents: DataFrame) -> DataFrame:
    """doc_id, held_out, lang_pred and score of every document."""
    model = train(documents.where(~held_out(F.col("doc_id"))))
    return (documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                             predict(F.col("text"), model, documents.sparkSession).alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))
