"""Secrets in texts: known forms, and strings that look random.

Two character Markov models, one of random strings and one of ordinary
identifiers, are trained from labelled samples.  A long token is a secret if the first
explains it better by ``LEAST_RATIO`` per character.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LEAST_RATIO = 1.0
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
TRAINING_TOKENS = 20_000

#: Kind, pattern and the group that must have a number of characters.
FORMS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 32),
)


class Span(NamedTuple):
    start: int
    rank: int
    end: int
    kind: str


def known_forms(text: str) -> list[Span]:
    """Spans of the forms above, each searched from left to right; matches that
    are too short are dropped."""
    return [Span(found.start(), rank, found.end(), kind)
            for rank, (kind, pattern, group, least) in enumerate(FORMS)
            for found in pattern.finditer(text) if found.end(group) - found.start(group) >= least]


def train(samples: DataFrame) -> np.ndarray:
    """Log-likelihood ratios of character pairs from rows of token and random,
    whether the token is a random string.  Pairs are counted by Spark; only
    their table, 128 by 128 by 2, is collected.  Nulls and other characters than ASCII count
    for nothing."""
    pairs = (samples.where("token is not null and random is not null and length(token) > 1")
             .select("random", "token", F.explode(F.expr("sequence(1, length(token) - 1)")).alias("at"))
             .select("random", F.expr("ascii(substr(token, at, 1))").alias("a"), F.expr("ascii(substr(token, at + 1, 1))").alias("b"))
             .where("a < 128 and b < 128").groupBy("random", "a", "b").count())
    counts = np.full((2, 128, 128), 0.05)
    for random, a, b, n in pairs.collect():
        counts[int(random), a, b] += n
    ordinary, chance = np.log(counts / counts.sum(axis=2, keepdims=True))
    return chance - ordinary


def random_ratio(token: str, ratios: np.ndarray) -> float:
    """The mean log-likelihood ratio per pair of characters of an ASCII token."""
    codes = np.frombuffer(token.encode("ascii"), np.uint8)
    return float(ratios[codes[:-1], codes[1:]].mean())


def finder(ratios: np.ndarray) -> Callable[[str | None], list[Span]]:
    """A function from text to all its secrets by start and kind.  Random
    strings are added where no known form lies; a null text has none."""
    def find(text: str | None) -> list[Span]:
        text = text or ""
        spans = sorted(known_forms(text))
        starts, furthest = [span.start for span in spans], [0]
        for span in spans:
            furthest.append(max(furthest[-1], span.end))
        # The spans that begin before a token ends, overlap it if the furthest of them goes past its start.
        spans += [Span(found.start(), len(FORMS), found.end(), "random") for found in TOKEN.finditer(text)
                  if furthest[bisect_left(starts, found.end())] <= found.start() and random_ratio(found[0], ratios) >= LEAST_RATIO]
        return sorted(spans)
    return find


def labelled_tokens(documents: DataFrame, tokens: int = TRAINING_TOKENS) -> DataFrame:
    """About ``tokens`` samples of each class: words of the documents as ordinary
    identifiers, joined in pairs as names are, also with a number, and digests in the usual alphabets and in
    letters alone as random strings."""
    spark: SparkSession = documents.sparkSession
    rows = documents.select("text").where("text is not null")
    some = rows.where(F.pmod(F.xxhash64("text"), F.lit(max(rows.count(), 1))) < max(1, tokens // 20))
    word = F.regexp_extract_all("text", F.lit(r"[A-Za-z]{3,}(?:[ _-][A-Za-z]{3,})?"), F.lit(0))
    ordinary = (some.select(F.explode(F.slice(F.shuffle(word, F.lit(0)), 1, 20)).alias("token"))
                .select(F.explode(F.array(
                    F.translate("token", " ", "_"), F.translate("token", " ", ""),
                    F.concat(F.translate("token", " ", "-"), (F.crc32("token") % 3000).cast("string")))).alias("token"), F.lit(False).alias("random")))
    digest = F.sha2(F.col("id").cast("string"), 256)
    chance = spark.range(tokens).select(F.explode(F.array(
        F.substring(digest, 1, 40), F.rtrim(F.base64(F.unhex(digest)), F.lit("=")),
        F.regexp_replace(F.base64(F.unhex(digest)), "[^A-Za-z]", ""))).alias("token"), F.lit(True).alias("random"))
    return ordinary.union(chance)


def secret_report(documents: DataFrame) -> DataFrame:
    """Counts and places of secrets in every document, as text for comparison."""
    shared = documents.sparkSession.sparkContext.broadcast(train(labelled_tokens(documents)))
    kinds = [kind for kind, *_ in FORMS]
    columns = [*(f"n_{kind}" for kind in kinds), "base", "spans"]

    @F.pandas_udf(", ".join([*(f"{name} long" for name in columns[:-2]), "base string", "spans string"]))
    def report(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        find = finder(shared.value)
        say = lambda spans: ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)
        for texts in batches:
            rows = []
            for text in texts:
                spans = find(text)
                base = [s for s in spans if s.rank < len(FORMS)]
                rows.append([*(sum(s.kind == kind for s in base) for kind in kinds), say(base), say(spans)])
            yield pd.DataFrame(rows, columns=columns)

    return documents.select("doc_id", report("text").alias("found")).select(
        "doc_id", *[f"found.{name}" for name in columns[:-2]], F.sha2("found.base", 256).alias("base_sha256"), "found.spans")


def mask_secrets(documents: DataFrame, mask: str = "[secret]") -> DataFrame:
    """Documents with every secret of their text replaced; overlapping spans
    are one.  Other columns, and null texts, stay as they are."""
    shared = documents.sparkSession.sparkContext.broadcast(train(labelled_tokens(documents)))

    @F.pandas_udf("string")
    def masked(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        find = finder(shared.value)

        def clean(text: str | None) -> str | None:
            parts, end = [], 0
            for span in find(text):
                if span.start >= end:
                    parts += [text[end:span.start], mask]
                end = max(end, span.end)
            return "".join([*parts, text[end:]]) if parts else text
        for texts in batches:
            yield texts.map(clean, na_action="ignore")

    return documents.withColumn("text", masked("text"))
