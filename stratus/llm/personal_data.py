"""Personal data in texts: patterns propose spans, checksums confirm them, and
words just before a span adjust its score.

Spans count code points, the end excluded.  Every kind is searched from left to
right without overlap; a proposal that fails its check is dropped as a whole.
The patterns hold on to what they have read (possessive quantifiers) and start
at the head of a run only, which finds the same spans in linear time.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _digit_count(found: Column, least: int, most: int) -> Column:
    return F.char_length(_digits(found)).between(least, most)


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def add(s: Column, c: Column) -> Column:
        value = c.cast("int") * F.when(s["twice"], 2).otherwise(1)
        return F.struct((s["sum"] + value - F.when(value > 9, 9).otherwise(0)).alias("sum"),
                        (~s["twice"]).alias("twice"))
    each = F.filter(F.split(F.reverse(digits), ""), lambda c: c != "")
    start = F.struct(F.lit(0).alias("sum"), F.lit(False).alias("twice"))
    return F.aggregate(each, start, add)["sum"] % 10 == 0


def mod97(account: Column) -> Column:
    """Whether an IBAN, spaces allowed, leaves 1 when divided by 97."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4))
    each = F.filter(F.split(turned, ""), lambda c: c != "")
    return F.aggregate(each, F.lit(0), lambda rest, c: F.when(
        c >= "A", (rest * 100 + F.ascii(c) - 55) % 97).otherwise((rest * 10 + F.ascii(c) - 48) % 97)) == 1


class Kind(NamedTuple):
    """``certain``: kept whatever its score.  Without it a span needs a score of
    ``LEAST_SCORE``, ``score`` plus ``CONTEXT_SCORE`` for a word of ``context``."""
    name: str
    hint: str
    pattern: str
    confirm: Callable[[Column], Column]
    context: str
    score: float
    certain: bool


LEAST_SCORE, CONTEXT_SCORE, CONTEXT_CHARS = 0.6, 0.3, 40
_BYTE = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

KINDS = (
    Kind("email", "@",
         r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), "mail|contact|write", 0.7, True),
    Kind("ip", ".", r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda m: F.rlike(m, F.lit(rf"^{_BYTE}(\.{_BYTE}){{3}}$")), "address|host|server|login", 0.6, True),
    Kind("card", "", r"[0-9](?:[ -]?[0-9])++",
         lambda m: F.when(_digit_count(m, 12, 19), luhn(_digits(m))).otherwise(False), "card|credit|visa", 0.6, True),
    Kind("phone", "+", r"\+[0-9][ ().0-9-]+[0-9]",
         lambda m: _digit_count(m, 9, 15), "phone|call|mobile|tel", 0.6, True),
    Kind("iban", "", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         mod97, "iban|account|bank|konto|cuenta|compte", 0.7, False),
    Kind("ssn", "-", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         lambda m: ~F.rlike(m, F.lit("^(000|666|9)|-00-|-0000$")), "ssn|social security", 0.4, False),
)

_BLOCK = 256
_SPAN = "array<struct<start:int,rank:int,end:int,kind:string,score:double>>"


def _spans(rank: int, kind: Kind, pieces: Column) -> Column:
    """The confirmed spans of a kind.  ``pieces`` zips the text between matches
    with the matches, so their lengths add up to places in the text.

    Places are counted in blocks, each from 0 and then moved to the end of those before it.
    An array that grows is copied at every step, so none may have all matches.
    """
    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.char_length(piece["gap"])
        end = start + F.coalesce(F.char_length(piece["found"]), F.lit(0))
        near = F.lower(F.right(piece["gap"], F.lit(CONTEXT_CHARS)))
        score = F.lit(kind.score) + F.when(F.rlike(near, F.lit(kind.context)), CONTEXT_SCORE).otherwise(0.0)
        holds = piece["found"].isNotNull() & kind.confirm(piece["found"])
        if not kind.certain:
            holds = holds & (score >= LEAST_SCORE)
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        F.lit(kind.name).alias("kind"), F.least(score, F.lit(1.0)).alias("score"))
        return F.struct(end.alias("at"), F.when(
            holds, F.concat(state["spans"], F.array(span).cast(_SPAN))).otherwise(state["spans"]).alias("spans"))

    def count(block: Column) -> Column:
        return F.aggregate(block, F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans")), step)

    def move(blocks: Column) -> Column:
        ends = F.aggregate(blocks, F.array(F.lit(0)), lambda ends, block: F.array_append(ends, F.element_at(ends, -1) + block["at"]))
        return F.flatten(F.zip_with(blocks, ends, lambda block, before: F.transform(
            F.coalesce(block["spans"], F.array().cast(_SPAN)), lambda s: F.struct(
                (s["start"] + before).alias("start"), s["rank"].alias("rank"), (s["end"] + before).alias("end"),
                s["kind"].alias("kind"), s["score"].alias("score")))))

    def cut(all_: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(all_) - 1) / _BLOCK).cast("int")),
                           lambda number: count(F.slice(all_, number * _BLOCK + 1, _BLOCK)))

    # Each result is the argument of the next function, so it is computed once.
    return _bind(_bind(pieces, cut), move)


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    return F.transform(F.array(value), use)[0]


def find_personal_data(documents: DataFrame, kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """doc_id and ``spans``: start, end, kind and score of all personal data,
    ordered by start and then kind as listed.  A null text has none."""
    text = F.coalesce("text", F.lit(""))
    pieces = {}
    for kind in kinds:
        has = F.contains(text, F.lit(kind.hint)) if kind.hint else F.rlike(text, F.lit("[0-9]"))
        pieces[f"_{kind.name}"] = F.when(has, F.arrays_zip(
            F.split(text, kind.pattern, -1).alias("gap"),
            F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("found")))
    found = documents.select("doc_id", *[column.alias(name) for name, column in pieces.items()])
    none = F.array().cast(_SPAN)
    return found.select("doc_id", F.sort_array(F.concat(*[
        F.when(F.col(f"_{kind.name}").isNotNull(), _spans(rank, kind, F.col(f"_{kind.name}"))).otherwise(none) for rank, kind in enumerate(kinds)])).alias("spans"))


def personal_data_report(documents: DataFrame) -> DataFrame:
    """Counts and places of personal data per document, as text for comparison."""
    say = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = [kind.name for kind in KINDS if kind.certain]
    count = lambda name: F.size(F.filter("spans", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")
    return find_personal_data(documents).select(
        "doc_id", *[count(name) for name in base],
        F.sha2(say(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        say(F.col("spans")).alias("spans"))
