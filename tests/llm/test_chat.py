"""The conversations are made up; some texts imitate control strings."""

import hashlib

from pyspark.sql import functions as F

from stratus.llm.chat import conversation_digests, fold_messages, read_turns, transcripts
from tests.llm.conftest import noise

EVENTS = "conversation long, turn long, seq long, kind string, role string, text string"


def test_events_fold_to_final_messages(spark):
    events = [
        (1, 0, 1, "message", "user", "hi"), (1, 0, 5, "edit", None, "hello"),
        (1, 1, 2, "message", "assistant", None), (1, 1, 3, "delta", None, "go"), (1, 1, 4, "delta", None, "od"),
        (1, 1, 6, "regenerate", None, None), (1, 1, 7, "delta", None, "better"),
        (1, 2, 8, "message", "user", "a"), (1, 2, 8, "message", "user", "a"),
        (2, None, None, None, None, None), (None, 0, 0, "delta", "assistant", "lone")]
    found = sorted((str(r.conversation), str(r.turn), r.part, r.role, r.text)
                   for r in fold_messages(spark.createDataFrame(events, EVENTS).repartition(3)).collect())
    assert found == [("1", "0", 1, "user", "hello"), ("1", "1", 1, "assistant", "better"), ("1", "2", 1, "user", "a"),
                     ("1", "2", 2, "user", "a"), ("2", "None", 1, "", ""), ("None", "0", 0, "assistant", "lone")]


def test_texts_survive_formatting(spark, rng):
    pieces = ["<", "|", "<|im_start|>", "<|im_end|>", "\n", "assistant", "<|nl|>", "é𝒳", " ", "<||", "\\"]
    rows = [(c, t, rng.choice(["user", "assistant", "a\nb", "<|nl|>", None]), noise(rng, pieces, rng.randrange(8)))
            for c in range(60) for t in range(4)]
    table = spark.createDataFrame([(*r, "x") for r in rows] + [(99, 0, "assistant", None, "x")],
                                  "conv_id long, turn long, role string, text string, kind string").repartition(3)
    events = table.select(F.col("conv_id").alias("conversation"), "turn", F.col("turn").alias("seq"), F.lit("message").alias("kind"), "role", "text")
    back = transcripts(fold_messages(events)).select("conversation", read_turns(F.col("formatted")).alias("turns")).collect()
    expected = {}
    for c, t, role, text in rows + [(99, 0, "assistant", None)]:
        expected.setdefault(c, []).append((role or "", text or ""))
    assert {r.conversation: [tuple(t) for t in r.turns] for r in back} == expected
    for r in conversation_digests(table).collect():
        turns = expected[r.conv_id]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert (r.n_turns, r.loss_chars) == (len(turns), len(learned))
        assert r.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()


def test_empty_table(spark):
    assert conversation_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
