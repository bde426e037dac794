import math
import os
import re
from collections import Counter

from pyspark.sql import functions as F

from stratus.llm.language import document_languages, predictor, train


def test_held_out_documents_are_recognised(spark):
    documents = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    found = document_languages(documents).join(documents.select("doc_id", "lang"), "doc_id").where("held_out")
    right, count = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert count > 150 and right >= 0.98


def test_unseen_words_fall_back_to_their_letters(frame):
    rows = [("nation station relation", "en"), ("zeitung meinung heizung", "de"), (None, "en"), ("lost", None)] * 5
    guess = predictor(train(frame([(t, lang, 1) for t, lang in rows], "text string, lang string, word long")))
    assert guess("vibration")[0] == "en" and guess("wohnung")[0] == "de"
    assert [guess(text) for text in (None, "", "12 ² _ !")] == [("und", 0.0)] * 3
    assert 0 <= guess("nation " * 100_000)[1] <= 1


def plain_scores(rows, text):
    """The belief in each language, from counts of whole words and of their n-grams."""
    words = Counter((word, lang) for said, lang in rows for word in said.split())
    grams = Counter()
    for (word, lang), n in words.items():
        marked = f"^{word}$"
        for size in range(1, 5):
            for at in range(len(marked) - size + 1):
                grams[marked[at:at + size], lang] += n
    langs = sorted({lang for _, lang in rows})

    def logs(item, counts):
        items = {key for key, _ in counts}
        return [math.log((counts[item, lang] + 0.5) / sum(counts[key, lang] + 0.5 for key in items)) for lang in langs]

    total, found = [0.0] * len(langs), re.findall(r"[^\W\d_]+", text.lower())
    for word in found:
        if any(words[word, lang] for lang in langs):
            parts = [logs(word, words)]
        else:
            marked = f"^{word}$"
            lengths = [[marked[at:at + size] for at in range(len(marked) - size + 1)] for size in (4, 3, 2, 1)]
            known = [[logs(g, grams) for g in some if any(grams[g, lang] for lang in langs)] for some in lengths]
            parts = next((some for some in known if some), [[0.0] * len(langs)])
        total = [t + sum(p[k] for p in parts) / len(parts) for k, t in enumerate(total)]
    belief = [math.exp((t - max(total)) / len(found) ** 0.5) for t in total]
    return langs[belief.index(max(belief))], max(belief) / sum(belief)


def test_scores_equal_a_plain_calculation(frame, rng):
    syllables = ["ta", "ri", "on", "ung", "el"]
    word = lambda: "".join(rng.choices(syllables, k=rng.randrange(1, 4)))
    rows = [(" ".join(word() for _ in range(6)), rng.choice(["en", "de", "fr"])) for _ in range(40)]
    guess = predictor(train(frame(rows, "text string, lang string")))
    for _ in range(60):
        text = " ".join([word() for _ in range(rng.randrange(1, 6))] + ["xq"] * rng.randrange(2))
        lang, score = guess(text)
        expected, share = plain_scores(rows, text)
        assert abs(score - share) < 1e-9 and (lang == expected or abs(share - 0.5) < 1e-6)


def test_without_labels_all_is_unknown(frame):
    schema = "doc_id long, text string, lang string"
    assert [r.lang_pred for r in document_languages(frame([(1, "some words", None)], schema)).collect()] == ["und"]
    assert document_languages(frame([], schema)).count() == 0
