import math
import random
import re
from collections import Counter

import pytest
from odd_documents import empty_documents, odd_documents, prose

from tidemark.llm.quality import drop_poor_documents, judge_quality


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    again = {i + j for i, w in enumerate(windows) if seen[w] > 1 for j in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))


def test_counts_equal_plain_ones(spark):
    docs = odd_documents(spark)
    texts = {}
    for r in docs.collect():
        texts.setdefault(r.doc_id, []).append(plain_counts(r.text))
    rows = judge_quality(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        counts = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert counts in texts[r.doc_id]
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.base_failed and r.kept)
    assert judge_quality(empty_documents(spark)).count() == 0


def test_text_unlike_its_language_goes(spark):
    rng = random.Random(8)
    good = [(i, prose(rng, rng.choice([30, 150, 600])), "en") for i in range(60)]
    poor = [(100, "".join(rng.choice("0123456789#$%&*<>= ") for _ in range(3000)), "en"),
            (101, " ".join(rng.choice(["THE", "BUY", "NOW", "9,99"]) + str(i) for i in range(500)), "en")]
    docs = spark.createDataFrame(good + poor, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in drop_poor_documents(docs).collect()) == [i for i, *_ in good]


@pytest.mark.parametrize("column", ["lang", "text"])
def test_a_column_may_be_all_null(spark, column):
    docs = odd_documents(spark).selectExpr("doc_id", *(f"{'null' if c == column else c}::string {c}" for c in ("lang", "text")))
    assert judge_quality(docs).count() == docs.count()


def test_a_rare_language_is_held_against_all_others(spark):
    rng = random.Random(11)
    docs = [(i, prose(rng, 300), "en") for i in range(60)]
    docs += [(100, "#$% ^^^ *** ~~~ " * 200 + " ".join(f"={i}=" for i in range(300)), "symbols"),
             (101, "".join(rng.choice("漢字仮名交文書語彙多様") for _ in range(900)).replace("字字", "。"), "ja"), (102, prose(rng, 300), None)]
    kept = {r.doc_id: r.kept for r in judge_quality(spark.createDataFrame(docs, "doc_id long, text string, lang string")).collect()}
    assert not kept[100] and kept[102] and sum(kept.values()) == 61  # the one in Japanese has a single word


def plain_distance(p, q):
    """Jensen-Shannon distance, from its definition."""
    def part(x, y):
        return sum(a * math.log2(2 * a / (a + b)) for a, b in zip(x, y) if a > 0)
    return math.sqrt(max((part(p, q) + part(q, p)) / 2, 0))


def test_distances_and_verdicts_equal_plain_ones(spark):
    rng = random.Random(12)
    texts = [prose(rng, rng.choice([120, 400])) for _ in range(50)] + ["The end of the day. " + prose(rng, 200).upper(), prose(rng, 250).replace("a", "7")]
    histograms = [([sum(f(c) for c in t) for f in CLASSES], t) for t in texts]
    shares = [[n / len(t) for n in counts] for counts, t in histograms]
    usual = [sorted(column)[(len(column) - 1) // 2] for column in zip(*shares)]
    usual = [u / sum(usual) for u in usual]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    for r in judge_quality(docs).collect():
        distance = plain_distance(shares[r.doc_id], usual)
        assert abs(r.char_distance - distance) < 1e-3
        assert r.kept == (not r.base_failed and distance <= 0.1 + 70 / len(texts[r.doc_id]) and r.word_distance <= 0.2 + 12 / r.n_words)


#: The classes of ASCII characters: lower and upper case, other letters, numbers, sentence marks, other marks, space.
CLASSES = (str.islower, str.isupper, lambda c: False, str.isdigit, lambda c: c in ".,;:?'\"()-", lambda c: c in "#$%", str.isspace)
