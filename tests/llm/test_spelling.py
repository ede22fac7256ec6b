import random
import re
from collections import Counter

import pytest
from odd_documents import empty_documents, odd_documents

from tidemark.llm.spelling import group_variants, words_of


def one_off(a, b):
    """Whether one inserted, deleted or replaced character makes b of a."""
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a != b and (a[same + 1:] == b[same + 1:] or a[same + 1:] == b[same:] or a[same:] == b[same + 1:])


def plain_variants(words, min_length, min_count, ratio):
    counts = {w: n for w, n in Counter(words).items() if w is not None and len(w) >= min_length and n >= min_count}
    near = {w: [v for v in counts if one_off(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= ratio * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items())


def rows(df):
    return sorted((tuple(r) for r in df.select("word", "form", "root", "n", "n_near", "form_n").collect()), key=lambda r: r[0])


@pytest.mark.parametrize("group_limit", [50_000, 7])
def test_variants_equal_comparing_all_words(spark, group_limit):
    rng = random.Random(5)
    words = [None, "", "a", "é" * 40, "é" * 39, "é" * 40, "漢字漢字", "漢字漢", "🙂🙂🙂", "🙂🙂"]
    for _ in range(250):  # made-up words over few letters, many of them near others
        words += ["".join(rng.choice("abé") for _ in range(rng.randint(2, 7)))] * rng.choice([1, 1, 2, 4, 9, 40])
    words += ["chainword"] * 60 + ["chainwod"] * 12 + ["chainod"] * 3 + ["chaind"]  # each is a variant of the one before
    rng.shuffle(words)
    frame = spark.createDataFrame([(w,) for w in words], "word string")
    assert rows(group_variants(frame, min_length=2, min_count=1, ratio=3, group_limit=group_limit)) == plain_variants(words, 2, 1, 3)


def test_words_of_documents(spark):
    docs = odd_documents(spark)
    want = Counter()
    for r in docs.collect():
        runs = re.findall("[A-Za-zÀ-ÿ]+", r.text or "")
        want.update((r.doc_id, re.sub("[A-Z]", lambda m: m[0].lower(), run)) for run in runs)
    assert Counter((r.id, r.word) for r in words_of(docs).collect()) == want
    assert group_variants(words_of(docs)).count() == len(plain_variants([w for (_, w), n in want.items() for _ in range(n)], 7, 2, 10))
    assert group_variants(words_of(empty_documents(spark))).count() == 0
    with pytest.raises(ValueError):
        group_variants(words_of(docs), ratio=1)
