import re
from itertools import permutations

import pytest
from odd_documents import empty_documents, odd_documents, prose
import random

from tidemark.llm import filter_audit

LABELS = "doc_id long, quality int, toxic int"


def fails(text, same_at_smaller_id):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {name for name, failed in {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": re.search("[#$%&*|]", text),
        "E": same_at_smaller_id}.items() if failed}


def plain_audit(docs, labels):
    """Applies every order of the filters to every document, one by one."""
    rows = [(i, text or "", part or "") for i, text, part in docs]
    failed = [fails(text, any(t == text and None not in (i, j) and j < i for j, t, _ in rows)) for i, text, _ in rows]
    good = {i for i, quality, _ in labels if quality == 1 and i is not None}
    toxic = {i for i, _, t in labels if t == 1 and i is not None}
    out = {(part, "".join(order), step): [0] * 7 for *_, part in rows for order in permutations("ABCDE") for step in range(1, 6)}
    by_filter = {}
    for (i, _, part), bad in zip(rows, failed):
        for order in permutations("ABCDE"):
            gone = False
            for step, name in enumerate(order, 1):
                counts = out[part, "".join(order), step]
                now = name in bad and not gone
                for at, value in enumerate([not gone and not now, now, name in bad and gone, bad == {name},
                                            now and i in good, now and i in toxic]):
                    counts[at] += value
                by_filter[part, name] = by_filter.get((part, name), 0) + now
                gone |= now
    for (part, order, step), counts in out.items():
        counts[6] = by_filter[part, order[step - 1]]
    return {key: tuple(counts) for key, counts in out.items()}


@pytest.mark.parametrize("copies_at_once", [10_000, 2])
def test_every_order_equals_applying_it(spark, monkeypatch, copies_at_once):
    monkeypatch.setattr(filter_audit, "COPIES_AT_ONCE", copies_at_once)
    rng = random.Random(9)
    long = [prose(rng, 260) for _ in range(6)]
    texts = [*long, long[0], long[0], long[1] + " #", (long[2][:20] + " ") * 150, long[3].upper(), "SHORT &", long[0], None, ""]
    docs = [(i, t, ("a", "b", None)[i % 3]) for i, t in enumerate(texts)]
    docs += [docs[3], (None, long[0], "a"), (None, long[0], "b"), (2, long[1], "b")]
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 14)] + [(0, 1, None), (None, 1, 1), (77, 1, 1)]
    found = filter_audit.audit_filters(spark.createDataFrame(docs, "doc_id long, text string, source string"),
                                       spark.createDataFrame(labels, LABELS))
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()} == plain_audit(docs, labels)


def test_odd_documents_and_none(spark):
    labels = spark.createDataFrame([], LABELS)
    docs = odd_documents(spark)
    rows = filter_audit.audit_filters(docs, labels).where("step = 5").collect()
    assert len(rows) == 120 * docs.select("source").distinct().count()
    assert {r.kept for r in rows if r.part == "web"} == {rows[[r.part for r in rows].index("web")].kept}
    assert filter_audit.audit_filters(empty_documents(spark), labels).count() == 0
