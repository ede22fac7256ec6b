import random
from collections import Counter

from odd_documents import empty_documents, odd_documents, prose
from pyspark.sql import functions as F

from tidemark.llm import repeated_bytes
from tidemark.llm.repeated_bytes import as_text, drop_repeated_bytes


def by_windows(texts, length):
    """Count every window and mark those seen twice."""
    texts = [(t or "").encode() for t in texts]
    seen = Counter(hash(t[i:i + length]) for t in texts for i in range(len(t) - length + 1))
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[hash(t[i:i + length])] > 1:
                gone[i:i + length] = b"\1" * length
        yield bytes(b for b, g in zip(t, gone) if not g), len(t), sum(gone), sum(map(bool, bytes(gone).split(b"\0")))


def check(docs, length=200):
    rows = drop_repeated_bytes(docs, length=length).select("text", "kept", "n_bytes", "n_removed", "n_spans").collect()
    assert len(rows) == docs.count()
    assert [(bytes(r.kept), *r[2:]) for r in rows] == list(by_windows([r.text for r in rows], length))
    return sum(r.n_removed for r in rows)


def test_equals_counting_all_windows(spark):
    docs = odd_documents(spark)
    assert check(docs, length=100) > 0


def test_crowded_keys_are_counted_by_window(spark, monkeypatch):
    monkeypatch.setattr(repeated_bytes, "CROWD_BYTES", 0)
    rng = random.Random(8)
    passage = prose(rng, 50)
    between = [(i, f"{prose(rng, 60)} {passage} {prose(rng, 60)}") for i in range(100, 160)]
    docs = odd_documents(spark).select("doc_id", "text")
    assert check(docs.union(spark.createDataFrame(between, docs.schema)), length=100) > 60 * len(passage)


def test_no_documents(spark):
    assert drop_repeated_bytes(empty_documents(spark)).count() == 0


def test_long_texts_are_worked_on_in_blocks(spark):
    rng = random.Random(5)
    text = prose(rng, 110_000)
    edge = repeated_bytes.STARTS_AT_ONCE
    assert len(text) > edge + 1000
    rows = [(1, text), (2, prose(rng, 50) + text[edge - 300:edge + 400]), (3, text[edge - 150:edge + 60])]
    assert check(spark.createDataFrame(rows, "doc_id long, text string")) == 700 + 700 + 210


def test_cut_characters_do_not_stay(spark):
    kept = spark.createDataFrame([(bytearray("é".encode()[1:] + "aé".encode()),)], "kept binary")
    assert kept.select(as_text(F.col("kept"))).first()[0] == "aé"
