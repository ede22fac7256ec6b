"""Near-duplicate search against brute force; the risk model's guarantees."""

from __future__ import annotations

import itertools
import random

import pandas as pd
import pytest
import regex
from pyspark.sql import functions as F

from compare import data_dir
from tidemark.operators import similarity
from tidemark.sources import tables

WORD = regex.compile(r"[\p{L}\p{N}]+")


def _brute_force_pairs(catalogue: pd.DataFrame, threshold: float) -> dict:
    words: dict[int, set] = {}
    for ind, text in zip(catalogue["indicator_id"], catalogue["definition"]):
        if ind is None or pd.isna(ind) or not isinstance(text, str):
            continue
        words.setdefault(int(ind), set()).update(WORD.findall(text.casefold()))
    words = {k: v for k, v in words.items() if v}
    out = {}
    for a, b in itertools.combinations(sorted(words), 2):
        s = len(words[a] & words[b]) / len(words[a] | words[b])
        if s >= threshold:
            out[(a, b)] = s
    return out


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_similar_pairs_match_brute_force(spark, scale):
    folder = data_dir(scale)
    want = _brute_force_pairs(pd.read_parquet(f"{folder}/indicator_catalogue.parquet"), 0.8)
    got = {(r.id_a, r.id_b): r.similarity
           for r in similarity.similar_pairs(tables.catalogue_feed(spark, folder), 0.8).collect()}
    assert set(got) == set(want)
    for pair, s in got.items():
        assert s == pytest.approx(want[pair])


def test_similar_pairs_ignore_case_order_and_repeats(spark):
    # Made-up definitions: the same words in another order, case and with repeats.
    cat = spark.createDataFrame(
        [(1, "Rate of hospital admissions, per 100 000"), (2, "per 100 000: ADMISSIONS rate of hospital"),
         (2, "hospital hospital"), (3, "Something else entirely"), (4, None), (5, "Straße ΟΔΟΣ"), (6, "STRASSE οδος")],
        "indicator_id bigint, definition string",
    )
    rows = similarity.similar_pairs(cat, 0.8).collect()
    assert sorted((r.id_a, r.id_b, r.similarity) for r in rows) == [(1, 2, 1.0), (5, 6, 1.0)]


def _common_word_catalogue(spark, n: int):
    """Made-up definitions of 1 to 50 of the same 80 words, every third one a near copy of the one before."""
    draw, rows = random.Random(4), []
    for i in range(n):
        words = rows[-1][1].split()[draw.randrange(3):] if i % 3 == 2 else draw.choices(range(80), k=draw.randint(1, 70))
        rows.append((i, " ".join(map(str, words))))
    return spark.createDataFrame(rows, "indicator_id bigint, definition string")


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_similar_pairs_without_rare_words_match_brute_force(spark, threshold):
    catalogue = _common_word_catalogue(spark, 400)
    want = _brute_force_pairs(catalogue.toPandas(), threshold)
    got = similarity.similar_pairs(catalogue, threshold).collect()
    assert want and {(r.id_a, r.id_b): r.similarity for r in got} == pytest.approx(want) and len(got) == len(want)


def test_common_words_make_few_candidates(spark):
    words = similarity.definition_words(_common_word_catalogue(spark, 1500))
    sets = words.groupBy(F.col("indicator_id").alias("set_id")).agg(F.collect_list("word").alias("words"))
    assert similarity._candidates(sets, 0.8).count() < 2 * 1500  # of over a million pairs
