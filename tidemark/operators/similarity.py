"""Near-duplicate catalogue definitions, by Jaccard similarity of their word sets.

An exact set-similarity join in four distributed steps, without comparing
every pair of indicators:

1. Words of each indicator (maximal runs of Unicode letters or digits,
   case-folded).  Indicators with the same words share one word set.
2. Candidates.  Two sets with Jaccard similarity at least ``t`` differ in at
   most ``d = (1 - t) / (1 + t) * (n_a + n_b)`` words.  All words are dealt
   into more than ``d / 2`` parts by their hash, so in some part the two sets
   differ in one word at most.  Such parts are found by equality: each part
   has a key, and is looked up by its own key and by those without one of its
   words.  This needs no rare words, and its rows grow with the words only.
3. Verification: the exact similarity of every candidate pair of word sets.
4. The indicators of each similar pair of word sets, and those with the same one.

Nothing is sampled, so every qualifying pair is found.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.cleaning import case_folded

# Letters or digits of any script.
WORD_PATTERN = r"[\p{L}\p{N}]+"


def definition_words(catalogue: DataFrame, column: str = "definition") -> DataFrame:
    """Distinct (indicator_id, word) over all of an indicator's catalogue rows."""
    words = F.regexp_extract_all(case_folded(F.col(column)), F.lit(WORD_PATTERN), 0)
    return (
        catalogue.where(F.col("indicator_id").isNotNull())
        .select("indicator_id", F.explode(words).alias("word"))
        .distinct()
    )


def similar_pairs(catalogue: DataFrame, threshold: float = 0.8, column: str = "definition") -> DataFrame:
    """Unordered pairs of indicators whose definitions have Jaccard similarity >= ``threshold``."""
    indicators = definition_words(catalogue, column).groupBy("indicator_id").agg(
        F.array_sort(F.collect_list("word")).alias("words")).persist()
    sets = indicators.groupBy("words").agg(F.min("indicator_id").alias("set_id")).persist()
    a, b = (sets.select(F.col("set_id").alias(f"set_{x}"), F.col("words").alias(f"words_{x}")) for x in "ab")
    shared = F.size(F.array_intersect("words_a", "words_b"))
    alike = (
        _candidates(sets, threshold).join(a, "set_a").join(b, "set_b")
        .select("set_a", "set_b", (shared / (F.size("words_a") + F.size("words_b") - shared)).alias("similarity"))
        .where(F.col("similarity") >= threshold - 1e-12)
    )
    same = sets.select(F.col("set_id").alias("set_a"), F.col("set_id").alias("set_b"), F.lit(1.0).alias("similarity"))
    members = indicators.join(sets, "words").select("set_id", "indicator_id")
    a, b = (members.select(F.col("set_id").alias(f"set_{x}"), F.col("indicator_id").alias(f"_{x}")) for x in "ab")
    return (
        alike.unionByName(same).join(a, "set_a").join(b, "set_b")
        .where((F.col("set_a") != F.col("set_b")) | (F.col("_a") < F.col("_b")))
        .select(F.least("_a", "_b").alias("id_a"), F.greatest("_a", "_b").alias("id_b"), "similarity")
    )


def _candidates(sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs (set_a < set_b) of different word sets that may be similar; no similar pair is missing.

    Sets are compared within levels of size.  A level is at least as wide as
    the ratio of two similar sets' sizes, so a set meets all others in its own
    level and the next one, and a pair counts in the level of its larger set.
    """
    width = max(1 / threshold, 1.25) * (1 + 1e-9)
    differing = (1 - threshold) / (1 + threshold)
    size = F.size("words")
    level = F.floor(F.log(size.cast("double")) / math.log(width) + 1e-9)
    largest = F.pow(F.lit(width), F.col("level") + 1)
    words = (
        sets.select("set_id", size.alias("n"), level.alias("own"), F.transform("words", lambda w: F.xxhash64(w)).alias("keys"))
        # One bit per word, combined by exclusive or: sets that differ in d words differ in d bits at most.
        .withColumn("bits", F.aggregate("keys", F.lit(0).cast("long"), lambda bits, key: bits.bitwiseXOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.shiftright(key, 32), F.lit(64)).cast("int")))))
        .withColumn("level", F.explode(F.array(F.col("own"), F.col("own") + 1)))
        .withColumn("parts", F.floor(differing * largest + 1e-9) + 1)
    )
    # Zero stands for "no word left out", and gives each part a key, even one without words.
    dealt = words.select(
        "set_id", "n", "bits", "level", (F.col("own") == F.col("level")).alias("own"),
        F.explode(F.concat(
            F.transform("keys", lambda key: F.struct(F.pmod(key, F.col("parts")).alias("part"), key.alias("key"))),
            F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1),
                        lambda part: F.struct(part.alias("part"), F.lit(0).cast("long").alias("key"))),
        )).alias("word"),
    )
    parts = dealt.groupBy("set_id", "n", "bits", "level", "own", "word.part").agg(
        F.bit_xor("word.key").alias("key"), F.collect_list("word.key").alias("left_out"))
    a = parts.select("level", "part", "key", *[F.col(c).alias(f"{c}_a") for c in ("set_id", "n", "bits", "own")])
    b = parts.withColumn("left_out", F.explode("left_out")).select(
        "level", "part", F.col("key").bitwiseXOR(F.col("left_out")).alias("key"),
        *[F.col(c).alias(f"{c}_b") for c in ("set_id", "n", "bits", "own")])
    return (
        a.join(b, ["level", "part", "key"])
        .where(
            (F.col("set_id_a") != F.col("set_id_b")) & (F.col("own_a") | F.col("own_b"))
            & (F.least("n_a", "n_b") >= F.greatest("n_a", "n_b") * threshold - 1e-9)
            & (F.bit_count(F.col("bits_a").bitwiseXOR(F.col("bits_b"))) <= differing * (F.col("n_a") + F.col("n_b")) + 1e-9)
        )
        .select(F.least("set_id_a", "set_id_b").alias("set_a"), F.greatest("set_id_a", "set_id_b").alias("set_b"))
        .distinct()
    )
