"""How a chain of quality filters behaves in every order: what each removes, repeats and costs.

The order of filters decides how much is credited to each of them.  Every
document gets a bit for each filter that it fails; counting the documents by
combination of bits leaves a few rows per part of the corpus, from which all
orders follow without reading a text again.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.staging import staged

#: White space between words, as a pattern.
BLANKS = r"[\x20\x09-\x0D]+"
#: Copies of one text that are compared with it in one group.
COPIES_AT_ONCE = 10_000


def word_filters(text: Column, min_words: int = 200, distinct_percent: int = 50,
                 capital_percent: int = 2) -> dict[str, Column]:
    """Failure conditions by letter: A too short, B repetitive, C too many capitals, D holds markup signs."""
    words = F.filter(F.split(text, BLANKS), lambda w: w != "")
    return {
        "A": F.size(words) < min_words,
        "B": 100 * F.size(F.array_distinct(words)) < distinct_percent * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > capital_percent * F.char_length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def audit_filters(docs: DataFrame, labels: DataFrame, filters: Mapping[str, Column] | None = None,
                  copies: str = "E", id_col: str = "doc_id", text_col: str = "text",
                  part_col: str = "source") -> DataFrame:
    """One row per part, order of the filters, and step, with document counts of that step.

    ``filters`` maps a letter to the condition under which a document fails,
    by default ``word_filters``.  One more filter, named ``copies``, fails a
    document whose text a smaller id has too, anywhere in the table.

    ``kept`` documents pass all filters up to the step; ``removed`` ones go in
    it; ``redundant`` ones fail its filter but were gone before;
    ``unique_fails`` fail no other filter.  ``good_lost`` and ``toxic_lost``
    are removed ones that ``labels`` marks with quality 1 or toxic 1.
    ``shapley`` is what the filter removes, summed over all orders.

    A null text counts as empty, a null part as an empty string.  Rows without
    an id are no copies, and nothing is a copy of them.  A row that is there
    twice counts twice, and neither is a copy of the other.  An id with several
    labels has a mark if one of them has it.  No documents give no rows.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    filters = word_filters(text) if filters is None else filters
    names = [*filters, copies]
    table = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{part_col}`").cast("string"), F.lit("")).alias("part"),
                        F.xxhash64(text).alias("hash"), text.alias("text"),
                        _mask([F.coalesce(failed, F.lit(False)) for failed in filters.values()]).alias("mask"))
    failures = (
        table.select("id", "part", "hash", "mask", F.lit(1).alias("n"))
        .union(later_copies(table).select("id", "part", "hash", F.lit(1 << len(filters)), F.lit(0)))
        .groupBy("id", "part", "hash").agg(F.bit_or("mask").alias("mask"), F.sum("n").alias("n")))
    marks = labels.groupBy(F.col(id_col).alias("labelled")).agg(
        F.max(F.when(F.col("quality") == 1, 1)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1)).alias("toxic"))
    combinations = failures.join(marks, F.col("id") == F.col("labelled"), "left").groupBy("part", "mask").agg(
        F.sum("n").alias("n"), *[F.sum(F.when(F.col(c) == 1, F.col("n")).otherwise(0)).alias(c) for c in ("good", "toxic")])
    return _all_orders(combinations, names)


def later_copies(table: DataFrame) -> DataFrame:
    """Rows of ``table`` (id, hash, text, ...) whose text stands at a smaller id too.

    Only texts whose hash occurs again are looked at.  Each of them is kept
    once, with its smallest id, and its copies are compared with that row.
    A text with very many copies is dealt out over several groups.
    """
    again = staged(table.groupBy("hash").agg(F.count("*").alias("copies")).where("copies > 1").select(
        F.col("hash").alias("again"), F.ceil(F.col("copies") / COPIES_AT_ONCE).cast("int").alias("groups")), "repeated-hashes")
    repeated = staged(table.select("id", "part", "hash", "text").join(again, F.col("hash") == F.col("again")), "repeated-texts")
    first = repeated.groupBy("hash", "text").agg(F.min("id").alias("first"), F.max("groups").alias("groups")).select(
        F.col("hash").alias("first_hash"), F.col("text").alias("first_text"), "first",
        F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("first_group"))
    same = ((F.col("hash") == F.col("first_hash")) & (F.col("group") == F.col("first_group"))
            & (F.col("text") == F.col("first_text")) & (F.col("id") > F.col("first")))
    return repeated.withColumn("group", F.pmod(F.xxhash64("id"), "groups").cast("int")).join(first, same, "left_semi")


def _mask(failed: list[Column]) -> Column:
    return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(failed)), F.lit(0))


def _all_orders(combinations: DataFrame, names: list[str]) -> DataFrame:
    """Counts of every step of every order, from documents by ``part`` and ``mask`` of failed filters."""
    bit = {name: 1 << i for i, name in enumerate(names)}
    steps = [("".join(order), i + 1, bit[name], sum(bit[n] for n in order[:i]))
             for order in permutations(names) for i, name in enumerate(order)]
    step = F.from_json(
        F.lit(json.dumps([dict(zip(("filter_order", "step", "own", "before"), s)) for s in steps])),
        "array<struct<filter_order: string, step: int, own: int, before: int>>")
    masks = combinations.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("masks"))

    def total(count: str, condition) -> Column:
        chosen = F.filter("masks", lambda m: condition(m["mask"]))
        return F.aggregate(chosen, F.lit(0).cast("long"), lambda total, m: total + m[count])

    own, before = F.col("own"), F.col("before")

    def removed(mask: Column) -> Column:
        return (mask.bitwiseAND(own) != 0) & (mask.bitwiseAND(before) == 0)

    # A document that fails k filters is removed by each of them in one k-th of all orders.
    shares = F.aggregate(F.filter("masks", lambda m: m["mask"].bitwiseAND(own) != 0), F.lit(0).cast("long"), lambda total, m: total
                         + m["n"] * (F.lit(factorial(len(names))) / F.bit_count(m["mask"])).cast("long"))
    return masks.select("part", "masks", F.inline(step)).select(
        "part", "filter_order", "step",
        total("n", lambda mask: mask.bitwiseAND(own.bitwiseOR(before)) == 0).alias("kept"),
        total("n", removed).alias("removed"),
        total("n", lambda mask: (mask.bitwiseAND(own) != 0) & (mask.bitwiseAND(before) != 0)).alias("redundant"),
        total("n", lambda mask: mask == own).alias("unique_fails"),
        total("good", removed).alias("good_lost"), total("toxic", removed).alias("toxic_lost"), shares.alias("shapley"))
