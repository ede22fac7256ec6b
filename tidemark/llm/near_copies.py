"""Near-duplicate documents: SimHash fingerprints that differ in a few bits.

By the generalised pigeonhole principle, the bits are dealt into parts with a
threshold each, such that the thresholds plus one add up to one more than the
bits that two fingerprints may differ in.  Two that are close enough are then
within the threshold in at least one part.  Parts with a high threshold cost
more probes but give fewer chance meetings; the cheapest thresholds are chosen
by dynamic programming, on counts over all fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.staging import staged
from tidemark.session import ship_package

BITS = 64
#: Time to write, shuffle and sort a probe, as a multiple of the time to compare two fingerprints.
PROBE_COST = 200
#: Shingles whose bits are counted at a time.
SHINGLES_AT_ONCE = 2**16
LOWER_CASE = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def group_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                      max_bits: int = 3, group_limit: int = 50_000) -> DataFrame:
    """One row per document: ``id_col``, ``fingerprint`` (long) and ``component_id``.

    Documents are linked if their fingerprints differ in ``max_bits`` bits or
    fewer; ``component_id`` is the smallest id that a document is linked to
    over any number of steps, its own included.  A null or empty text has the
    fingerprint 0, which is linked like any other.  Null ids stay null and name
    a component only if it has no other id.

    Equal fingerprints are looked up once.  Where more than ``group_limit`` of
    them meet, blocks of that size are compared pair by pair in tasks of their
    own.  Only a spanning set of links is written, never all pairs of a group.
    """
    ship_package(docs.sparkSession)
    fingerprint = F.pandas_udf(lambda texts: texts.map(lambda t: fingerprint_of(t or "", shingle)), "long")
    prints = staged(docs.select(F.col(f"`{id_col}`").alias("id"), fingerprint(F.col(f"`{text_col}`")).alias("fingerprint")),
                    "fingerprints")
    distinct = staged(prints.groupBy("fingerprint").agg(F.min("id").alias("first")), "distinct-fingerprints")
    roots = connected_components(find_links(distinct.select("fingerprint"), max_bits, group_limit))
    members = staged(distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")), "members")
    named = members.select("fingerprint", "root").join(
        members.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    return prints.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                     max_bits: int = 3) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Documents that share an id, or have none, are told apart by their text's
    hash.  A null id stays only if its group has no other.  Of several rows with
    the same id and text, one is kept.
    """
    own_id, text = F.col(f"`{id_col}`"), F.col(f"`{text_col}`")
    key = F.struct(own_id.isNull().alias("no_id"), own_id.alias("id"), F.xxhash64(text).alias("text_key"))
    stay = (group_near_copies(docs.select(key.alias("key"), text.alias("text")), "key", "text", shingle, max_bits)
            .select("component_id").distinct())
    return docs.join(stay, key.eqNullSafe(F.col("component_id")), "left_semi").dropDuplicates([id_col, text_col])


def fingerprint_of(text: str, shingle: int = 3) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit number.

    A-Z are lower-cased and words end at ASCII white space.  A bit is set if it
    is in over half of the shingles' hashes, repeats included.  With fewer
    words than a shingle has, all words are the only shingle.
    """
    words = text.encode("utf-8", "replace").translate(LOWER_CASE).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    size = min(shingle, len(words))
    starts, ends = starts[:len(words) - size + 1], ends[size - 1:]
    ones = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), SHINGLES_AT_ONCE):
        part = slice(at, at + SHINGLES_AT_ONCE)
        hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[part].tolist(), ends[part].tolist())], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view(np.int64)[0])


def find_links(prints: DataFrame, max_bits: int, group_limit: int) -> DataFrame:
    """Links ``a``, ``b`` that join all of the distinct ``prints`` that are close, directly or over others."""
    n, ones, both = _bit_counts(prints)
    probes = F.array(*[
        F.struct(F.lit(part).alias("part"), _bits(F.col("fingerprint"), bits).bitwiseXOR(F.lit(flip)).alias("value"))
        for part, (bits, threshold) in enumerate(plan_parts(n, ones, both, max_bits))
        for flip in _flips(bits, threshold)])
    probed = prints.select("fingerprint", F.inline(probes))
    crowded = (probed.groupBy("part", "value").count().where(F.col("count") > group_limit)
               .select("part", "value", F.ceil(F.col("count") / group_limit).cast("int").alias("blocks")))
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), blocks).cast("int")
    met = (
        probed.join(crowded, ["part", "value"], "left")
        .withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("fingerprint", F.xxhash64("part", "value", F.least("own", "other"), F.greatest("own", "other")).alias("meeting")))
    return met.repartition("meeting").sortWithinPartitions("meeting").mapInPandas(
        lambda batches: _link_meetings(batches, max_bits), "a long, b long")


def _bit_counts(prints: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """How many fingerprints there are, have each bit, and have both of two bits."""
    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((BITS + 1, BITS + 1), np.int64)
        for batch in batches:
            values = np.ascontiguousarray(batch["fingerprint"].to_numpy(np.int64)).view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(values, axis=1, bitorder="little")
            bits = np.concatenate([bits, np.ones((len(bits), 1), np.uint8)], axis=1).astype(np.float64)
            total += (bits.T @ bits).astype(np.int64)
        yield pd.DataFrame({"cell": np.arange(total.size), "n": total.ravel()})

    cells = prints.mapInPandas(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    total = np.zeros((BITS + 1) ** 2, np.int64)
    for cell in cells:
        total[cell["cell"]] = cell["n"]
    total = total.reshape(BITS + 1, BITS + 1)
    return int(total[-1, -1]), total[-1, :-1], total[:-1, :-1]


def plan_parts(n: int, ones: np.ndarray, both: np.ndarray, max_bits: int) -> list[tuple[list[int], int]]:
    """The bits of each part and its threshold, for the lowest expected cost."""
    n = max(n, 1)  # without any fingerprints, the fewest probes are still the cheapest
    share = ones / n
    differs = 2 * share * (1 - share)  # how often two fingerprints differ in a bit
    spread = np.sqrt(share * (1 - share))
    with np.errstate(all="ignore"):
        alike = np.nan_to_num(np.abs(both / n - np.outer(share, share)) / np.outer(spread, spread))

    def cost(bits: list[int], threshold: int) -> float:
        if threshold < 0:
            return 0.0
        within = np.zeros(threshold + 1)  # the chance of 0, 1, ... differing bits
        within[0] = 1
        for bit in bits:
            within = within * (1 - differs[bit]) + np.append(0, within[:-1]) * differs[bit]
        probes = n * sum(comb(len(bits), k) for k in range(threshold + 1))
        return PROBE_COST * probes + probes * n / 2 * within.sum()

    plans = []
    for parts in range(1, max_bits + 2):
        best = {0: (0.0, [])}  # by thresholds plus one given out so far
        for bits in group_bits(alike, parts):
            options = [(given + threshold + 1, (total + cost(bits, threshold), [*chosen, (bits, threshold)]))
                       for given, (total, chosen) in best.items() for threshold in range(-1, max_bits + 1 - given)]
            best = {given: min((plan for g, plan in options if g == given), key=lambda plan: plan[0])
                    for given in {g for g, _ in options}}
        plans.append(best[max_bits + 1])
    return [(bits, threshold) for bits, threshold in min(plans, key=lambda plan: plan[0])[1] if threshold >= 0]


def group_bits(alike: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits into parts of even size, those that go together into the same part."""
    left, groups = set(range(len(alike))), []
    for part in range(parts, 0, -1):
        group = [min(left)]
        left -= {group[0]}
        while len(group) < (len(left) + len(group)) // part:
            group.append(max(sorted(left), key=lambda bit: alike[bit, group].sum()))
            left.discard(group[-1])
        groups.append(sorted(group))
    return groups


def _bits(value: Column, bits: list[int]) -> Column:
    return value.bitwiseAND(F.lit(_mask(bits)))


def _mask(bits: Iterable[int]) -> int:
    mask = sum(1 << bit for bit in bits)
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _flips(bits: list[int], threshold: int) -> list[int]:
    return [_mask(some) for k in range(threshold + 1) for some in combinations(bits, k)]


def _link_meetings(batches: Iterable[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """Links within each meeting; rows come in order of their meetings."""
    held = np.zeros((0, 2), np.int64)
    for batch in batches:
        rows = np.concatenate([held, batch[["meeting", "fingerprint"]].to_numpy(np.int64)])
        starts = np.flatnonzero(np.diff(rows[:, 0], prepend=rows[0, 0] - 1)) if len(rows) else [0]
        held = rows[starts[-1]:]
        yield _links_of(rows[:starts[-1], 1], starts, max_bits)
    yield _links_of(held[:, 1], [0, len(held)], max_bits)


def _links_of(prints: np.ndarray, starts: Iterable[int], max_bits: int) -> pd.DataFrame:
    found = [link for a, b in zip(starts[:-1], starts[1:]) if b > a + 1 for link in spanning_links(prints[a:b], max_bits)]
    a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
    return pd.DataFrame({"a": a, "b": b})


def spanning_links(prints: np.ndarray, max_bits: int) -> Iterator[np.ndarray]:
    """Links that join all close fingerprints; one already reached is compared only with those not reached yet."""
    left, reached = prints, []
    while len(left):
        if not reached:
            reached, left = [left[0]], left[1:]
        own = reached.pop()
        near = np.bitwise_count(left ^ own) <= max_bits
        if near.any():
            yield np.stack([np.full(near.sum(), own), left[near]])
            reached.extend(left[near])
            left = left[~near]
