"""Removing every passage of 200 bytes or more that occurs more than once in the corpus.

Suffix arrays find the repeats, but one array over the whole corpus can't be
spread over tasks.  So text is dealt out such that equal passages always meet:
each 200-byte window takes the smallest hash of the short blocks in it as its
key, which equal windows share wherever they are.  Neighbouring windows with
the same key form a segment.  Keys that occur once are dropped.  Segments with
a common key go to the same shard, equal ones only once, with their number.
Each shard builds the suffix array of its segments by induced sorting, and
windows that share 200 bytes with a neighbour in it are repeats.

A passage that stands between ever new neighbours gives one key very many
different segments.  Such a crowded key is not sorted in one task: its windows
are hashed and counted one by one, spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.staging import staged
from tidemark.llm.suffix_array import permuted_common_prefixes, suffix_array
from tidemark.session import ship_package

#: Bytes of a block that is hashed; window starts that are worked on together; bytes of text that a
#: suffix array is built over at a time, at least.
BLOCK_BYTES, STARTS_AT_ONCE, SHARD_BYTES = 20, 2**19, 2**20
#: Bytes of different segments with one key up to which they are sorted together.
CROWD_BYTES = 2**21
#: An odd factor of the rolling hash.
FACTOR = 0x9E3779B97F4A7C15


def drop_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        length: int = 200) -> DataFrame:
    """Cut out each byte covered by a ``length``-byte string that also starts anywhere else.

    Texts are UTF-8 bytes, matches never cross documents, and a repeat in the
    same document counts, overlapping or not.  All occurrences go, the first
    one too.  Adds ``kept`` (binary: the bytes left, joined), ``n_bytes``,
    ``n_removed`` and ``n_spans`` (runs of removed bytes); input columns with
    these names are replaced.  A null text counts as empty; texts shorter than
    ``length`` stay whole.  Repeated rows are repeats of each other.
    """
    ship_package(docs.sparkSession)
    spans = find_repeated_bytes(docs, id_col, text_col, length)
    added = ("kept", "n_bytes", "n_removed", "n_spans")

    @F.pandas_udf("kept binary, n_removed long, n_spans long")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([
            (None, 0, 0) if t is None else cut_spans(t, s) for t, s in zip(texts, spans)], columns=["kept", "n_removed", "n_spans"])

    text = F.coalesce(F.col(f"row.`{text_col}`"), F.lit("")).cast("binary")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *_keys(id_col, text_col))
    on = F.col("id").eqNullSafe(F.col("of_id")) & (F.col("text_key") == F.col("of_key"))
    return (rows.join(spans.select(F.col("id").alias("of_id"), F.col("text_key").alias("of_key"), "spans"), on, "left")
            .select("row", text.alias("bytes"), F.col("spans"))
            .withColumn("cut", cut(F.when(F.col("spans").isNotNull(), F.col("bytes")), "spans"))
            .select(*[F.col(f"row.`{c}`") for c in docs.columns if c not in added],
                    F.coalesce("cut.kept", "bytes").alias("kept"), F.length("bytes").cast("long").alias("n_bytes"),
                    "cut.n_removed", "cut.n_spans"))


def as_text(kept: Column) -> Column:
    """Bytes as text, without the parts of characters that a cut has left over."""
    return F.pandas_udf(lambda kept: kept.map(lambda b: b.decode("utf-8", "ignore")), "string")(kept)


def find_repeated_bytes(docs: DataFrame, id_col: str, text_col: str, length: int) -> DataFrame:
    """``id``, ``text_key`` (tells apart texts with one id) and ``spans`` of documents with repeats.

    ``spans`` are (from, to) byte positions that may overlap.
    """
    segments = _segments(docs, id_col, text_col, length)
    keys = staged(segments.groupBy("key").agg(F.sum("blocks").alias("n")).where("n > 1").select("key"), "repeated-keys")
    found = staged(segments.join(keys, "key"), "segments")

    contents = staged(found.groupBy("key", "content").agg(
        F.count("*").alias("n"), F.max("blocks").alias("blocks"),
        F.min(F.struct("id", "text_key", "start", "size")).alias("place")), "contents")
    several = staged(contents.groupBy("key").agg(F.sum("blocks").alias("blocks"), F.sum("place.size").alias("size"))
                     .where("blocks > 1").select("key", (F.col("size") > CROWD_BYTES).alias("crowded")), "compared-keys")
    alone = contents.join(several, "key", "left_anti").select(
        "key", "content", F.lit(0).alias("from"), F.col("place.size").alias("to"))
    compared = staged(_texts(docs, id_col, text_col, contents.join(several, "key")), "compared-segments")
    sorted_together = compared.where("not crowded").drop("crowded").repartition("key").sortWithinPartitions("key")
    parts = alone.union(sorted_together.mapInPandas(
        lambda batches: _compare(batches, length), "key long, content long, from int, to int"))
    if not several.where("crowded").isEmpty():
        parts = parts.union(_count_windows(compared.where("crowded"), length))
    repeats = staged(parts, "repeats")
    return (found.select("id", "text_key", "start", "key", "content").join(repeats, ["key", "content"])
            .groupBy("id", "text_key").agg(F.collect_list(F.struct(
                (F.col("start") + F.col("from")).alias("from"), (F.col("start") + F.col("to")).alias("to"))).alias("spans")))


def _keys(id_col: str, text_col: str) -> list[Column]:
    return [F.col(f"`{id_col}`").alias("id"),
            F.xxhash64(F.coalesce(F.col(f"`{text_col}`"), F.lit(""))).alias("text_key")]


def _segments(docs: DataFrame, id_col: str, text_col: str, length: int) -> DataFrame:
    """One row per segment: its document, first byte, size, the key, and a hash of the content.

    ``blocks`` is 2 if the key's block occurs again in the segment, so that the segment may repeat itself.
    """
    rows = docs.where(F.octet_length(f"`{text_col}`") >= length).select(
        *_keys(id_col, text_col), F.col(f"`{text_col}`").cast("binary").alias("text"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column("text").cast(pa.large_binary())
            offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + len(text) + 1]
            data = np.frombuffer(text.buffers()[2], np.uint8)
            for at in range(offsets[0], offsets[-1], STARTS_AT_ONCE):
                doc, *columns = _cut_block(data, offsets, at, length)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).take(pa.array(doc)) for c in ("id", "text_key")), *map(pa.array, columns)],
                    names=["id", "text_key", "start", "size", "blocks", "key", "content"])

    return rows.mapInArrow(
        cut, f"id {rows.schema['id'].dataType.simpleString()}, text_key long, start int, size int, blocks int, key long, content long")


@cache
def _hash_tables(n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number for each byte, and the powers of ``FACTOR`` and of its inverse."""
    powers = [np.full(n, f, np.uint64) for f in (FACTOR, pow(FACTOR, -1, 2**64))]
    for p in powers:
        p[0] = 1
        np.multiply.accumulate(p, out=p)
    return np.random.default_rng(7).integers(0, 2**64, 256, np.uint64), *powers


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def _cut_block(data: np.ndarray, offsets: np.ndarray, first: int, length: int) -> tuple[np.ndarray, ...]:
    """The segments whose windows start among the ``STARTS_AT_ONCE`` bytes from ``first`` on."""
    text = data[first:min(first + STARTS_AT_ONCE + length - 1, offsets[-1])]
    if len(text) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int32, np.int32, np.int32, np.int64, np.int64))
    of_byte, powers, inverse = _hash_tables(STARTS_AT_ONCE + length)
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(of_byte[text] * powers[:len(text)], out=sums[1:])
    blocks = smallest = _mixed((sums[BLOCK_BYTES:] - sums[:-BLOCK_BYTES]) * inverse[:len(text) - BLOCK_BYTES + 1])
    have, want = 1, length - BLOCK_BYTES + 1
    while have < want:  # the smallest of `have` blocks from each byte on
        step = min(have, want - have)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        have += step

    # Each document's windows start from its first byte to `length` before its end.
    n = len(smallest)
    doc_from = np.clip(offsets[:-1] - first, 0, n)
    doc_to = np.clip(offsets[1:] - first - length + 1, doc_from, n)
    cuts = np.zeros(n + 1, bool)
    cuts[1:n] = smallest[1:] != smallest[:-1]
    cuts[doc_from] = cuts[doc_to] = cuts[n] = True
    passed = np.append(0, np.cumsum((blocks[:n] == smallest) & ~cuts[1:]))  # the key's block, and it came again
    cuts = np.flatnonzero(cuts)
    start, end = cuts[:-1], cuts[1:]
    again = passed[end] > passed[start]
    doc = np.searchsorted(doc_from, start, "right") - 1
    own = start < doc_to[doc]
    start, end, doc, again = start[own], end[own] + length - 1, doc[own], again[own]
    content = _mixed((sums[end] - sums[start]) * inverse[start])
    return (doc, (start + first - offsets[doc]).astype(np.int32), (end - start).astype(np.int32),
            (1 + again).astype(np.int32), smallest[start].view(np.int64), content.view(np.int64))


def _texts(docs: DataFrame, id_col: str, text_col: str, contents: DataFrame) -> DataFrame:
    """Each content's text, read at one of its places."""
    wanted = contents.groupBy("place.id", "place.text_key").agg(
        F.collect_list(F.struct("key", "content", "n", "crowded", "place.start", "place.size")).alias("parts"))
    texts = docs.select(*_keys(id_col, text_col), F.col(f"`{text_col}`").cast("binary").alias("text"))
    on = texts["id"].eqNullSafe(wanted["id"]) & (texts["text_key"] == wanted["text_key"])
    return texts.join(wanted, on).select(F.inline(F.transform("parts", lambda p: F.struct(
        p["key"].alias("key"), p["content"].alias("content"), p["n"].alias("n"), p["crowded"].alias("crowded"),
        F.substring("text", p["start"] + 1, p["size"]).alias("text")))))


def _count_windows(texts: DataFrame, length: int) -> DataFrame:
    """Repeated parts of segments, found by counting the hash of every window in them."""
    hashes = F.pandas_udf(lambda texts: texts.map(lambda text: window_hashes(text, length)), "array<long>")
    windows = staged(texts.select("key", "content", "n", hashes("text").alias("hashes")), "crowded-segments").select(
        "key", "content", "n", F.posexplode("hashes").alias("from", "hash"))
    place = F.struct("content", "from")  # a repeated row brings a place again, which is no repeat
    again = staged(windows.groupBy("key", "hash").agg(F.min(place).alias("a"), F.max(place).alias("b"), F.max("n").alias("n"))
                   .where("a != b or n > 1").select("key", "hash"), "repeated-windows")
    run = F.col("from") - F.dense_rank().over(Window.partitionBy("key", "content").orderBy("from"))
    return (windows.join(again, ["key", "hash"]).withColumn("run", run).groupBy("key", "content", "run")
            .agg(F.min("from").alias("from"), (F.max("from") + length).alias("to")).drop("run"))


def window_hashes(text: bytes, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each byte on."""
    of_byte, powers, inverse = _hash_tables(STARTS_AT_ONCE + length)
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(of_byte[np.frombuffer(text, np.uint8)] * powers[:len(text)], out=sums[1:])
    return _mixed((sums[length:] - sums[:-length]) * inverse[:len(sums) - length]).view(np.int64)


def _compare(batches: Iterable[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """Repeated parts of the segments, which come in order of their keys."""
    held: dict[tuple[int, int], tuple[int, bytes]] = {}
    size, last = 0, None
    for batch in batches:
        for key, content, n, text in zip(batch["key"], batch["content"], batch["n"], batch["text"]):
            if size >= SHARD_BYTES and key != last:
                yield repeated_parts(held, length)
                held, size = {}, 0
            if (key, content) not in held:  # a repeated row brings it again
                held[key, content] = n, text
                size += len(text)
            last = key
    if held:
        yield repeated_parts(held, length)


def repeated_parts(segments: dict[tuple[int, int], tuple[int, bytes]], length: int) -> pd.DataFrame:
    """The parts of each segment covered by windows that occur again, in it or in another one."""
    texts = [text for _, text in segments.values()]
    s = np.frombuffer(b"\0".join(texts) + b"\0\0", np.uint8).astype(np.int64) + 2
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(sizes + 1) - 1
    s[ends], s[-1] = 1, 0
    order = suffix_array(s)
    near = permuted_common_prefixes(s, order)[order[1:]] >= length
    again = np.zeros(len(s) + 1, bool)
    again[order[1:][near]] = again[order[:-1][near]] = True
    for end, size, (n, _) in zip(ends.tolist(), sizes.tolist(), segments.values()):
        if n > 1:
            again[end - size:end] = True
        again[max(end - length + 1, end - size):end + 1] = False
    edges = np.flatnonzero(np.diff(again, prepend=False))
    first, last = edges[::2], edges[1::2] + length - 1
    of = np.searchsorted(ends, first)
    names = np.array(list(segments), np.int64).reshape(-1, 2)[of]
    start = (ends - sizes)[of]
    return pd.DataFrame({"key": names[:, 0], "content": names[:, 1], "from": (first - start).astype(np.int32),
                         "to": (last - start).astype(np.int32)})


def cut_spans(text: bytes, spans: Iterable) -> tuple[bytes, int, int]:
    """What is left of a text without the spans, how many bytes went, and in how many runs."""
    kept, runs, at = [], 0, 0
    for start, end in sorted((s["from"], s["to"]) for s in spans):
        if start > at or not runs:
            kept.append(text[at:start])
            runs += 1
        at = max(at, end)
    kept.append(text[at:])
    left = b"".join(kept)
    return left, len(text) - len(left), runs
