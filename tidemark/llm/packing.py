"""Packing tokenized documents into training sequences: dominance reduction, then best fit.

A plan needs only how many pieces there are of each length, at most one count
per possible length however large the corpus is.  The plan is made from these
counts on the driver; Spark counts the pieces and deals them out to the
planned places.
"""

from __future__ import annotations

import base64
import os
import zlib
from array import array
from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.staging import staged, worker_table
from tidemark.session import ship_package

#: How the byte-level vocabularies split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct words after which a worker's table starts anew; this costs time only.
TABLE_SIZE = 500_000
#: Groups into which the pieces of one length are split while they are numbered.
RANK_GROUPS = 1024


class WordIds(dict):
    """A word, with the space before it, to its ids as little-endian unsigned 32-bit numbers.

    The vocabulary's split pattern always starts a new part at a space before
    a visible character, so such words are encoded independently.
    """

    def __init__(self, ranks_path: str):
        super().__init__()
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, word: str) -> bytes:
        if len(self) >= TABLE_SIZE:
            self.clear()
        ids = self[word] = self.encode(" " + word)
        return ids

    def encode(self, text: str) -> bytes:
        return array("I", self.encoding.encode_ordinary(text)).tobytes()

    def encode_text(self, text: str) -> bytes:
        first, *words = text.split(" ")
        if any(not word or word[0].isspace() for word in words):
            return self.encode(text)
        return self.encode(first) + b"".join(map(self.__getitem__, words))


def token_pieces(docs: DataFrame, ranks_path: str, capacity: int = 2048, end_id: int = 0,
                 text_col: str = "text", checksum_only: bool = False) -> DataFrame:
    """Each document's token ids, then ``end_id``, in pieces of at most ``capacity`` ids.

    ``ranks_path`` is a byte-level vocabulary in tiktoken's rank format.  Only
    longer documents are cut: into pieces of ``capacity``, of which the first
    may be shorter.  One row per piece with the input's other columns and
    ``piece`` (from 0), ``start`` (ids of the document before it), ``length``
    and ``ids`` (little-endian unsigned 32-bit numbers).  With ``checksum_only``
    there is ``ids_crc32`` instead, and no ids leave the Python workers.  A null text counts as
    empty and gives one piece with the end id.  Input columns with these four
    names are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    spark.sparkContext.addFile(ranks_path)
    name, end = os.path.basename(ranks_path), array("I", [end_id]).tobytes()

    ids_col, ids_type = ("ids_crc32", "long") if checksum_only else ("ids", "binary")

    def cut(ids: bytes) -> list[tuple]:
        first = len(ids) % (4 * capacity) or 4 * capacity
        bounds = [0, *range(first, len(ids) + 1, 4 * capacity)]
        return [(start // 4, (end - start) // 4, zlib.crc32(ids[start:end]) if checksum_only else ids[start:end])
                for start, end in zip(bounds, bounds[1:])]

    @F.pandas_udf(f"array<struct<start: long, length: long, {ids_col}: {ids_type}>>")
    def tokenized(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = worker_table(WordIds, SparkFiles.get(name))
        for texts in batches:
            yield pd.Series([cut(table.encode_text(text or "") + end) for text in texts])

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("piece", "start", "length", ids_col, text_col)]
    return (docs.select(*kept, F.posexplode(tokenized(F.col(f"`{text_col}`"))).alias("piece", "cut"))
            .select(*kept, "piece", "cut.*"))


def pack(pieces: DataFrame, capacity: int = 2048, length_col: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset``: each piece's sequence, and its place there, gapless from 0.

    Uses as few sequences of ``capacity`` as dominance reduction and best fit
    find.  Lengths must be from 1 to ``capacity``.  All input columns are kept,
    except any with the two added names; an empty input gives an empty result.
    """
    spark = pieces.sparkSession
    rows = F.struct(*[F.col(f"`{c}`") for c in pieces.columns if c not in ("sequence_id", "offset")])
    table = staged(pieces.select(F.col(f"`{length_col}`").cast("int").alias("length"), rows.alias("row"))
                   .withColumn("part", F.pmod(F.xxhash64("row"), F.lit(RANK_GROUPS))), "pieces")
    counts = {r.length: r.n for r in table.groupBy("length").agg(F.count("*").alias("n")).collect()}
    if any(not length or not 1 <= length <= capacity for length in counts):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    places = spark.sparkContext.broadcast(lay_out(plan(counts, capacity)))

    # A piece's rank among those of its length: counts of the groups before its own, and its rank there.
    before = (table.groupBy("length", "part").agg(F.count("*").alias("n"))
              .withColumn("before", F.sum("n").over(
                  Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)))
              .select("length", "part", F.coalesce("before", F.lit(0)).alias("before")))
    ranked = (table.withColumn("rank", F.row_number().over(Window.partitionBy("length", "part").orderBy("row")) - 1)
              .join(before, ["length", "part"]).withColumn("rank", F.col("rank") + F.col("before")))

    @F.pandas_udf("sequence_id long, offset long")
    def placed(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        return find_places(places.value, length.to_numpy(np.int64), rank.to_numpy(np.int64))

    return ranked.select("row.*", placed("length", "rank").alias("place")).select(
        *[F.col(f"`{c}`") for c in pieces.columns if c not in ("sequence_id", "offset")], "place.*")


#: A kind of sequence: runs of (length, how many), and the number of such sequences.
Pattern = tuple[list[tuple[int, int]], int]


def lay_out(patterns: list[Pattern]) -> np.ndarray:
    """Rows of (length, first rank, repeats per sequence, first sequence, offset), by length and rank."""
    rows, used, sequence = [], Counter(), 0
    for runs, times in patterns:
        offset = 0
        for length, repeats in runs:
            rows.append((length, used[length], repeats, sequence, offset))
            used[length] += repeats * times
            offset += length * repeats
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def find_places(places: np.ndarray, length: np.ndarray, rank: np.ndarray) -> pd.DataFrame:
    key = places[:, 0] << 48 | places[:, 1]
    _, first, repeats, sequence, offset = places[np.searchsorted(key, length << 48 | rank, "right") - 1].T
    return pd.DataFrame({"sequence_id": sequence + (rank - first) // repeats,
                         "offset": offset + (rank - first) % repeats * length})


def plan(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Kinds of sequences that hold ``counts[length]`` pieces of each length."""
    left = {length: n for length, n in counts.items() if n}
    return fix_dominant(left, capacity) + best_fit(left, capacity)


def fix_dominant(left: dict[int, int], capacity: int) -> list[Pattern]:
    """Take out of ``left`` the sequences that some best packing can always have.

    For a piece j, a partner set dominates if every other set that fits beside
    j could be swapped for it without needing more room elsewhere.  A single
    partner does so if it is the longest that fits, and no two or more pieces
    that fit together are longer than it.  Repeats until nothing is fixed.
    """
    fixed: list[Pattern] = []
    lengths = sorted(left)

    def take(*pair: int) -> None:
        need = Counter(pair)
        times = min(left[length] // n for length, n in need.items())
        fixed.append((sorted(need.items(), reverse=True), times))
        for length, n in need.items():
            left[length] -= n * times
            if not left[length]:
                del left[length]
                lengths.remove(length)

    changed = True
    while changed:
        changed = False
        for j in reversed(lengths.copy()):
            while left.get(j):
                room = capacity - j
                at = bisect_right(lengths, room) - 1
                if at >= 0 and lengths[at] == j and left[j] == 1:
                    at -= 1
                if at < 0:
                    take(j)
                elif _longest_sum(left, lengths, room, j) <= lengths[at]:
                    take(j, lengths[at])
                else:
                    break
                changed = True
    return fixed


def _longest_sum(left: dict[int, int], lengths: list[int], room: int, j: int) -> int:
    """The longest that two or more pieces beside ``j`` can be within ``room``, 0 if they don't fit.

    Exact while at most two fit; where three fit, ``room`` stands for it.
    """
    shortest = [length for length in lengths[:4] for _ in range(min(3, left[length] - (length == j)))][:3]
    if len(shortest) < 2 or shortest[0] + shortest[1] > room:
        return 0
    if len(shortest) == 3 and sum(shortest) <= room:
        return room
    best, high = 0, len(lengths) - 1
    for low, a in enumerate(lengths):
        while high >= low and a + lengths[high] > room:
            high -= 1
        if high < low:
            break
        for b in lengths[max(low, high - 2):high + 1]:  # steps over a length that is used up
            need = Counter((a, b, j))
            if all(left[length] >= n for length, n in need.items()):
                best = max(best, a + b)
    return best


def best_fit(left: dict[int, int], capacity: int) -> list[Pattern]:
    """Longest pieces first, each into the fullest sequence with room for it; equal sequences go together."""
    by_room: dict[int, list[Pattern]] = defaultdict(list)
    rooms: list[int] = []

    def put(runs: list[tuple[int, int]], times: int, room: int) -> None:
        if times:
            if not by_room[room]:
                insort(rooms, room)
            by_room[room].append((runs, times))

    for length in sorted(left, reverse=True):
        n = left[length]
        while n:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                runs, times = by_room[room].pop()
                if not by_room[room]:
                    rooms.pop(at)
            else:
                room, runs, times = capacity, [], -(-n // (capacity // length))
            each = room // length
            full = min(times, n // each)
            rest = min(n - full * each, each) if full < times else 0
            put([*runs, (length, each)], full, room - each * length)
            if rest:
                put([*runs, (length, rest)], 1, room - rest * length)
            put(runs, times - full - bool(rest), room)
            n -= full * each + rest
    return [pattern for room in rooms for pattern in by_room[room]]
