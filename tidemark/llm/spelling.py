"""Grouping spelling variants: words that differ by one inserted, deleted or replaced character.

If two words differ in one character, they agree in the first or in the last
half of either of them.  So Spark deals words out by their halves, and words
that could be variants meet.  There, search schemes over a full-text index of
the words match one half exactly and go on across the other half, allowing
one error.  One scheme runs from the end of a word to its start, the other
from its start to its end, which is the first one on reversed words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.staging import staged
from tidemark.llm.suffix_array import suffix_array
from tidemark.session import ship_package

#: Letters of which words are made: Latin ones, and those with accents up to ÿ.
LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Characters of words that are indexed together, at least, and words that are searched for at a time.
INDEX_SIZE, WORDS_AT_ONCE = 2**19, 20_000
#: The symbol before every word; letters follow, then ``TAGS`` symbols of which two tell a word's group.
START, TAGS = 1, 1000


def words_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every run of letters of every text, as rows ``id`` and ``word``; only A-Z are lower-cased.  A null text has none."""
    lowered = F.translate(F.col(f"`{text_col}`"), UPPER, LOWER)
    return docs.select(F.col(f"`{id_col}`").alias("id"), F.explode(F.regexp_extract_all(lowered, F.lit(LETTERS), F.lit(0))).alias("word"))


def group_variants(words: DataFrame, word_col: str = "word", min_length: int = 7, min_count: int = 2,
                   ratio: int = 10, group_limit: int = 50_000) -> DataFrame:
    """One row per distinct word with the common form that it is a variant of.

    ``words`` has one row per occurrence.  Words of at least ``min_length``
    characters (2 or more) and ``min_count`` occurrences (``n``) take part.  ``n_near`` counts
    the other words at a distance of one character.  The most frequent of them
    is the word's ``form``, with ``form_n`` occurrences, if it occurs at least ``ratio`` (2 or more) times as
    often; of equally frequent ones, the first in code-point order.  ``root``
    follows the forms to the last one, and is the word itself if it has none.

    Null words are left out; no words give no rows.  Where more than ``group_limit`` words share a half,
    blocks of that size are indexed in groups of their own, and all of the words are looked up in each.
    """
    if min_length < 2 or ratio < 2:
        raise ValueError("min_length and ratio must be at least 2")
    word = F.col(f"`{word_col}`")
    vocabulary = staged(words.where(F.char_length(word) >= min_length).groupBy(word.alias("word"))
                        .agg(F.count("*").alias("n")).where(F.col("n") >= min_count), "vocabulary")
    best = find_near_words(vocabulary, group_limit).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    is_form = -F.col("best.less") >= ratio * F.col("n")
    found = staged(vocabulary.join(best, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(is_form, -F.col("best.less")).alias("form_n")), "forms")
    roots = _follow(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _follow(roots: DataFrame) -> DataFrame:
    """Replace each root by its own root until none has one; the steps double each time."""
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = staged(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                  F.col("next").isNotNull().alias("moved")), "roots")
        moved, roots = not roots.where("moved").isEmpty(), roots.drop("moved")
        if not moved:
            return roots


def find_near_words(vocabulary: DataFrame, group_limit: int = 50_000) -> DataFrame:
    """Rows ``word``, ``near`` and ``near_n``, both ways, for distinct words (with ``n``) at a distance of one character."""
    ship_package(vocabulary.sparkSession)
    size = F.char_length("word")

    def halves(spelling: Column, backward: bool) -> list[Column]:
        """A word is looked up under its own half, and listed for words that have one character more or less, too."""
        return [F.struct(F.lit(backward).alias("backward"), spelling.alias("spelling"), F.lit(asked).alias("asked"),
                         F.right(spelling, F.floor((size + other) / 2).cast("int")).alias("half"))
                for asked, other in ((True, F.lit(0)), (False, F.lit(0)), (False, F.when(size % 2 == 0, -1).otherwise(1)))]

    dealt = vocabulary.select("n", F.inline(F.array(*halves(F.col("word"), False), *halves(F.reverse("word"), True))))
    crowded = (dealt.where("not asked").groupBy("backward", "half").count().where(F.col("count") > group_limit)
               .select("backward", "half", F.ceil(F.col("count") / group_limit).cast("int").alias("blocks")))
    blocks = F.coalesce("blocks", F.lit(1))
    met = (dealt.join(crowded, ["backward", "half"], "left")
           .withColumn("own", F.pmod(F.xxhash64("spelling"), blocks).cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
           .select(F.xxhash64("backward", "half", F.when(F.col("asked"), F.col("own")).otherwise(F.col("other")),
                              F.when(F.col("asked"), F.col("other")).otherwise(F.col("own"))).alias("meeting"),
                   "backward", "asked", "spelling", "n"))
    return met.repartition("meeting").sortWithinPartitions("meeting").mapInPandas(
        _search_meetings, "word string, near string, near_n long")


def _search_meetings(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Near words within each meeting; rows come in order of their meetings."""
    held: list[pd.DataFrame] = []
    size = 0
    for batch in batches:
        held.append(batch)
        size += int(batch["spelling"].str.len().sum())
        if size >= INDEX_SIZE and batch["meeting"].iloc[0] != batch["meeting"].iloc[-1]:
            last = batch["meeting"] == batch["meeting"].iloc[-1]
            held[-1] = batch[~last]
            yield _search(pd.concat(held))
            held, size = [batch[last]], 0
    if held:
        yield _search(pd.concat(held))


def _search(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.assign(group=pd.factorize(rows["meeting"])[0])
    asked, listed = rows[rows["asked"]], rows[~rows["asked"]]
    i, j = near_words(asked["spelling"].to_list(), asked["group"].to_numpy(), listed["spelling"].to_list(), listed["group"].to_numpy())
    found = [
        (word[::-1], near[::-1], n) if backward else (word, near, n)
        for word, near, n, backward in zip(asked["spelling"].iloc[i], listed["spelling"].iloc[j], listed["n"].iloc[j], asked["backward"].iloc[i])
        if not (backward and word[:len(word) // 2] == near[:len(word) // 2])]  # the other direction finds these
    return pd.DataFrame(found, columns=["word", "near", "near_n"])


def near_words(asked: list[str], asked_groups: np.ndarray, listed: list[str], listed_groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the ``listed`` words are one character off an ``asked`` one of their group, and end in its last half.

    The listed words are joined, each between its start symbol and the tag of
    its group, and indexed: the suffixes that begin with some string are an
    interval of ranks, and a lookup gives the interval for the string with one
    more symbol before it.  So words are matched from their end on.
    """
    letters = np.unique(_code_points(asked + listed))
    pattern, first = _joined(asked, asked_groups, letters)
    text, starts = _joined(listed, listed_groups, letters)
    size, order = len(text), suffix_array(text)
    before = text[order - 1]
    by_symbol = np.argsort(before, kind="stable")
    ranks = before[by_symbol] * size + by_symbol
    lengths = np.fromiter(map(len, asked), np.int64, len(asked))
    last_free = first + lengths - lengths // 2  # from here to the start, one error is allowed

    def extended(states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        word, at, low, high = states
        states = np.stack([word, at, np.searchsorted(ranks, symbols * size + low), np.searchsorted(ranks, symbols * size + high)])
        return states[:, states[2] < states[3]]

    def matched(states: np.ndarray) -> np.ndarray:
        states = extended(states, pattern[states[1]])
        states[1] -= 1
        return states

    found = [np.zeros((2, 0), np.int64)]
    for some in range(0, len(asked), WORDS_AT_ONCE):
        word = np.arange(some, min(some + WORDS_AT_ONCE, len(asked)))
        # Rows: the word, the place of its next symbol to match, and the interval of what is matched so far.
        exact = np.stack([word, first[word] + lengths[word] + 2, np.zeros_like(word), np.full_like(word, size)])
        near = exact[:, :0]
        while exact.size or near.size:
            free = exact[:, exact[1] <= last_free[exact[0]]]
            in_word = free[:, free[1] > first[free[0]]]
            missing = in_word - [[0], [1], [0], [0]]
            i, symbols = _letters_before(before, free[2], free[3], len(letters))
            added = extended(free[:, i], symbols)
            other = (free[1, i] > first[free[0, i]]) & (symbols != pattern[free[1, i]])
            replaced = extended(free[:, i[other]], symbols[other]) - [[0], [1], [0], [0]]
            near = matched(np.concatenate([near, missing, added, replaced], axis=1))
            exact = matched(exact)
            exact = exact[:, exact[1] >= first[exact[0]]]
            done = near[1] < first[near[0]]
            found.append(np.stack([near[0, done], np.searchsorted(starts, order[near[2, done]])]))
            near = near[:, ~done]
    i, j = np.unique(np.concatenate(found, axis=1), axis=1)
    return i, j


def _letters_before(before: np.ndarray, low: np.ndarray, high: np.ndarray, letters: int) -> tuple[np.ndarray, np.ndarray]:
    """The letters that stand before the suffixes of each interval, as pairs (interval, symbol).

    Short intervals are read; for those longer than the alphabet, all letters are tried.
    """
    sizes = high - low
    short = np.flatnonzero(sizes <= letters)
    i = np.repeat(short, sizes[short])
    at = np.arange(len(i)) - np.repeat(np.cumsum(sizes[short]) - sizes[short], sizes[short]) + low[i]
    pairs = np.unique(i * (letters + 2) + np.where(before[at] < letters + 2, before[at], START))
    i, symbols = np.divmod(pairs, letters + 2)
    long = np.flatnonzero(sizes > letters)
    i = np.append(i[symbols > START], np.repeat(long, letters))
    return i, np.append(symbols[symbols > START], np.tile(np.arange(letters) + START + 1, len(long)))


def _code_points(words: list[str]) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)


def _joined(words: list[str], groups: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of all words, each after ``START`` and before the two tags of its group, and where each begins."""
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 3)
    starts = np.append(0, ends[:-1])
    symbols = np.zeros(ends[-1] + 1 if len(ends) else 1, np.int64)
    symbols[starts[:len(words)]] = START
    tags = np.stack(np.divmod(groups, TAGS)) + len(letters) + START + 1
    symbols[ends - 2], symbols[ends - 1] = tags
    symbols[:-1][symbols[:-1] == 0] = np.searchsorted(letters, _code_points(words)) + START + 1
    return symbols, starts[:len(words)]
