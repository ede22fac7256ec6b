"""Quality rules: repetition and length limits, and divergence from how each language is usually written."""

from __future__ import annotations

import unicodedata

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.staging import staged, worker_table
from tidemark.session import ship_package

#: Frequent function words of English, German, French and Spanish. Every document is measured
#: on all of them; what is usual for its language comes from the corpus.
COMMON_WORDS = (
    "the of and to in a is that for it with as was on are be this by at from or an "
    "der die und den von zu das mit sich des auf ist im dem nicht ein eine als für "
    "de la le et les du un une dans que qui est pour par sur au pas "
    "el los las y del se con no su para lo en").split()
N_COMMON = len(set(COMMON_WORDS))

SYMBOLS = "#*$%&|<>"
SENTENCE_MARKS = ".,;:?'\"()-"
#: Character classes: lower case, upper case, other letters, numbers, sentence marks, other marks
#: and symbols, white space and controls.
LOWER, UPPER, LETTER, NUMBER, SENTENCE_MARK, OTHER_MARK, SPACE = range(7)
N_CLASSES = 7
WINDOW = 5

COUNTS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "n_chars long, char_counts array<long>, word_counts array<long>")


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  **limits: float) -> DataFrame:
    """One row per document with its counts, distances and verdict (``limits``: see ``judged``).

    The result has ``id_col``, ``lang_col``, the counts, the distances and the
    two verdicts; other columns stay with the input.
    """
    found = judged(docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{lang_col}`").alias("lang"), F.col(f"`{text_col}`").alias("text")),
                   "text", "lang", ["id", "lang"], **limits)
    return found.select(F.col("row.id").alias(id_col), F.col("row.lang").alias(lang_col), "n_words", "word_chars", "n_symbols",
                        "n_dup_lines", "n_repeat_words", "char_distance", "word_distance", "base_failed", "kept")


def drop_poor_documents(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", **limits: float) -> DataFrame:
    """The documents that ``judged`` keeps, with all their columns."""
    return judged(docs, text_col, lang_col, docs.columns, **limits).where("kept").select("row.*")


def judged(docs: DataFrame, text_col: str, lang_col: str, columns: list[str], min_words: int = 10,
           max_repeat_percent: int = 20, guard_chars: int = 200, guard_words: int = 100, max_char_distance: float = 0.1,
           char_allowance: float = 70, max_word_distance: float = 0.2, word_allowance: float = 12,
           min_documents: int = 20) -> DataFrame:
    """The given ``columns`` of every document as ``row``, with its counts and the verdict ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` percent of them in five-word windows that occur
    twice or more in the text.  Words are runs without ASCII white space.

    Documents that pass are compared with their language.  Two histograms,
    of character classes and of common words (with one more bin for all other
    words), are held against the typical one of the language: the median share of
    each bin over all its documents that pass the guards below; ``char_distance`` and ``word_distance`` are Jensen-Shannon
    distances from 0 (equal) to 1.  A document is dropped if one is over its
    limit.  Short texts stray further by chance, so the limits are
    ``max_char_distance + char_allowance / characters`` and
    ``max_word_distance + word_allowance / words``.  The guards: a text with fewer than ``guard_chars`` characters or
    ``guard_words`` words is too short for that histogram to tell anything, so
    it isn't judged by it.

    A language with fewer than ``min_documents`` such documents can't say what
    is usual.  Its texts are compared with those of all languages, by letters,
    numbers and marks alone, and may be twice as far from them.

    A null or empty text has no words and fails.  A null language is a
    language of its own.
    """
    ship_package(docs.sparkSession)
    row = F.struct(*[F.col(f"`{c}`") for c in columns])
    measured = staged(docs.select(row.alias("row"), F.col(f"`{lang_col}`").alias("own_lang"),
                                  F.pandas_udf(measure_texts, COUNTS)(F.col(f"`{text_col}`")).alias("m")).select("row", "own_lang", "m.*"),
                      "quality-counts")
    shares = measured.withColumns({"chars": _shares("char_counts"), "words": _shares("word_counts")}).drop("char_counts", "word_counts")
    languages = staged(
        shares.where((F.col("n_chars") >= guard_chars) & (F.col("n_words") >= guard_words)).groupBy("own_lang").agg(
            F.count("*").alias("n"), _typical("chars", N_CLASSES).alias("usual_chars"), _typical("words", N_COMMON + 1).alias("usual_words"))
        .select(F.col("own_lang").alias("of_lang"), "n", _shares("usual_chars").alias("usual_chars"),
                _shares("usual_words").alias("usual_words")), "languages")
    all_languages = languages.select(F.array(*[
        F.sum(F.col("n") * F.get("usual_chars", F.lit(i))) / F.sum("n") for i in range(N_CLASSES)])).scalar()
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    unlike = (
        ((F.col("n_chars") >= guard_chars) & (F.col("char_distance") > max_char_distance + char_allowance / F.col("n_chars")))
        | ((F.col("n_words") >= guard_words) & (F.col("word_distance") > max_word_distance + word_allowance / F.col("n_words"))))
    return (
        shares.join(languages.where(F.col("n") >= min_documents), F.col("own_lang").eqNullSafe(F.col("of_lang")), "left")
        .withColumn("all_languages", all_languages)
        .withColumn("char_distance", F.coalesce(jensen_shannon(F.col("chars"), F.col("usual_chars")),
                                                jensen_shannon(_broad(F.col("chars")), _broad(F.col("all_languages"))) / 2))
        .withColumn("word_distance", jensen_shannon(F.col("words"), F.col("usual_words")))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(unlike, F.lit(False))))


def _broad(chars: Column) -> Column:
    """Shares of letters and space, of numbers, and of marks: alike in all languages."""
    return F.array(*[sum((F.get(chars, F.lit(i)) for i in classes), F.lit(0.0))
                     for classes in ((LOWER, UPPER, LETTER, SPACE), (NUMBER,), (SENTENCE_MARK, OTHER_MARK))])


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (root of the divergence in bits) of two arrays of shares."""
    def part(x: Column, m: Column) -> Column:
        return F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)

    terms = F.zip_with(p, q, lambda x, y: part(x, (x + y) / 2) + part(y, (x + y) / 2))
    total = F.aggregate(terms, F.lit(0.0), lambda a, b: a + b)
    return F.sqrt(F.greatest(total / 2, F.lit(0.0)))


def _typical(shares: str, bins: int) -> Column:
    """The median share of each bin, which odd documents hardly move."""
    return F.array(*[F.percentile_approx(F.get(shares, F.lit(i)), 0.5, 1000) for i in range(bins)])


def _shares(counts: str) -> Column:
    """Counts as shares of their sum; null if there are none."""
    total = F.aggregate(F.col(counts), F.lit(0.0), lambda a, b: a + b)
    return F.when(total > 0, F.transform(F.col(counts), lambda n: n / total))


def _class_of_char() -> np.ndarray:
    """The class of every code point."""
    by_category = {"Ll": LOWER, "Lu": UPPER, "Lt": UPPER, "L": LETTER, "M": LETTER, "N": NUMBER,
                   "P": OTHER_MARK, "S": OTHER_MARK, "Z": SPACE, "C": SPACE}
    categories = map(unicodedata.category, map(chr, range(0x110000)))
    table = np.fromiter((by_category.get(c, by_category[c[0]]) for c in categories), np.uint8, 0x110000)
    table[[ord(c) for c in SENTENCE_MARKS]] = SENTENCE_MARK
    return table


def measure_texts(texts: pd.Series) -> pd.DataFrame:
    """The counts of ``COUNTS`` for each text; a null counts as empty."""
    return pd.DataFrame([measure(t or "") for t in texts], columns=[c.split()[0] for c in COUNTS.split(", ")])


def measure(text: str) -> tuple:
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    code: dict[bytes, int] = {}
    codes = np.fromiter((code.setdefault(w, len(code)) for w in words), np.int64, len(words))
    often = np.bincount(codes, minlength=1)
    common = [sum(int(often[code[w]]) for w in spellings if w in code) for spellings in _COMMON_BYTES]
    classes = np.bincount(worker_table(_class_of_char)[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)],
                          minlength=N_CLASSES)
    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    blanks = sum(raw.count(c) for c in (b" ", b"\t", b"\n", b"\v", b"\f", b"\r"))
    return (len(words), len(text) - blanks, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(codes, len(code)), len(text), classes.tolist(), [*common, len(words) - sum(common)])


#: Each common word as it stands within a sentence and at its start.
_COMMON_BYTES = [(w.encode(), w.capitalize().encode()) for w in dict.fromkeys(COMMON_WORDS)]


def repeated_words(codes: np.ndarray, distinct: int, window: int = WINDOW) -> int:
    """How many words lie in windows of ``window`` words that occur twice or more."""
    n = len(codes) - window + 1
    if n < 2:
        return 0
    keys, size = codes[:n], distinct
    for i in range(1, window):
        if size * distinct >= 2**62:
            values, keys = np.unique(keys, return_inverse=True)
            size = len(values)
        keys, size = keys * distinct + codes[i:i + n], size * distinct
    order = np.sort(keys)
    again = order[1:][order[1:] == order[:-1]]
    if not len(again):
        return 0
    starts = np.isin(keys, again)
    edges = np.zeros(len(codes) + 1, np.int64)
    edges[:n] += starts
    edges[window:] -= starts
    return int(np.count_nonzero(np.cumsum(edges)))
