"""Removing text that repeats an earlier run of lines or sentences, in this or another document.

Both operators cut a text into units, hash every run of neighbouring units,
find runs that occur more than once in the whole corpus, and drop the units
covered by any occurrence but the first.  The first occurrence is the one with
the smallest document id, then the smallest position.

Only DataFrame functions are used.  Runs are counted with map-side partial
aggregation, so one run that fills a third of the corpus is a few rows per
task.  The repeated runs are staged, so the join that looks their occurrences
up is a broadcast while they are few, and else a sort-merge join whose large
partitions adaptive execution splits.

Both operators share these rules:

* a null or empty text has no units and comes back unchanged;
* rows with the same id and the same text count as one document, so exact
  repeats of a row are treated alike; a null id sorts first;
* all columns of the input are kept, whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.staging import staged

#: A sentence, up to and with the white space that follows a full stop, question or exclamation
#: mark, or that holds a line break; the last one ends with the text.
SENTENCE = r"(?s).*?(?:[.!?]\s++|\n\s*+)|.+"
#: All white space of Unicode, and the separators among the control characters.
WHITE_SPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
               "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        window: int = 3) -> DataFrame:
    """Drop the lines of every repeated window of ``window`` lines, except its first occurrence.

    Lines compare without the white space around them.  Blank lines belong to
    no window and stay.  A text with fewer than ``window`` written lines stays
    whole.  Adds ``lines_removed``, the number of dropped lines (a column of
    that name in the input is replaced).
    """
    return _drop_repeated(docs, id_col, text_col, _lines, "\n", "lines_removed", window, None)


def drop_repeated_sentences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            span: int = 3, long_words: int = 15) -> DataFrame:
    """Drop sentences covered by a repeated run of sentences, except the run's first occurrence.

    A run is ``span`` neighbouring sentences, or fewer if they hold at least
    ``long_words`` words.  A copied passage often starts and ends in
    mid-sentence, with only one or two whole sentences inside; those are found
    too, while short ones that anyone may write stay.  Sentences compare without the white space around them; what
    stays keeps its own white space.  Adds ``sentences_removed`` (a column of
    that name in the input is replaced).
    """
    return _drop_repeated(docs, id_col, text_col, _sentences, "", "sentences_removed", span, long_words)


def _sentences(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(SENTENCE), F.lit(0))


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _drop_repeated(docs: DataFrame, id_col: str, text_col: str, units: Callable[[Column], Column], glue: str,
                   counter: str, span: int, long_words: int | None) -> DataFrame:
    runs = _runs(docs, id_col, text_col, units, span, long_words)
    repeated = staged(
        runs.groupBy("h1", "h2").agg(F.min("place").alias("first"), F.count("*").alias("n"))
        .where("n > 1").drop("n"), "repeated-runs")
    covered = (
        runs.join(repeated, ["h1", "h2"]).where("place > first")
        .groupBy("place.id", "place.text_key")
        .agg(F.array_distinct(F.flatten(F.collect_set(F.sequence(
            F.col("place.start"), F.col("place.start") + F.col("length") - 1)))).alias("covered"))
        .select(F.struct("id", "text_key").alias("covered_doc"), "covered"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    text = F.col(f"row.`{text_col}`")
    joined = rows.join(
        covered,
        F.struct(F.col(f"row.`{id_col}`").alias("id"), _text_key(text).alias("text_key"))
        .eqNullSafe(F.col("covered_doc")), "left")
    left = F.array_except(F.sequence(F.lit(0), F.size("units") - 1), F.col("covered"))
    kept = F.array_join(F.transform(left, lambda i: F.get("units", i)), glue)
    return (
        joined.withColumn("units", F.when(F.col("covered").isNotNull(), units(text)))
        .select(
            *[F.when(F.col("covered").isNull(), text).otherwise(kept).alias(c) if c == text_col
              else F.col(f"row.`{c}`").alias(c) for c in docs.columns if c != counter],
            F.coalesce(F.size("covered"), F.lit(0)).cast("long").alias(counter)))


def _text_key(text: Column) -> Column:
    """A hash of the text: tells apart texts that share an id."""
    return F.xxhash64(F.lit(7), text)


def _runs(docs: DataFrame, id_col: str, text_col: str, units: Callable[[Column], Column], span: int,
          long_words: int | None) -> DataFrame:
    """One row per run: a 128-bit hash, its place (document id, text key and first unit), its length.

    Units without any visible character are skipped: a run goes from one
    written unit to the next, and its length counts the blank ones between.
    With ``long_words``, a run is left out if shorter runs cover all of it:
    they repeat wherever it does.
    """
    text = F.col(f"`{text_col}`")
    trimmed = F.transform(units(text), lambda u: F.trim(u, F.lit(WHITE_SPACE)))
    written = F.filter(
        F.transform(trimmed, lambda u, i: F.struct(
            i.alias("i"), F.xxhash64(u).alias("a"), F.xxhash64(F.lit(1), u).alias("b"),
            (F.size(F.split(u, r"\s+")) if long_words else F.lit(0)).alias("words"),
            (u != "").alias("written"))),
        lambda u: u.written)

    def run(k: int) -> Column:
        """Runs of k units, by their first unit; null where a run is not to be used."""
        def at(i: Column) -> Column:
            own = [F.get("written", i + j) for j in range(k)]
            row = F.struct(
                F.xxhash64(F.lit(k), *[u["a"] for u in own]).alias("h1"),
                F.xxhash64(F.lit(k), *[u["b"] for u in own]).alias("h2"),
                own[0]["i"].alias("start"), (own[-1]["i"] - own[0]["i"] + 1).alias("length"))
            if not long_words:
                return row
            words = sum((u["words"] for u in own), F.lit(0))
            covered = words - F.greatest(own[0]["words"], own[-1]["words"]) >= long_words
            return F.when(~covered if k == span else ~covered & (words >= long_words), row)
        return F.when(F.size("written") >= k, F.transform(
            F.sequence(F.lit(0), F.size("written") - k), at)).otherwise(F.array())

    lengths = range(1, span + 1) if long_words else [span]
    found = F.filter(F.concat(*[run(k) for k in lengths]), lambda r: r.isNotNull())
    return (
        docs.select(F.col(f"`{id_col}`").alias("id"), _text_key(text).alias("text_key"), written.alias("written"))
        .select("id", "text_key", F.inline(found))
        .select("h1", "h2", "length", F.struct("id", "text_key", "start").alias("place")))
