"""Finding short licence notices in text, also where they were mistyped or badly scanned.

A notice may stand in a text with a few characters inserted, deleted or
replaced.  Cut into one more piece than there may be errors, at least one
piece must be there unchanged.  All pieces of all notices are searched for at
once; only around one that is found, the notice is matched with its bounded
number of errors.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.staging import worker_table
from tidemark.session import ship_package


class Notice(NamedTuple):
    """A notice's words in lower case, the licence it names, and the words that tell it from other licences."""

    label: str
    words: str
    fixed: str = ""


#: How the licences that are most used on the web are named, or begin.
NOTICES = (
    Notice("apache-2", "apache license version 2", "apache 2"),
    Notice("apache-2", "http www apache org licenses license 2 0", "apache 2"),
    Notice("bsd", "redistribution and use in source and binary forms"),
    Notice("bsd", "under the bsd license", "bsd"),
    Notice("cc-by", "creative commons attribution 4 0 international license", "4"),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nc", "creative commons attribution noncommercial"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc-by-sa", "creative commons attribution sharealike"),
    Notice("gpl-2", "gnu general public license version 2", "gnu 2"),
    Notice("gpl-3", "gnu general public license version 3", "gnu 3"),
    Notice("isc", "permission to use copy modify and or distribute this software"),
    Notice("lgpl", "gnu lesser general public license", "gnu"),
    Notice("mit", "under the mit license", "mit"),
    Notice("mit", "permission is hereby granted free of charge to any person"),
    Notice("mpl-2", "mozilla public license version 2", "mozilla 2"),
)
#: Characters of a notice for each error that it may have, and the most errors: the time to match grows fast with them.
CHARS_PER_ERROR, MAX_ERRORS = 10, 3
#: ASCII bytes as they are compared: letters in lower case, digits, and a blank for all else.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))

MATCHES = ("n_words long, matches array<struct<label: string, notice: string, first_word: long, "
           "n_words: long, errors: int, similarity: double>>")


class NoticeFinder:
    """Notices prepared for search."""

    def __init__(self, notices: Sequence[Notice]):
        self.notices = notices
        pieces: dict[str, list[tuple[int, int]]] = {}
        self.patterns, self.errors = [], []
        for i, notice in enumerate(notices):
            text = f" {notice.words} "
            errors = min(len(notice.words) // CHARS_PER_ERROR, MAX_ERRORS)
            self.patterns.append(regex.compile(f"(?b)(?:{regex.escape(text, literal_spaces=True)}){{e<={errors}}}"))
            self.errors.append(errors)
            cuts = [len(text) * k // (errors + 1) for k in range(errors + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(text[a:b], []).append((i, b))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, places)
        self.pieces.make_automaton()

    def find(self, text: str | None) -> tuple[int, list[tuple]]:
        """How many words a text has, and the matches in it, in order of their place."""
        words = (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()
        plain = f" {b' '.join(words).decode()} "
        spans: dict[tuple[int, int, int], int] = {}
        tried: dict[int, int] = {}
        for end, places in self.pieces.iter(plain):
            for i, offset in places:
                start = end + 1 - offset  # where the notice begins if it has no error before this piece
                whole = f" {self.notices[i].words} "
                if start >= 0 and plain.startswith(whole, start):
                    spans[i, start, start + len(whole)] = 0
                elif self.errors[i] and start > tried.get(i, -1):
                    if match := self._match(i, plain, start):
                        spans.setdefault((i, *match.span()), sum(match.fuzzy_counts))
                        tried[i] = match.start() + self.errors[i]  # its other pieces lead to the same match
        if not spans:
            return len(words), []
        blanks = np.flatnonzero(np.frombuffer(plain.encode("utf-32-le"), np.uint32) == 32)
        exact: dict[int, list[int]] = {}
        for i, start, _ in sorted(span for span, errors in spans.items() if not errors):
            exact.setdefault(i, []).append(start)
        found = []
        for (i, start, end), errors in spans.items():
            starts, length = exact.get(i, []), len(self.notices[i].words) + 1
            if errors and bisect_right(starts, start - length) < bisect_left(starts, end - 1):
                continue  # an exact place overlaps it
            first, after = np.searchsorted(blanks, [start + 1, end - 1]) - [1, 0]
            label, notice, _ = self.notices[i]
            found.append((label, notice, int(first), int(after - first), errors, 1 - errors / len(notice)))
        return len(words), sorted(found, key=lambda m: m[2])

    def _match(self, i: int, plain: str, start: int) -> regex.Match | None:
        errors, notice = self.errors[i], self.notices[i]
        match = self.patterns[i].search(plain, max(start - errors, 0), start + len(notice.words) + 2 + errors)
        return match if match and set(notice.fixed.split()) <= set(match[0].split()) else None


def find_notices(docs: DataFrame, text_col: str = "text", notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Add ``n_words`` and ``matches``: every notice in each text, with its place and number of errors.

    Words are runs of letters, digits and non-ASCII characters; A-Z count as
    a-z.  A match may have one inserted, deleted or replaced character for every
    ``CHARS_PER_ERROR`` of the notice, up to ``MAX_ERRORS``, but not in the
    words that tell it from other licences.  ``first_word`` counts from 0.  ``similarity`` is 1 without
    errors.  All exact places are reported; one with errors only where no exact
    one of the same notice overlaps it.

    A null or empty text has no words and no matches.  Input columns with the
    two added names are replaced.
    """
    ship_package(docs.sparkSession)
    notices = tuple(notices)

    @F.pandas_udf(MATCHES)
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        search = worker_table(NoticeFinder, notices).find
        for texts in batches:
            yield pd.DataFrame([search(text) for text in texts], columns=["n_words", "matches"])

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("n_words", "matches")]
    return docs.select(*kept, found(F.col(f"`{text_col}`")).alias("found")).select(*kept, "found.*")
