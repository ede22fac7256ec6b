"""Encoding and decoding with a SentencePiece model, one distinct marked word at a time."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.staging import worker_table
from tidemark.session import ship_package

MARK = "▁"
#: Distinct words after which a worker's table starts anew (this costs time only), and texts
#: whose new words are segmented together.
TABLE_SIZE, TEXTS_AT_ONCE = 300_000, 500
#: A word with the spaces before it. Only texts with runs of spaces need the pattern.
MARKED_WORD = re.compile(" +[^ ]*")


class WordTable:
    """Ids of distinct marked words, each segmented once.

    If no piece of the model holds a marker behind another character, no merge
    can cross from a word into the marker of the next one, and a text's ids are
    its words' ids in order.  ``exact`` tells whether that holds.
    """

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = map(self.model.id_to_piece, range(self.model.vocab_size()))
        probe = "a  b ﬁ Å "
        self.exact = (self.model.normalize(probe) == MARK + probe.replace(" ", MARK)
                      and not any(re.search(f"[^{MARK}]{MARK}", piece) for piece in pieces))
        self.ids: dict[str, bytes] = {}  # 32-bit numbers: a fifth of the memory of lists

    def split(self, text: str) -> list[str] | None:
        """The words of a text, each without one of its markers; null if it has to be encoded whole."""
        if not self.exact or not text or MARK in text or text[-1] == " ":
            return None
        marked = " " + text
        if "  " in marked:
            return [word[1:] for word in MARKED_WORD.findall(marked)]
        return text.split(" ")

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids that the model's own encoder gives for each text."""
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            yield from self._encode(texts[at:at + TEXTS_AT_ONCE])

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        split = [self.split(text) for text in texts]
        if len(self.ids) > TABLE_SIZE:
            self.ids.clear()
        new = list(set().union(*filter(None, split)).difference(self.ids))
        self.ids.update((word, array("i", ids).tobytes()) for word, ids in zip(new, self.model.encode(new, num_threads=1)))
        return [np.array(self.model.encode(text), np.int32) if words is None
                else np.frombuffer(b"".join(map(self.ids.__getitem__, words)), np.int32)
                for text, words in zip(texts, split)]


def encode_documents(docs: DataFrame, model_path: str, text_col: str = "text", add_eos: bool = True,
                     digests_only: bool = False) -> DataFrame:
    """Add ``ids`` (all token ids of the whole text) and ``decoded`` (the text the ids decode to).

    The model's own encoder gives the same ids.  Its words are looked up in a
    table of distinct words that each Python worker fills as it goes, so that
    neither the text nor its words are shuffled.  A null text counts as empty.

    With ``digests_only``, neither ids nor texts leave the Python workers.  The
    added columns are then ``n_tokens``, ``ids_sha256`` (of the ids in decimal,
    joined by spaces) and ``decoded_sha256`` (of the text in UTF-8).  Columns of
    the input with the names of added ones are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    spark.sparkContext.addFile(model_path)
    name = model_path.rsplit("/", 1)[-1]
    added = "n_tokens long, ids_sha256 string, decoded_sha256 string" if digests_only else "ids array<int>, decoded string"
    names = [column.split()[0] for column in added.split(", ")]

    def result(ids: list[int], text: str) -> tuple:
        if digests_only:
            return len(ids), sha256(" ".join(map(str, ids)).encode()).hexdigest(), sha256(text.encode()).hexdigest()
        return np.array(ids, np.int32), text

    @F.pandas_udf(added)
    def coded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table = worker_table(WordTable, SparkFiles.get(name))
        end = [table.model.eos_id()] if add_eos else []
        for texts in batches:
            ids = (found.tolist() + end for found in table.encode([text or "" for text in texts]))
            yield pd.DataFrame([result(i, table.model.decode(i)) for i in ids], columns=names)

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in names]
    return docs.select(*kept, coded(F.col(f"`{text_col}`")).alias("coded")).select(*kept, "coded.*")
