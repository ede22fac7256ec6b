"""Allow and block rules for URLs, matched with a trie over reversed host labels and path segments."""

from __future__ import annotations

import pickle
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import ship_package

#: The trie is broadcast; a rule set that pickles to more than this is refused.
MAX_TRIE_BYTES = 256 * 2**20

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class RuleTrie:
    """Rules by host labels from the right, then by whole path segments.

    What follows the last slash of a rule's path may end inside a segment, so
    the node of its last whole segment keeps it as a prefix.
    """

    def __init__(self, rules: Iterable[tuple[str, str, str]]):
        """``rules``: (verdict, host, path); a later rule replaces an equal earlier one."""
        self.root: dict = {}
        for verdict, host, path in rules:
            node = self.root
            for label in reversed(host.split(".")):
                node = node.setdefault(label, {})
            *segments, rest = path.split("/")
            for segment in segments:
                node = node.setdefault("/" + segment, {})
            node.setdefault(None, {})[rest] = (host + path, verdict)

    def match(self, host: str, path: str) -> tuple[str, str] | None:
        """(rule, verdict) of the longest rule that fits: most host labels, then the longest path."""
        found, node = None, self.root
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            found = self._match_path(node, path) or found
        return found

    @staticmethod
    def _match_path(node: dict, path: str) -> tuple[str, str] | None:
        found, segments = None, path.split("/")
        for at, segment in enumerate(segments):
            if ends := node.get(None):
                # A rule that ends here fits if its last part starts the segment;
                # an empty last part fits any.
                for size in range(len(segment), -1, -1):
                    if segment[:size] in ends:
                        found = ends[segment[:size]]
                        break
            if at == len(segments) - 1 or (node := node.get("/" + segment)) is None:
                break
        return found


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]], url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` for each URL.

    The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the
    end, with A-Z lower-cased; the path goes on to ``?``, ``#`` or the end.  A
    null URL and one without ``://`` have an empty host and path.  A rule fits
    its host and all subdomains if the URL's path starts with the rule's; the
    longest one wins.  Without a fitting rule, ``rule`` is null and the verdict
    is ``default``.  Input columns with one of the four names are replaced.
    """
    spark = pages.sparkSession
    ship_package(spark)
    trie = RuleTrie(rules)
    if (size := len(pickle.dumps(trie))) > MAX_TRIE_BYTES:
        raise ValueError(f"the rules take {size} bytes; at most {MAX_TRIE_BYTES} are broadcast")
    shared = spark.sparkContext.broadcast(trie)

    @F.pandas_udf("rule string, verdict string")
    def judged(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        match = shared.value.match
        found = [match(h, p) or (None, default) for h, p in zip(host, path)]
        return pd.DataFrame(found, columns=["rule", "verdict"])

    host, path = split_url(F.col(f"`{url_col}`"))
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return (pages.select(*kept, host.alias("host"), path.alias("path"))
            .withColumn("judged", judged("host", "path"))
            .select(*kept, "host", "path", "judged.rule", "judged.verdict"))


def split_url(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL, as ``judge_urls`` describes them."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    path = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))
    return F.translate(host, UPPER, LOWER), path
