"""Runnable jobs: each reads its table from a folder of tables and returns a lazy result.

The operators return texts, ids and spans; these jobs reduce them to ids,
counts and digests where a whole text would only be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    filter_audit, license_notices, main_text, near_copies, nearest, packing, piece_codec, quality, repeated_bytes,
    repeated_spans, spelling, url_rules)
from tidemark.llm.staging import read_table

#: (verdict, host, path) of the URL rules.
URL_RULES = (
    ("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"), ("block", "com", "/de/"))
#: The licence notices whose exact places are counted.
COUNTED_NOTICES = ("under the mit license", "apache license version 2", "cc by nc")


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, with its length in characters."""
    pages = main_text.extract_main_text(read_table(spark, folder, "pages"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def documents_without_repeated_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the sentences that repeat an earlier passage."""
    return repeated_spans.drop_repeated_sentences(read_table(spark, folder, "documents"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier window of three lines."""
    return repeated_spans.drop_repeated_lines(read_table(spark, folder, "documents"))


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """How many SentencePiece ids each document has, and digests of the ids and of the text they decode to."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    coded = piece_codec.encode_documents(docs, vocabulary("piece_bpe_32k.model"), digests_only=True)
    return coded.drop("text")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors nearest to every twentieth one, by inner product."""
    return nearest.nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Each piece of each tokenized document, with its place in a training sequence of 2048 ids."""
    return pack_documents(read_table(spark, folder, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """The places of documents' pieces in training sequences, with a checksum of each piece's ids."""
    docs = docs.select("doc_id", "text")
    return packing.pack(packing.token_pieces(docs, vocabulary("byte_bpe_50k.tiktoken"), checksum_only=True))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, distances from the usual writing of its language, and the verdict for every document."""
    return quality.judge_quality(read_table(spark, folder, "documents")).drop("lang")


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies in passages of 200 bytes that occur again, and a digest of the rest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return repeated_bytes.drop_repeated_bytes(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash and the smallest id in its group of near copies."""
    groups = near_copies.group_near_copies(read_table(spark, folder, "documents").select("doc_id", "text"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The words of all documents, each with the common form that it is a variant of."""
    return spelling.group_variants(spelling.words_of(read_table(spark, folder, "documents").select("doc_id", "text")))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five quality filters removes from each source, in every order of the filters."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return filter_audit.audit_filters(docs, read_table(spark, folder, "labels"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names, and where the counted notices stand in it word for word."""
    docs = license_notices.find_notices(read_table(spark, folder, "documents").select("doc_id", "text"))
    exact = F.filter("matches", lambda m: (m["errors"] == 0) & m["notice"].isin(*COUNTED_NOTICES))

    def labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    return docs.withColumn("exact", exact).select(
        "doc_id", "n_words", F.size("exact").cast("long").alias("n_base"),
        F.array_min("exact.first_word").alias("first_word"), F.array_max("exact.first_word").alias("last_word"),
        labels(F.col("exact")).alias("base_labels"), labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("score"))
