"""One function per corpus job, taking ``(spark, folder)`` and returning a DataFrame.

``folder`` holds ``documents.parquet`` (doc_id, text, lang, source) and ``pages.parquet``
(page_id, url, html).  Tokenizer files are looked up in the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagelens.llm import (
    fingerprints,
    language_id,
    lexical_search,
    mixing,
    near_dedup,
    packing,
    quality_rules,
    sharding,
    substring_dedup,
    token_counts,
    toxicity,
    warc,
)
from stagelens.session import ensure_checkpoint_dir
from stagelens.sources.tables import read_table

TOKEN_LIMIT = 4096


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's class of near copies, and whether it is the one to keep."""
    classes = near_dedup.near_duplicate_classes(read_table(spark, folder, "documents"))
    return classes.withColumn("kept", F.col("class_id") == F.col("doc_id"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality counts, the rules that it breaks, and the verdict."""
    measured = quality_rules.apply_quality_rules(read_table(spark, folder, "documents"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (F.col("kept") & ~failed).alias("kept"), "broken_rules",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in repeated passages, and a digest of the others."""
    cleaned = substring_dedup.remove_repeated_passages(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of each document and of an edited version, and their likeness to it and the next document."""
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        fingerprints.pack_column("text").alias("packed"),
        fingerprints.fingerprint_column("text").alias("fingerprint"),
    )
    pairs = fingerprints.with_next_document(docs, ["packed", "fingerprint"])
    pairs = pairs.withColumn("edited", fingerprints.edited_column("packed", "next_packed"))
    pairs = pairs.withColumn("edited_fingerprint", fingerprints.fingerprint_column("edited"))
    return pairs.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        fingerprints.likeness_column("fingerprint", "edited_fingerprint").alias("near_edited"),
        fingerprints.likeness_column("fingerprint", "next_fingerprint").alias("near_next"),
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of each document, for shards of nearly equal bytes."""
    sharded = sharding.shard_by_bytes(read_table(spark, folder, "documents").select("doc_id", "text"))
    return sharded.select(
        "doc_id",
        "size",
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "utf-8")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The token pieces of each document, a digest of their ids, and their places in sequences of 1024 tokens."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    packed = packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written as web archives, as the archives give them back."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{ensure_checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}")
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    store.mkdirs(path)
    target = store.makeQualified(path).toString()  # a path without a scheme is one of the cluster's default store
    target = target.replace("file:/", "file:///", 1) if target.startswith("file:/") and not target.startswith("file://") else target
    archives = warc.write_archives(read_table(spark, folder, "pages"), target)
    return warc.read_archives(archives, target).drop("payload", "url")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 4096 tokens."""
    counted = token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer_path("piece_bpe_32k.model"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the weighted mixture takes from each document, in order of first use in training; unread ones come last."""
    planned = mixing.plan_mixture(read_table(spark, folder, "documents"), columns=["doc_id", "source"])
    planned = planned.select("doc_id", "source", "size", "source_size", "target", "taken", "positions")
    return planned.orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")  # the id spreads unread documents over tasks


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, by models learnt from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.encode(F.col("doc_id").cast("string"), "utf-8")) % 4 == 2, F.lit(False))
    identifier = language_id.fit_language_identifier(docs.filter(~held_out))
    named = language_id.identify_language(docs.select("doc_id", "text"), identifier)
    return named.select("doc_id", held_out.alias("held_out"), F.col("language.language").alias("lang_pred"), "language.score", "language.known")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that best match the terms of each benchmark item."""
    return lexical_search.search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, by a classifier learnt from four fifths of the documents and their labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.encode(F.col("doc_id").cast("string"), "utf-8")) % 5 == 0, F.lit(False))
    scorer = toxicity.fit_toxicity_scorer(docs.filter(~held_out), read_table(spark, folder, "labels"))
    scored = toxicity.score_toxicity(docs, scorer)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
