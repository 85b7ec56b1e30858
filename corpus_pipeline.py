"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps; the last one returns
the token pieces and their sequences.  ``run`` stores the result of a stage before the next begins,
so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagelens.llm.mixing import mix_documents
from stagelens.llm.near_dedup import drop_near_duplicates
from stagelens.llm.packing import pack_documents
from stagelens.llm.quality_rules import keep_good_documents
from stagelens.llm.queries import tokenizer_path
from stagelens.llm.substring_dedup import remove_repeated_passages
from stagelens.session import ensure_checkpoint_dir


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return keep_good_documents(docs)


def one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near copies."""
    return drop_near_duplicates(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that occur more than once; those left without a word go.

    Documents without such a passage keep their text as it is.
    """
    cleaned = remove_repeated_passages(docs)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    cleaned = cleaned.withColumn("text", text).filter((F.col("n_removed") == 0) | (F.col("kept_text") != ""))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The weighted mixture of sources: a row for each time a document is read, in training order."""
    return mix_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces with their ids in sequences of 1024 tokens, which follow the order of the rows in the stored ``docs``.

    Files are numbered in their names; a longer number comes later.
    """
    name = F.col("_metadata.file_name")
    docs = docs.withColumn("_place", F.struct(F.length(name), name, F.col("_metadata.row_index")))
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), order="_place").drop("_place")


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", one_of_each_class),
    ("repeated passages", without_repeated_passages),
    ("source mixture", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The result of all stages on ``documents`` in ``folder``."""
    target = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
