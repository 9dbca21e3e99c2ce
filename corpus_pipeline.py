"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and works on all documents that the
stage before kept: quality rules, near-duplicate removal, secret redaction, and
packing. All but the last return the columns of ``documents``.

Rows with nulls in any column pass every stage by the same rules; an empty table
stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.llm import fertility, packing, secrets, simhash
from tempora.llm.jobs import tokenizer_file
from tempora.llm.text import read_table
from tempora.sources.store import new_run_root


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    judged = fertility.judge_by_own_bands(docs, tokenizer_file("piece_bpe_32k.model"))
    return judged.where("kept").select("document.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the least id.

    Rows are told apart by id and text, so repeated and null ids do no harm.
    """
    keyed = docs.withColumn("__row", F.struct("doc_id", F.xxhash64("text").alias("text")))
    groups = simhash.near_duplicates(keyed, shingle_words=3, radius=2, id_column="__row")
    first = groups.select(F.col("component_id").alias("__row")).distinct()
    return keyed.join(first, "__row", "left_semi").dropDuplicates(["__row"]).drop("__row")


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    model = secrets.train(secrets.labelled_samples(docs))
    hidden = docs.withColumn("text", secrets.redact(F.col("text"), model))
    return hidden.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", keep_one_of_each),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages on the table ``documents``; each stage's result is written before the next reads it."""
    root = new_run_root(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
