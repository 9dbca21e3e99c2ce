"""Text operators applied to the stored tables, one function of (spark, tables_dir) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.llm import bpe, fertility, licenses, line_dedup, ngrams, packing, secrets, simhash, url_templates, winnowing
from tempora.llm.text import read_table, whole_text
from tempora.sources.store import new_run_root


def tokenizer_file(name: str) -> str:
    """A public vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, digests of its token ids and of the text they decode to."""
    path = tokenizer_file("word_bpe_49k.json")
    decoded = bpe.round_trip(read_table(spark, tables_dir, "documents"), path)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, where license phrases stand and which license notices were recognised."""
    templates = (*licenses.PHRASES, *licenses.NOTICES)
    found = licenses.scan_licenses(read_table(spark, tables_dir, "documents"), templates)
    base = F.filter("matches", lambda m: m["template"] < len(licenses.PHRASES))
    starts = F.transform("base", lambda m: m["start"])
    label_list = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    return found.withColumn("base", base).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        label_list("base").alias("base_labels"),
        label_list("matches").alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["score"])), F.lit(0.0)).alias("score"),
    )


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its SimHash and the group of near duplicates it belongs to."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, radius=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, counts of words, symbols and repetition, and whether the quality rules keep it."""
    docs = read_table(spark, tables_dir, "documents")
    judged = fertility.judge_by_own_bands(docs, tokenizer_file("piece_bpe_32k.model"), ["doc_id"])
    return judged.select("document.doc_id", "figures.n_words", "counts.*", "base_failed", "kept", *(f"figures.{f}" for f in fertility.FIGURES))


URL_RULES = (
    url_templates.Rule("block", "net"),
    url_templates.Rule("allow", "example.net", "/en/"),
    url_templates.Rule("block", "example.com", "/de/"),
    url_templates.Rule("allow", "org", "/fr/"),
)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page, the rule that fits its URL and whether to keep it."""
    return url_templates.filter_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many secrets each fixed pattern finds, and where all secrets stand."""
    docs = read_table(spark, tables_dir, "documents")
    found = secrets.find_secrets(docs, secrets.train(secrets.labelled_samples(docs)))
    joined = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"] != secrets.MODEL_KIND)
    return found.select(
        "doc_id",
        *(count(p.kind) for p in secrets.PATTERNS),
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined("spans").alias("spans"),
    )


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how like its fingerprint is to that of an edited copy, and of the next document.

    The edited copy ends in the beginning of the next document, for a third of
    its length.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", whole_text("text").alias("text"))
    printed = docs.select("*", winnowing.chosen_grams(F.col("text")).alias("chosen")).select(
        "doc_id", "text", winnowing.digest("chosen").alias("fingerprint"), winnowing.hashes_of("chosen").alias("hashes")
    )
    pairs = winnowing.with_next(printed, ["text", "hashes"])
    n_chars = F.char_length("text")
    third = F.floor(n_chars / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - third), F.substring("next_text", F.lit(1), third))
    compared = pairs.select("*", edited.alias("edited")).select(
        "*", winnowing.chosen_grams(F.col("edited")).alias("edited_chosen")
    )
    return compared.select(
        "doc_id",
        n_chars.cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        winnowing.digest("edited_chosen").alias("edited_fingerprint"),
        winnowing.likeness(F.col("hashes"), winnowing.hashes_of("edited_chosen")).alias("near_edited"),
        winnowing.likeness(F.col("hashes"), F.col("next_hashes")).alias("near_next"),
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its probability under a model of four fifths of the documents."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    model = ngrams.train(docs.where(~held_out))
    scored = ngrams.score(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return scored.select(
        "document.doc_id",
        "document.held_out",
        "scores.n_tokens",
        "scores.n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "scores.base_score",
        "scores.score",
    )


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many lines go because an earlier document holds them, and a digest of the rest."""
    cleaned = line_dedup.dedup_lines(read_table(spark, tables_dir, "documents"), new_run_root(spark, "lines"))
    return cleaned.select("document.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
