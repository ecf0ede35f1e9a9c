"""The corpus operators as jobs over a folder of tables: documents, pages, benchmark and labels.

Tokenizer files are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (alignment, decontaminate, html_text, licenses, maxent, ordinal, packing, repetition, simhash,
                           suffixes, token_files)
from shelfwise.sources.tables import read_table


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents, with its place and likeness to the template."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return (simhash.near_duplicate_groups(read_table(spark, folder, "documents"))
            .select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return (html_text.extract_text(read_table(spark, folder, "pages"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the token ids of all documents and describes each document as read back from the files."""
    files = token_files.write_token_files(read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return (token_files.read_token_files(files)
            .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures and verdict of every document."""
    return (repetition.repetition_rules(read_table(spark, folder, "documents"))
            .select("doc_id", *repetition.FIELDS, "base_failed", "kept", *repetition.SHARES))


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document (0 toxic, 1 poor, 2 good, learned from the labelled ones), and two verdicts.

    ``kept`` documents are probably not toxic; ``good`` ones are probably of good quality too.
    """
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    grade = F.when(F.col("toxic") == 1, 0).otherwise(1 + F.col("quality"))
    model = ordinal.fit_grades(docs, labels.select("doc_id", grade.alias("grade")))
    return ordinal.grade_documents(docs, model, {"kept": 1, "good": 2})


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document already had."""
    return suffixes.repeated_passages(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontaminate.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers cut every document, and how common its pairs of ids are in the corpus."""
    found = alignment.alignment_strength(read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"),
                                         tokenizer_path("piece_bpe_32k.model"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                        F.col("groups").alias("groups_sha256"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of every document; one document in seven, chosen by its id, isn't learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return maxent.score_documents(read_table(spark, folder, "documents"), held_out)
