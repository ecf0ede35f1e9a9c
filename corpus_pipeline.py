"""From raw documents to packed training sequences, in five stages.

Each stage writes its result and the next one reads it, so a lost executor costs
tasks of one stage only. Run it with ``run(spark, folder)`` on a folder that holds
the tables ``documents`` and ``benchmark``. A run with a name can be stopped and
called again: it goes on after the last stage that it finished.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm.decontaminate import drop_leaked
from shelfwise.llm.jobs import tokenizer_path
from shelfwise.llm.packing import pack_documents
from shelfwise.llm.repetition import keep_unrepetitive
from shelfwise.llm.simhash import keep_one_per_group
from shelfwise.llm.suffixes import cut_repeats
from shelfwise.session import checkpoint_dir
from shelfwise.sources.sinks import commit_tables, latest_commit, read_committed
from shelfwise.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops short and repetitive documents."""
    return keep_unrepetitive(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    return keep_one_per_group(docs)


def repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts long passages that an earlier document already has."""
    return cut_repeats(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return drop_leaked(docs, read_table(spark, folder, "benchmark"))


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the documents' tokens into training sequences."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality),
    ("near-duplicates", near_duplicates),
    ("repeated passages", repeats),
    ("benchmark decontamination", decontamination),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """The result of all stages, each written as Parquet and read again by the next.

    The stages of a run are kept under ``name`` in the shared checkpoint folder,
    and those that are finished aren't run again. So a name stands for one input:
    take a new one when the documents change. Without a name everything is run.
    """
    root = f"{checkpoint_dir(spark)}/corpus-pipeline-{name or uuid.uuid4().hex}"
    docs = read_table(spark, folder, "documents")
    for title, stage in STAGES:
        table = title.replace(" ", "-")
        if latest_commit(spark, root, table) is None:
            commit_tables(spark, root, {table: stage(spark, docs, folder)})
        docs = read_committed(spark, root, table)
    return docs
