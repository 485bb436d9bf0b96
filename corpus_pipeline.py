"""Turn a folder of raw documents into training sequences, stage by stage.

``STAGES`` names the stages in order. Each takes the session, the documents
that the stage before kept, and the data folder with the labels and the
benchmark. ``run`` writes each result as Parquet in the shared folder and
reads it again for the next stage, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.decontamination import without_items
from ledgerline.llm.jobs import tokenizer_file
from ledgerline.llm.near_duplicates import without_near_duplicates
from ledgerline.llm.packing import pack_documents
from ledgerline.llm.quality import chosen_documents
from ledgerline.llm.tables import read_table
from ledgerline.llm.toxicity import without_toxic
from ledgerline.session import new_run_dir


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that read like those labelled good."""
    return chosen_documents(docs, read_table(spark, folder, "labels", "doc_id", "quality"))


def civil_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without toxic passages."""
    return without_toxic(docs, read_table(spark, folder, "labels", "doc_id", "toxic"))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group at 80 % similarity or more."""
    return without_near_duplicates(docs, percent=80)


def unseen_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_items(docs, read_table(spark, folder, "benchmark", "item_id", "text"))


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of at most 2048 ids, each from one document."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality", good_documents),
    ("toxicity", civil_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", unseen_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the training sequences."""
    path = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{i}")
        docs = spark.read.parquet(f"{path}/{i}")
    return docs
