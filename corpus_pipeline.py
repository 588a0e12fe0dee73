"""From raw documents to packed training sequences, one written table per stage.

``STAGES`` names the steps in order.  Each takes the session, the documents
its predecessor kept and the folder of input tables; all but the last return
documents with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricehouse.llm import mixing, near_duplicates, packing, quality, repeated_lines
from pricehouse.llm.queries import table, tokenizer_file
from pricehouse.llm.staging import stored
from pricehouse.llm.text_columns import word_count


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality network, trained on the labels, doesn't reject."""
    return quality.keep_good(docs, table(spark, folder, "labels"))


def cut_repeated_runs(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without later copies of long line runs; one that had nothing else goes."""
    cut = repeated_lines.drop_repeated_runs(docs)
    cut = cut.where((F.col("cut_lines") == 0) | (word_count("text") > 0)).drop("cut_lines")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate class."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that the sources' words meet their target weights."""
    return mixing.mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The tokens of all documents, piece by piece, in full training sequences."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality", keep_good),
    ("repeated_lines", cut_repeated_runs),
    ("near_duplicates", keep_one_of_each),
    ("source_mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents`` in ``folder``, each written before the next one reads it."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
