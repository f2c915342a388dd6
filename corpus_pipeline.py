"""Raw documents to token windows for training, in five stages.

Run it with ``run(spark, folder)``, where ``folder`` holds ``documents.parquet`` and ``labels.parquet``.
Each stage's result is written to the shared scratch folder and read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import host_rules, packing, simhash, substrings, toxicity
from tessera.llm.common import written
from tessera.session import read_table


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents that fail the quality rules, or whose host does."""
    return host_rules.passing(docs)


def toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents that are likelier toxic than not."""
    return toxicity.passing(docs, read_table(spark, folder, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group with fingerprints of four-word shingles at most four bits apart."""
    return simhash.one_per_group(docs, shingle=4, distance=4)


def passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages of 50 words and more that an earlier document has, and counts ``n_chars`` anew where there is one.

    Null and blank texts, repeated rows and all other columns stay as they are.
    """
    own = docs.withColumnRenamed("n_removed", "_n_removed")  # a column that the cut would replace
    left = substrings.without_repeats(own).drop("n_removed").withColumnRenamed("_n_removed", "n_removed")
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(*docs.columns)


def windows(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the documents' tokens into full windows."""
    return packing.packed(docs, packing.default_tokenizer())


STAGES = [
    ("quality rules", quality),
    ("toxicity", toxic),
    ("near duplicates", near_duplicates),
    ("repeated passages", passages),
    ("token windows", windows),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, from the documents table to token windows."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, folder), "stage")
    return docs
