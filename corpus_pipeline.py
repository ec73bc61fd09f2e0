"""From raw documents to packed training sequences.

Each stage takes (spark, documents, folder) and works on all that the one before
kept; ``folder`` holds the side tables. All but the last return documents with
their columns. Documents are judged by a key of their id and text, so rows may share an
id or have none. Rows that repeat both are one document: all of them stay or go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import contamination, packing, personal, quality, similar
from ledgerlake.llm.workspace import Workspace


def _keyed(documents: DataFrame) -> DataFrame:
    """Id and text alone, with the key in place of the id."""
    return documents.select(_key().alias("doc_id"), "text")


def _key() -> Column:
    return F.xxhash64("doc_id", "text")


def _without(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose key isn't a ``doc_id`` of ``rejected``."""
    keys = rejected.select(F.col("doc_id").alias("rejected_key")).distinct()
    return documents.join(keys, _key() == F.col("rejected_key"), "left_anti")


def good_documents(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the base rules and read like trusted ones."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    trusted = documents.join(quality.trusted_documents(labels), "doc_id", "left_semi").select(_key().alias("doc_id"))
    return _without(documents, quality.filter_documents(spark, _keyed(documents), trusted).where("not kept"))


def distinct_documents(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, the one with the least id."""
    groups = similar.similar_documents(spark, _keyed(documents)).select("doc_id", "component_id").distinct()
    order = F.struct(F.col("own_id").isNull(), "own_id", "doc_id")
    ids = documents.select(_key().alias("doc_id"), F.col("doc_id").alias("own_id"))
    first = groups.join(ids, "doc_id").groupBy("component_id").agg(F.min_by("doc_id", order).alias("first"))
    return _without(documents, groups.join(first, "component_id").where("doc_id != first"))


def clean_documents(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that don't quote benchmark items at length."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = contamination.judged(contamination.find_benchmark_passages(spark, _keyed(documents), benchmark))
    return _without(documents, found.where("contaminated"))


def anonymous_documents(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind; ``n_chars``, if there, follows the text."""
    found = personal.find_personal_data(spark, _keyed(documents)).where("size(found) > 0")
    changed = found.select(F.col("doc_id").alias("changed_key"), F.col("redacted").alias("changed_text")).distinct()
    text = F.coalesce("changed_text", "text")
    columns = {c: F.col(c) for c in documents.columns} | {"text": text}
    if "n_chars" in columns:
        length = F.when(F.col("changed_text").isNull(), F.col("n_chars")).otherwise(F.length("changed_text"))
        columns["n_chars"] = length.cast(documents.schema["n_chars"].dataType)
    joined = documents.join(changed, _key() == F.col("changed_key"), "left")
    return joined.select(*[c.alias(name) for name, c in columns.items()])


def packed_sequences(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Pieces of tokenized documents with their places in the training sequences."""
    return packing.pack_documents(spark, documents)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("personal data", anonymous_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``, writing each one's result before the next."""
    space = Workspace(spark, "corpus")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        documents = stage(spark, documents, folder)
        if i < len(STAGES) - 1:
            documents = space.keep(documents)
    return documents
