"""From raw documents to packed training sequences, one stored table per stage.

Documents the quality model rejects go; one document of each near-duplicate
group stays; personal data is masked; sources are mixed to their target
weights; the result is cut into sequences of token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import read_table, staged
from panelcast.llm.mixing import mixed_documents
from panelcast.llm.near_duplicates import near_duplicate_groups
from panelcast.llm.packing import pack_documents
from panelcast.llm.pii import mask_personal_data
from panelcast.llm.quality import good_texts, resample


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that resemble the texts labelled good and not toxic."""
    target, labelled = good_texts(docs, read_table(spark, sf_dir, "labels"))
    chosen = resample(docs, target, labelled=labelled).where("selected").select(F.col("doc_id").alias("_id"), F.col("mark").alias("_mark")).distinct()
    return docs.join(chosen, docs.doc_id.eqNullSafe(chosen["_id"]) & (F.xxhash64(docs.text) == chosen["_mark"]), "left_semi")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares most of its five-word shingles; one row of a repeated id."""
    kept = near_duplicate_groups(docs, words=5).where("kept and doc_id is not null").select("doc_id").distinct()
    lone = docs.where("doc_id is null")
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"]).union(lone)


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts with personal data replaced by its kind."""
    return with_length(mask_personal_data(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A row for each time the mix takes a document, in training order."""
    return with_length(mixed_documents(docs, whole_documents=True))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in full sequences of 1024 token ids."""
    return pack_documents(docs)


def with_length(docs: DataFrame) -> DataFrame:
    """``n_chars`` as it is after a change of text."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("quality", select_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_people),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies every stage to the table ``documents`` of the folder ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
