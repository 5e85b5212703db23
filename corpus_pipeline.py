"""Turn raw documents into packed training sequences.

Each stage gets the documents that the one before has kept and decides on
all of them.  Stages are functions of (spark, docs, data_dir); ``run`` writes
what each returns as Parquet and reads it again for the next, so a run
survives the loss of any executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import mixing, near_copies, packing, quality, secrets
from sluice.llm.common import keep
from sluice.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that repeat themselves or do not compress like text."""
    return quality.keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies (5-word shingles, similarity 0.8)."""
    return near_copies.without_near_copies(docs)


def masked_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask secrets in the texts; all documents stay."""
    return secrets.mask(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Bring the sources to their target weights; a document appears as often as it is taken."""
    return mixing.mixed_documents(docs)


def packed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts and pack their pieces into training sequences, with the token ids."""
    return packing.pack(packing.cut(docs, packing.default_tokenizer(), carried=["doc_id"]))


STAGES = [
    ("quality rules", good_documents),
    ("near copies", distinct_documents),
    ("secrets", masked_documents),
    ("source mixture", mixed_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
