"""From raw documents to training tokens.

Each stage takes ``(spark, documents, folder)`` and returns a DataFrame; all but
the last return the columns of ``documents``.  ``folder`` holds the tables that a
stage needs besides, such as the benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adwarehouse.llm.decontamination import drop_contaminated
from adwarehouse.llm.mixing import mix_sources
from adwarehouse.llm.near_duplicates import drop_duplicates
from adwarehouse.llm.quality import clean_documents
from adwarehouse.llm.queries import stored_tokens
from adwarehouse.session import new_folder


def keep_quality(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop failing lines, and the documents that the quality rules reject."""
    return clean_documents(documents, length="n_chars")


def keep_one_of_each(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_duplicates(documents)


def keep_unseen(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return drop_contaminated(documents, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out documents until each source has its target weight."""
    return mix_sources(documents)


def tokenize(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Write token files, and return each document's place in them."""
    return stored_tokens(spark, documents, share_words=False)  # other stages need the workers' memory


STAGES = [
    ("quality rules", keep_quality),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", keep_unseen),
    ("source mixing", mix),
    ("token files", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, each to the stored result of the one before."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        stored = new_folder(spark, "corpus")
        stage(spark, documents, folder).write.parquet(stored)
        documents = spark.read.parquet(stored)
    return STAGES[-1][1](spark, documents, folder)
