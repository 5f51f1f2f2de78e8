"""From raw documents to packed training sequences.

Every stage reads what the stage before it kept.  Between stages the documents are
stored as Parquet in the shared checkpoint folder, so lost executors never cost more
than the stage they were working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqweave.llm.benchmark_overlap import without_benchmark_text
from aqweave.llm.jobs import fold, tokenizer_file
from aqweave.llm.packing import pack_documents
from aqweave.llm.private_data import redact_private_data
from aqweave.llm.quality import score_quality, train_quality_model
from aqweave.llm.simhash import without_near_duplicates
from aqweave.session import scratch_folder
from aqweave.sources.tables import load_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted to two thirds of the labels, rejects."""
    model = train_quality_model(docs, load_table(spark, base_dir, "labels"), learn_from=fold(3) != 1)
    return score_quality(docs, model).where("quality_score >= 0.5").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints differ in three bits or fewer."""
    return without_near_duplicates(docs, shingle=3, max_bits=3)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that share ten words in a row with a benchmark item."""
    return without_benchmark_text(docs, load_table(spark, base_dir, "benchmark"), window=10)


def redact(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace personal data and credentials in the texts by their kind."""
    redacted = redact_private_data(docs)
    return redacted.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else redacted


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack the documents left into sequences of 4,096 tokens."""
    return pack_documents(docs, tokenizer_file(), length=4096, end_id=2)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("personal data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    docs, folder = load_table(spark, base_dir, "documents"), scratch_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
