"""Ready-to-run jobs over a folder of input tables, each a function of a session and that folder.

Most return compact digests of what the operators make (places, counts, checksums),
so that results can be compared without moving texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aqweave.llm.benchmark_overlap import benchmark_overlap
from aqweave.llm.exact_duplicates import exact_duplicates
from aqweave.llm.inner_product import top_inner_products
from aqweave.llm.language import identify_language, train_language_model
from aqweave.llm.packing import pack_documents
from aqweave.llm.periodic_runs import periodic_runs
from aqweave.llm.private_data import KINDS, find_private_data
from aqweave.llm.quality import score_quality, train_quality_model
from aqweave.llm.repeated_passages import remove_repeated_passages
from aqweave.llm.sharding import balanced_shards
from aqweave.llm.simhash import near_duplicates
from aqweave.llm.token_files import read_token_files, write_token_files
from aqweave.session import scratch_folder
from aqweave.sources.tables import load_table

ROW_BYTES = 16
SHARDS = 40


def tokenizer_file() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fold(parts: int) -> Column:
    """A fixed fold from 0 to ``parts`` - 1 for each document, by its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remove passages of 35 words or more that occur more than once in the corpus."""
    left = remove_repeated_passages(load_table(spark, base_dir, "documents"), window=35)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints over three-word shingles differ in three bits or fewer."""
    groups = near_duplicates(load_table(spark, base_dir, "documents"), shingle=3, max_bits=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document's quality with a model fitted to two thirds of the labels."""
    docs = load_table(spark, base_dir, "documents")
    model = train_quality_model(docs, load_table(spark, base_dir, "labels"), learn_from=fold(3) != 1)
    score = F.col("quality_score")
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold(3) == 1).alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted")
    )


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 4,096 tokens."""
    pieces = pack_documents(load_table(spark, base_dir, "documents"), tokenizer_file(), length=4096, end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deal all documents into 40 contiguous shards of equal byte size."""
    sized = load_table(spark, base_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    placed = balanced_shards(sized, SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict every document's language from byte statistics of three quarters of the labelled texts."""
    docs = load_table(spark, base_dir, "documents")
    model = train_language_model(docs.where(fold(4) != 2))
    found = identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def private_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find personal data and credentials in all documents."""
    found = find_private_data(load_table(spark, base_dir, "documents").select("doc_id", "text"))
    spans = F.col("private_spans")

    def listed(some: Column) -> Column:
        return F.array_join(F.transform(some, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter(spans, lambda s: s["kind"] != KINDS[-1])
    return found.select("doc_id", *map(count, KINDS[:-1]), F.sha2(listed(base), 256).alias("base_sha256"), listed(spans).alias("spans"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every 20th vector."""
    return top_inner_products(load_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20, scale=64)


def benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find passages of ten words or more that documents share with benchmark items."""
    found = benchmark_overlap(load_table(spark, base_dir, "documents"), load_table(spark, base_dir, "benchmark"), window=10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def token_file_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store all documents as compressed token ids and return what the stored files hold of each."""
    path = scratch_folder(spark, "token_files")
    write_token_files(load_table(spark, base_dir, "documents"), path, tokenizer_file(), end_id=1)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def exact_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Name for every document the one that stays of all with the same text, white space aside."""
    return exact_duplicates(load_table(spark, base_dir, "documents"))


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """For each of ``docs`` its number of periodic runs, the run with most periods, and checksums of all runs and of the text left."""
    found = periodic_runs(docs)
    exponent = lambda r: r["length"] / r["period"]
    found = found.withColumn("top", F.array_max(F.transform("runs", lambda r: F.struct(exponent(r), -r["start"], -r["period"], r.alias("run"))))["run"])
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"), F.sha2(listed, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    )
