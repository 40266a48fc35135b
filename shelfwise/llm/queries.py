"""The text operators applied to a folder of tables, each with its production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.decontamination import leaked_items
from shelfwise.llm.fill_in_middle import digests, fill_in_middle
from shelfwise.llm.language_id import text_languages
from shelfwise.llm.language_model import scored_texts
from shelfwise.llm.packing import packed
from shelfwise.llm.quality import quality
from shelfwise.llm.repeated_lines import without_repeated_lines
from shelfwise.llm.repeated_passages import without_repeated_passages
from shelfwise.llm.secrets import secrets
from shelfwise.llm.storage import new_folder, written
from shelfwise.llm.token_counts import token_counts
from shelfwise.llm.token_files import read_token_files, write_token_files
from shelfwise.llm.vector_codes import coded_vectors


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, rule-based failure and learned verdict for every document."""
    return quality(_table(spark, data_dir, "documents"))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as token files, reads them back, and returns each document's place, length and checksum."""
    folder = new_folder(spark, "token-files")
    write_token_files(_table(spark, data_dir, "documents"), folder)
    return read_token_files(spark, folder).drop("ids")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test item that a document contains: doc_id, item_id, place, score and overlaps."""
    return leaked_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and unigram tokens of every document."""
    return token_counts(_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The layout of all documents in training sequences of 2,048 tokens."""
    return packed(_table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by known form, a digest of their spans, and all spans."""
    found = secrets(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("known", 256).alias("base_sha256"), "spans", "n_random")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how much of it lies in passages of 100 bytes seen before, and a digest of the rest."""
    return without_repeated_passages(_table(spark, data_dir, "documents")).drop("kept")


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that repeat an earlier one."""
    return without_repeated_lines(_table(spark, data_dir, "documents"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log-probability of every document under word counts and under the recurrent model."""
    return scored_texts(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, and how likely it is."""
    return text_languages(_table(spark, data_dir, "documents"))


def middle_last_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its middle moved to the end or left plain: its form, its parts, and digests of the output and of the text restored from it."""
    return digests(fill_in_middle(_table(spark, data_dir, "documents")))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product code of every vector, with its error, that of all vectors with the same label, and a digest of the codebooks."""
    codes, books = coded_vectors(_table(spark, data_dir, "embeddings"))
    codes = written(codes, "vector-codes")
    errors = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    joined = codes.join(errors, F.col("label").eqNullSafe(F.col("of")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(books.sha256() if books else None).cast("string").alias("codebooks_sha256"))
