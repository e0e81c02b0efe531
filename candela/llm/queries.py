"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm import exact_dedup as exact
from candela.llm import best_fit, divergence, extraction, line_dedup, mixing, ngram_join, packing, passage_dedup, quality, suffix_dedup, vector_dedup
from candela.llm.tables import read_table, schema_of, table_path


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have the same text, letter case aside, and which row of each group stays."""
    return exact.exact_dedup(spark, table_path(data_dir, "documents"), schema_of("documents")).withColumnRenamed(
        "text_digest", "text_sha256")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, with weights 5, 2, 1 and half as many words again."""
    mix = mixing.mix_sources(read_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"),
                      "source", "shards")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every tokenised document lies in training sequences of 4096 tokens."""
    return packing.pack(read_table(spark, data_dir, "documents"), packing.tokenizer_file())


def grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings of documents, worst first: 0 toxic, 1 poor, 2 good; null where a needed label is missing."""
    return read_table(spark, data_dir, "labels").select(
        "doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1)
        .when((F.col("quality") == 1) & (F.col("toxic") == 0), 2).alias("grade"))


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's expected grade and its chance to be good, and whether that chance selects it."""
    docs = read_table(spark, data_dir, "documents")
    graded = quality.grade_documents(docs, quality.train_grader(docs, grades(spark, data_dir)))
    good = F.get("grade_chances", F.lit(1))
    return graded.select("doc_id", "expected_grade", good.alias("good_chance"),
                         F.coalesce(good >= 0.5, F.lit(True)).alias("selected"))


def repeated_line_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines of three-line windows that occur earlier in the corpus."""
    return line_dedup.dedup_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_removed_lines", "text")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label that point almost the same way, and the one of each group that stays."""
    return vector_dedup.dedup_vectors(read_table(spark, data_dir, "embeddings"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in 20-word passages seen earlier, and a digest of the words that stay."""
    found = passage_dedup.dedup_passages(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", exact.sha256(F.col("text")).alias("kept_sha256"))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of each document lie in 400-byte strings found elsewhere, and a digest of the bytes that stay."""
    found = suffix_dedup.dedup_substrings(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page as plain text, and its length in characters."""
    pages = extraction.extract_text(read_table(spark, data_dir, "pages"), extraction.train_extractor(spark))
    return pages.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their five-word shingles."""
    return ngram_join.join_ngrams(read_table(spark, data_dir, "documents"))


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that set each source apart."""
    return divergence.source_divergence(read_table(spark, data_dir, "documents"))


def whole_document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each tokenised document lies in as few training sequences of 4096 tokens as possible."""
    return best_fit.pack_best_fit(read_table(spark, data_dir, "documents"), packing.tokenizer_file()).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
