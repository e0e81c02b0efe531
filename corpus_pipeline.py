"""From raw documents to packed training sequences.

Five stages, each an operator of ``candela.llm`` over all documents that the stage
before it kept. Every stage's result is stored, so a run can be inspected stage by
stage and a failure repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm import line_dedup, mixing, ngram_join, packing, quality
from candela.llm.queries import grades
from candela.llm.tables import read_table, stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are probably toxic or poor, judged by a model of the labelled ones."""
    graded = quality.grade_documents(docs, quality.train_grader(docs, grades(spark, sf_dir)))
    good = F.get("grade_chances", F.lit(1)) >= 0.5
    return graded.where(F.coalesce(good, F.lit(True))).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take blocks of three or more lines out where they occur again; drop documents that lose every line."""
    left = line_dedup.dedup_lines(docs).where("n_removed_lines = 0 or n_removed_lines < n_lines")
    return left.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near-duplicates.

    Documents are told apart by id and text together, so ids may repeat or be null; of equal rows one stays.
    """
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = ngram_join.join_ngrams(keyed, id_col="_row").where("n_shingles > 0").groupBy(
        F.col("doc_id").alias("_row"), "component_id").agg(F.count(F.lit(1)).alias("n"))
    rows = stored(groups.join(keyed.select("_row", "doc_id").distinct(), "_row"), "rows")
    first = rows.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first"))
    marked = stored(rows.join(first, "component_id").withColumn("stays", F.col("_row") == F.col("first._row")).where(
        "n > 1 or not stays").select("_row", "stays"), "marked")
    repeated = keyed.join(marked.where("stays"), "_row", "left_semi").dropDuplicates(["_row"])
    return keyed.join(marked, "_row", "left_anti").unionByName(repeated).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents, some of them twice, so that sources meet their target weights."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the mix and place it in sequences of 4096 tokens."""
    return packing.pack(docs, packing.tokenizer_file())


STAGES = [
    ("quality", keep_good),
    ("lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
