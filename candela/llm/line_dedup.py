"""Line deduplication by overlapping windows of three lines.

A single repeated line is often harmless (a heading, a signature); three in a row
are a copied block. Every run of three consecutive lines is hashed, runs seen more
than once in the corpus are found by counting hashes, and every occurrence after
the first gives up its lines. Occurrences that overlap cover their lines together.
Only hashes and positions are shuffled until the affected texts are rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.tables import stored

WINDOW_LINES = 3


def repeated_lines(docs: DataFrame, lines: int = WINDOW_LINES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per affected text (``key``): the positions of lines in a window that also occurs earlier.

    Earlier means a smaller id (null last), or the same text further up.
    """
    text = F.split(text_col, "\n")
    rows = docs.where(F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("key"), text.alias("lines")
    ).where(F.size("lines") >= lines)
    window = F.transform(
        F.sequence(F.lit(1), F.size("lines") - (lines - 1)),
        lambda k: F.struct(*(F.xxhash64(F.lit(seed), *[F.element_at("lines", k + j) for j in range(lines)]).alias(name)
                             for seed, name in ((1, "a"), (2, "b")))))
    windows = rows.select(F.struct(F.col("id").isNull().alias("unnumbered"), "id", "key").alias("row"),
                          F.posexplode(window).alias("at", "window"))
    place = F.struct("row", "at")
    first = stored(windows.groupBy("window").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                   .where("first != last").drop("last"), "repeated-windows")
    later = windows.join(first, "window").where(place > F.col("first"))
    covered = F.sequence(F.col("at"), F.col("at") + (lines - 1))
    return later.select(F.col("row.key").alias("key"), F.explode(covered).alias("line")).groupBy("key").agg(
        F.collect_set("line").alias("repeated"))


def dedup_lines(docs: DataFrame, lines: int = WINDOW_LINES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with later occurrences of repeated windows of ``lines`` lines taken out of the text.

    All columns stay; n_lines and n_removed_lines are added, in place of columns of these names. Lines are separated by
    a line feed. A text with fewer lines than a window, and a null text (which stays
    null), is left as it is; one whose every line is repeated becomes empty. Rows
    equal in both id and text count as one, so they keep the same lines.
    """
    covered = repeated_lines(docs, lines, id_col, text_col).select(F.struct("key", "repeated").alias("_covered"))
    joined = docs.join(covered, F.xxhash64(id_col, text_col) == F.col("_covered.key"), "left")
    split = F.split(text_col, "\n")
    found = F.coalesce(F.col("_covered.repeated"), F.array().cast("array<int>"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), found)
    rebuilt = F.array_join(F.transform(kept, lambda k: F.get("_lines", k)), "\n")
    return (joined.withColumn("_lines", split)
            .withColumn(text_col, F.when(F.size(found) > 0, rebuilt).otherwise(F.col(text_col)))
            .withColumn("n_lines", F.coalesce(F.size("_lines"), F.lit(0)))
            .withColumn("n_removed_lines", F.size(found)).drop("_lines", "_covered"))
