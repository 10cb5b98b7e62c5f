"""Exact de-duplication by progressive refinement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.store import stored

#: Characters of a text that the second step hashes.
PREFIX = 256


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", all_digests: bool = False) -> DataFrame:
    """Groups of texts that are equal up to the length of white space.

    Texts are grouped by length, then by a hash of their first characters, and only texts
    that still share both are hashed in full. Returns ``id_col``, ``keep_id`` (the smallest
    id of the group), ``group_size``, ``kept`` and ``text_sha256`` per row of ``docs``. The
    digest is null for texts told apart earlier unless ``all_digests`` is set.

    A null text counts as empty, and empty texts are copies of each other. Rows repeated
    with their id count in ``group_size`` and share ``kept``. Ids that are null are never
    the smallest, unless all of a group are. Other columns are ignored. Copies of one text
    are counted before they are shuffled, so a very frequent text is no hot key.
    """
    text = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    rows = rows.select("id", "text", F.length("text").alias("n"), F.xxhash64(F.substring("text", 1, PREFIX)).alias("head"))
    counts = stored(rows.groupBy("n", "head").agg(F.count("*").alias("rows")), "prefix_counts")
    lengths = counts.groupBy("n").agg(F.sum("rows").alias("rows")).filter("rows > 1")
    open_keys = counts.filter("rows > 1").join(lengths, "n", "left_semi").select("n", "head", F.lit(True).alias("open"))
    digest = F.sha2("text", 256)
    hashed = stored(rows.join(open_keys, ["n", "head"], "left").select(
        "id", F.coalesce("open", F.lit(False)).alias("open"),
        (digest if all_digests else F.when(F.col("open"), digest)).alias("sha")), "digests")
    groups = (hashed.filter("open").groupBy("sha").agg(F.min("id").alias("keep"), F.count("*").alias("size"))
              .filter("size > 1"))
    return hashed.join(groups, "sha", "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("size").isNull(), F.col("id")).otherwise(F.col("keep")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("size").isNull() | F.col("id").eqNullSafe(F.col("keep"))).alias("kept"),
        F.col("sha").alias("text_sha256"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents, with the digest of every normalised text."""
    return exact_copies(spark.read.parquet(f"{data_dir}/documents.parquet"), all_digests=True)


DOCUMENT_COPIES_SQL = r"""
WITH t AS (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS norm FROM documents),
g AS (SELECT norm, min(doc_id) AS keep_id, count(*) AS group_size FROM t GROUP BY norm)
SELECT doc_id, keep_id, group_size, doc_id IS NOT DISTINCT FROM keep_id AS kept, sha256(norm) AS text_sha256
FROM t JOIN g USING (norm)
"""
