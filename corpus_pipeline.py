"""From raw documents to token files for training: five stages, each written before the next."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.language import UNKNOWN, identify_documents
from tessera.llm.mixing import mix_documents
from tessera.llm.near_copies import drop_near_copies
from tessera.llm.overlap import decontaminate
from tessera.llm.store import stored
from tessera.llm.token_files import token_checksums


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; texts that are empty or no language go."""
    return identify_documents(docs).filter(F.col("language") != UNKNOWN).select("doc.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies (five-word shingles, overlap of 80% or more)."""
    return drop_near_copies(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no ten words in a row of any benchmark item."""
    return decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mixture: each document as often as its source's budget asks for."""
    times = F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("copy")
    return mix_documents(docs).filter("copies > 0").select("doc", times).select("doc.*")


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files in the shared folder; returns the place and checksum of each document."""
    return token_checksums(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("languages", keep_languages),
    ("near copies", keep_one_of_each),
    ("benchmark", remove_benchmark),
    ("mixture", mix),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each result in the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "pipeline_" + name.replace(" ", "_"))
    return docs
