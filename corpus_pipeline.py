"""Prepares a text corpus for training, stage by stage.

``run(spark, folder)`` reads ``documents`` and ``labels`` from a folder of
Parquet tables.  Each stage's result is stored in the cluster's shared work
folder before the next stage reads it, so a lost executor costs one stage's
tasks at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.long_matches import remove_long_matches
from kiln.llm.mixing import mix_documents
from kiln.llm.near_duplicates import drop_near_duplicates
from kiln.llm.quality import fit_quality, score_quality
from kiln.llm.segmentation import encode_with_hash
from kiln.session import work_dir


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality classifier finds more likely bad than good."""
    model = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_quality(docs, model).where("quality_score >= 0.5").select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates (80% common 5-word shingles)."""
    return drop_near_duplicates(docs)


def without_long_matches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts out strings of 200 bytes that also occur elsewhere; a character cut in two goes."""
    cut = remove_long_matches(docs)
    text = F.when(F.col("n_removed") > 0, F.try_validate_utf8(F.col("kept").cast("string"))).otherwise(F.col("kept").cast("string"))
    cut = cut.withColumn("text", F.coalesce(text, F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "�", "")))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Brings the sources to their target weights."""
    return mix_documents(docs)


def segmented(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Two different random segmentations of each document into vocabulary pieces, with the hash of the text they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_with_hash(docs, path, k=2, keep=["doc_id", "source"])


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", one_of_each_group),
    ("long matches", without_long_matches),
    ("source mix", mixed_sources),
    ("segmentation", segmented),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    work = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
