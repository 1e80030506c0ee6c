"""The operators applied to a folder of Parquet tables, each as a function of (session, folder).

``documents`` has ``doc_id, text, lang, source``; ``labels`` has ``doc_id,
quality, toxic``; ``embeddings`` has ``vec_id, embedding``; ``benchmark`` has
``item_id, text``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm import fingerprints, licences, long_matches, merge_tokens, mixing, near_duplicates, neighbours, phrases, quality, ranked_search, segmentation, toxicity
from kiln.llm.labels import fold
from kiln.session import checkpoint_dir

#: From this score on a document counts as toxic, or as good.
SURE = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    checkpoint_dir(spark)  # the operators cut their lineage there
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _judged(scored: DataFrame, score: str, held_out: Column) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), F.col(score).alias("score"), (F.col(score) >= SURE).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic; trained on two thirds of the labels."""
    docs = _table(spark, folder, "documents")
    model = toxicity.fit_toxicity(docs, _table(spark, folder, "labels"), folds=3, held_out=1)
    return _judged(toxicity.score_toxicity(docs, model, keep=["doc_id"]), "toxicity", fold(F.col("doc_id"), 3) == 1)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality; trained on three quarters of the labels."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = quality.fit_quality(docs, _table(spark, folder, "labels"), folds=4, held_out=2)
    return _judged(quality.score_quality(docs, model), "quality_score", fold(F.col("doc_id"), 4) == 2)


def documents_without_repeated_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 20 words that occurred before."""
    cut = phrases.remove_repeated_phrases(_table(spark, folder, "documents"), window=20)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def sampled_segmentations(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Two different random segmentations of each document, with the hash of the text they decode to; the vocabulary is by default the one in ``TOKENIZER_DIR``."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return segmentation.encode_with_hash(_table(spark, folder, "documents"), path, k=2, keep=["doc_id"])


def documents_without_long_matches(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that also occur elsewhere."""
    cut = long_matches.remove_long_matches(_table(spark, folder, "documents").select("doc_id", "text"), length=200)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix takes from each document when sources weigh 1, 2, 3, repeating."""
    taken, _ = mixing.plan_mix(_table(spark, folder, "documents"))
    return taken.select("doc_id", "size", "source_size", "target", "taken")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every 20th vector."""
    return neighbours.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that links of 85% common 3-word shingles connect."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"), shingle_words=3, similarity=0.85)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of documents and of edited copies, and how alike they are."""
    return fingerprints.compare_with_edits(_table(spark, folder, "documents"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every paragraph with confirmed licence notices, once for each licence family."""
    docs = _table(spark, folder, "documents")
    return licences.find_licences(docs, licences.fit_licences(docs)).where("confirmed").drop("confirmed")


def merged_tokens(spark: SparkSession, folder: str, vocabulary_path: str | None = None) -> DataFrame:
    """The byte-pair tokens of each document and the text they decode to, as hashes; the vocabulary is by default the one in ``TOKENIZER_DIR``."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = merge_tokens.encode_texts(_table(spark, folder, "documents"), path, keep=["doc_id"], decoded=True)
    spaced = F.translate(F.to_json("ids"), ",[]", " ")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(spaced, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that fit each benchmark item best by their words."""
    return ranked_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), k=50)
