"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; ``run`` writes what it
returns to the session's shared folder and hands it to the next. All but the last keep
the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickhaven.llm import contamination, near_duplicates, packing, quality, toxicity
from clickhaven.llm.queries import END_ID, GOOD_FROM, TOXIC_FROM, table, word_tokenizer
from clickhaven.llm.scoring import with_probability
from clickhaven.llm.stored import stored

_SCORE = "probability of the label"


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    model = quality.quality_model(docs, table(spark, sf_dir, "labels"), "doc_id", "text", "quality", F.lit(True))
    return with_probability(docs, "text", model, _SCORE).where(F.col(_SCORE) >= GOOD_FROM).drop(_SCORE)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    model = toxicity.toxicity_model(docs, table(spark, sf_dir, "labels"), "doc_id", "text", "toxic", F.lit(True))
    return with_probability(docs, "text", model, _SCORE).where(F.col(_SCORE) < TOXIC_FROM).drop(_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs, "doc_id", "text")


def cut_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that stand in the benchmark."""
    sought = contamination.phrases(table(spark, sf_dir, "benchmark"), "item_id", "text")
    cut = contamination.without_benchmark(docs, "text", sought)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids and where they go in training sequences."""
    return packing.packed_sequences(docs, "doc_id", "text", word_tokenizer(), END_ID)


STAGES = [
    ("quality classifier", keep_good),
    ("toxicity", drop_toxic),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", cut_benchmark),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
