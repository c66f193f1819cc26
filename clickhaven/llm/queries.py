"""The operators of this subpackage, applied to a folder of tables.

Each function takes the session and a folder that holds documents, embeddings, pages,
benchmark, labels and conversations as ``<name>.parquet``, and returns a DataFrame over
the whole table. Tokenizer files come from the folder in $TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickhaven import storage
from clickhaven.llm import chats, contamination, infill, languages, near_duplicates, negatives, packing, quality, section_tokens, token_files, toxicity, urls, vectors
from clickhaven.llm.scoring import with_probability

TOXIC_FROM = 0.7
GOOD_FROM = 0.3
END_ID = 2
SECTION_CHARACTERS = 2_000
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _fold(folds: int) -> Column:
    """The document's fold, from its id alone; documents without an id are in none."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds, F.lit(-1))


def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two of three folds of the labels."""
    docs, held_out = table(spark, tables_dir, "documents").select("doc_id", "text"), _fold(3) == 1
    model = toxicity.toxicity_model(docs, table(spark, tables_dir, "labels"), "doc_id", "text", "toxic", ~held_out)
    found = with_probability(docs, "text", model, "score", keep_text=False)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from four of five folds of the labels."""
    docs, held_out = table(spark, tables_dir, "documents").select("doc_id", "text"), _fold(5) == 0
    model = quality.quality_model(docs, table(spark, tables_dir, "labels"), "doc_id", "text", "quality", ~held_out)
    found = with_probability(docs, "text", model, "score", keep_text=False)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return vectors.nearest_vectors(table(spark, tables_dir, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 100 == 0)


def repaired_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation's turns in a legal order of roles, rendered."""
    return chats.repaired_chats(table(spark, tables_dir, "conversations"), "conv_id", "turn", "role", "text")


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    sought = contamination.phrases(table(spark, tables_dir, "benchmark"), "item_id", "text")
    found = contamination.benchmark_hits(table(spark, tables_dir, "documents"), "doc_id", "text", sought)
    digest = F.sha2(F.array_join("items", ","), 256)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans"
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return near_duplicates.near_duplicate_groups(table(spark, tables_dir, "documents"), "doc_id", "text").select("doc_id", "n_shingles", "component_id")


def token_file_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place and checksum in the corpus's token files, read back from them."""
    path = f"{storage.new_run_dir(spark, 'token-files')}/files"
    token_files.write_token_files(table(spark, tables_dir, "documents"), "doc_id", "text", word_tokenizer(), END_ID, path)
    return token_files.read_token_files(spark, path).withColumnRenamed("id", "doc_id")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token ids and where they go in training sequences of several lengths."""
    return packing.packed_sequences(table(spark, tables_dir, "documents"), "doc_id", "text", word_tokenizer(), END_ID)


def section_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and of each of its sections of 2,000 characters."""
    sections = section_tokens.windows(F.col("text"), SECTION_CHARACTERS)
    return section_tokens.section_token_counts(table(spark, tables_dir, "documents"), "doc_id", "text", sections, word_tokenizer())


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by given rules and by those mined from labels: toxic and poor documents are to be blocked."""
    bad = (F.col("toxic") == 1) | (F.col("quality") == 0)
    labels = table(spark, tables_dir, "labels").select(F.col("doc_id").alias("number"), F.when(bad, "block").otherwise("allow").alias("verdict"))
    return urls.url_verdicts(table(spark, tables_dir, "pages"), "page_id", "url", URL_RULES, labels)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four of five folds, and where in it which language is used."""
    docs, held_out = table(spark, tables_dir, "documents"), _fold(5) == 0
    field = languages.language_field(docs, "doc_id", "text", "lang", ~held_out)
    found = languages.text_languages(docs, "doc_id", "text", field)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score", "runs")


def infill_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, by its digest, and that of the text rebuilt from it."""
    made = infill.infill_examples(table(spark, tables_dir, "documents"), "doc_id", "text")
    back = infill.restored(F.col("example"), F.col("form"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("example", 256).alias("output_sha256"), F.sha2(back, 256).alias("restored_sha256")
    )


def hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector. The label of every seventh is moved on by one first, so that close vectors differ in label."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return negatives.hard_negatives(table(spark, tables_dir, "embeddings"), "vec_id", "embedding", moved, F.col("vec_id") % 100 == 0)
