"""Queries that run the corpus operators with production settings on tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.decontamination import find_contamination
from tabwright.llm.embedding_dedup import find_similar_vectors
from tabwright.llm.extraction import extract_main_text, infer_wrappers
from tabwright.llm.language import fit_language_model, identify_languages
from tabwright.llm.near_dedup import JaccardLSHConfig, find_near_duplicates
from tabwright.llm.packing import pack_examples, build_packing_manifest
from tabwright.llm.quality import fit_quality_model, score_quality
from tabwright.llm.sharding import assign_shards
from tabwright.llm.texts import digest
from tabwright.llm.token_store import read_tokens, write_tokens
from tabwright.llm.tokenizer import TextEncoder, tokenizer_path
from tabwright.sources.tables import table_path
from tabwright.storage import run_folder

SHARDS = 8
NEAR_DUPLICATE_CONFIG = JaccardLSHConfig(words=3, similarity=0.85)
STORE_TOKENIZER = "word_bpe_49k.json"
STORE_END_ID = 2
PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 0


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination, with a count and hash of the matched items."""
    contamination_df = find_contamination(
        _read_table(spark, data_dir, "documents"),
        _read_table(spark, data_dir, "benchmark"),
    )
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count within its label, and its duplicate group."""
    return find_similar_vectors(_read_table(spark, data_dir, "embeddings"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to a token store, read it back, and summarise each document."""
    store_dir = run_folder(spark, "tokens")
    encoder = TextEncoder(spark, tokenizer_path(STORE_TOKENIZER))
    write_tokens(
        _read_table(spark, data_dir, "documents"), store_dir, encoder, STORE_END_ID
    )
    tokens_df = read_tokens(spark, store_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes and co-locating identical texts."""
    text = F.coalesce("text", F.lit(""))
    sizes_df = _read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        digest(text).alias("group"),
    )
    return assign_shards(sizes_df, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a weakly supervised model trained on the corpus."""
    documents = _read_table(spark, data_dir, "documents")
    return score_quality(documents, fit_quality_model(documents)).select(
        "doc_id", "quality", "kept"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into training sequences and return the position of each document piece."""
    encoder = TextEncoder(spark, tokenizer_path(PACKING_TOKENIZER))
    sequences = pack_examples(
        _read_table(spark, data_dir, "documents"), encoder, PACKING_END_ID
    )
    return build_packing_manifest(sequences).drop("token_ids")


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the near-duplicate group of each document."""
    return find_near_duplicates(
        _read_table(spark, data_dir, "documents"), NEAR_DUPLICATE_CONFIG
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a deterministic 25% for evaluation."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    documents = _read_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~F.col("held_out")))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing template boilerplate."""
    pages = _read_table(spark, data_dir, "pages")
    texts = extract_main_text(pages, infer_wrappers(pages))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))
