"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last return the columns of the documents table unchanged and drop any other column. Nulls in
non-text columns never cause a row to be dropped, and empty input produces empty output. ``run``
writes each stage's output to shared storage as Parquet, so losing an executor never triggers
recomputation of an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.decontamination import drop_contaminated
from tabwright.llm.language import fit_language_model, identify_languages
from tabwright.llm.near_dedup import drop_near_duplicates
from tabwright.llm.packing import pack_examples, build_packing_manifest
from tabwright.llm.quality import fit_quality_model, score_quality
from tabwright.llm.queries import PACKING_END_ID, PACKING_TOKENIZER
from tabwright.llm.settings import set_default_arrow_batch_size
from tabwright.llm.tokenizer import TextEncoder, tokenizer_path
from tabwright.sources.tables import table_path, write_table
from tabwright.storage import run_folder

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters or is ambiguous between two languages.

    The language model is trained on the ``lang`` labels. If no row is labelled, all rows are kept.
    """
    docs = _prepare_documents(docs)
    model = fit_language_model(docs)
    if not model.languages:
        return docs
    return (
        identify_languages(docs, model)
        .filter(~F.col("ambiguous"))
        .select(DOCUMENT_COLUMNS)
    )


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or blank texts and those rejected by a quality model trained on the corpus."""
    docs = _prepare_documents(docs)
    return (
        score_quality(docs, fit_quality_model(docs))
        .filter("kept")
        .select(DOCUMENT_COLUMNS)
    )


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each group. Blank texts are all kept."""
    return drop_near_duplicates(_prepare_documents(docs))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where at least 5% of words overlap the benchmark. Blank texts are kept."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    return drop_contaminated(_prepare_documents(docs), benchmark)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    encoder = TextEncoder(spark, tokenizer_path(PACKING_TOKENIZER))
    return build_packing_manifest(
        pack_examples(_prepare_documents(docs), encoder, PACKING_END_ID)
    )


STAGES = [
    ("language_id", keep_identified),
    ("quality", keep_good),
    ("near_dedup", keep_distinct),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``."""
    output_dir = run_folder(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


def _prepare_documents(docs: DataFrame) -> DataFrame:
    """Set the default Arrow batch size for long texts and select the document columns."""
    set_default_arrow_batch_size(docs.sparkSession)
    return docs.select(DOCUMENT_COLUMNS)
