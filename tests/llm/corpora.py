"""Small synthetic corpora and reference implementations for the LLM tests."""

import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabwright.llm.tokenizer import tokenizer_path
from tabwright.runtime import create_local_dataframe
from tabwright.sources.tables import table_path

DOCUMENT_SCHEMA = "doc_id long, text string"


def generate_text(seed, num_words, vocab_size=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def make_edge_case_documents():
    """Return null, empty, blank and very long texts, null and duplicate ids, and duplicate rows."""
    return [
        (900, None),
        (901, ""),
        (902, " \n\t "),
        (903, "Ça va? 漢字 😀 é <|endoftext|>"),
        (904, generate_text("long", 30_000)),
        (905, generate_text("twice", 40)),
        (905, generate_text("twice", 40)),
        (905, generate_text("same id", 40)),
        (None, generate_text("no id", 40)),
        (None, None),
    ]


def create_test_dataframe(
    spark, rows, schema=DOCUMENT_SCHEMA, clashing=(), num_partitions=3
):
    """Create a repartitioned DataFrame with extra ``clashing`` columns to test name collisions."""
    extra_cols = {name: F.lit("extra") for name in (*clashing, "odd.name")}
    return (
        create_local_dataframe(spark, rows, schema)
        .repartition(num_partitions)
        .withColumns(extra_cols)
    )


def read_table_rows(data_dir, table_name, *columns):
    table = pq.read_table(table_path(data_dir, table_name), columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def load_reference_encoder(tokenizer_name):
    """Return a function that encodes one full text directly with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def reference_connected_components(nodes, edges):
    """Compute connected components by propagating the minimum label until convergence."""
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
