import pytest

import corpus_pipeline
from tabwright.runtime import materialize
from tests.llm.corpora import create_test_dataframe, read_table_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = ["kept", "ambiguous", "digest", "quality", "id"]
FIRST_INJECTED_ID = 10_000


def test_each_stage_removes_its_injected_documents(spark, tiny_dir):
    rows = read_table_rows(tiny_dir, "documents", *corpus_pipeline.DOCUMENT_COLUMNS)
    clean_ids = {row.doc_id for row in corpus_pipeline.run(spark, tiny_dir).collect()}
    assert len(clean_ids) > len(rows) / 2
    longest_text = max((row[1] for row in rows if row[0] in clean_ids), key=len)
    (benchmark_text,), *_ = read_table_rows(tiny_dir, "benchmark", "text")
    # The low-quality texts and duplicates are synthetic test data.
    injected_texts = {
        "language_id": [None, "", "12 34"],
        "quality": ["the the the the the " * 60],
        "near_dedup": [longest_text, longest_text, f"{longest_text} Thin."],
        "decontamination": [benchmark_text],
    }
    injected_ids = {
        name: doc_id
        for doc_id, name in enumerate(injected_texts, start=FIRST_INJECTED_ID)
    }
    rows += [
        (injected_ids[name], text, None, None, None)
        for name, texts in injected_texts.items()
        for text in texts
    ]
    rows.append((None, " ".join(reversed(longest_text.split())), None, None, None))

    documents, expected_ids = create_test_dataframe(
        spark, rows, SCHEMA, CONFLICTING_COLUMNS
    ), {None, *injected_ids.values()}
    for name, stage in corpus_pipeline.STAGES:
        documents = materialize(stage(spark, documents, tiny_dir))
        expected_ids -= {injected_ids.get(name, 0)}
        remaining_ids = {row.doc_id for row in documents.collect()}
        assert {
            n for n in remaining_ids if n is None or n >= FIRST_INJECTED_ID
        } == expected_ids
        assert clean_ids <= remaining_ids
        assert (
            name == "packing" or documents.columns == corpus_pipeline.DOCUMENT_COLUMNS
        )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_empty_input(spark, tiny_dir, name, stage):
    assert (
        stage(
            spark,
            create_test_dataframe(spark, [], SCHEMA, CONFLICTING_COLUMNS),
            tiny_dir,
        ).count()
        == 0
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_all_null_rows(spark, tiny_dir, name, stage):
    null_df = create_test_dataframe(
        spark, [(None,) * 5] * 2, SCHEMA, CONFLICTING_COLUMNS
    )
    assert stage(spark, null_df, tiny_dir).count() == (0 if name == "quality" else 2)
