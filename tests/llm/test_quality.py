import numpy as np

from tabwright.llm import queries
from tabwright.llm.labellers import fit_label_model
from tabwright.llm.quality import fit_quality_model, score_quality
from tests.llm.corpora import create_test_dataframe, read_table_rows


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.75, 0.6, 0.55])
    labels = np.where(rng.random(50_000) < 0.7, 1, -1)
    votes = np.where(rng.random((50_000, 5)) < accuracies, 1, -1) * labels[:, None]
    votes *= rng.random(votes.shape) < [0.5, 0.8, 0.9, 1.0, 1.0]
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    np.testing.assert_allclose(model.accuracies, accuracies, atol=0.02)
    model_accuracy = np.mean((model.posterior(votes) > 0.5) == (labels > 0))
    assert model_accuracy > np.mean((votes.sum(axis=1) >= 0) == (labels > 0)) + 0.03


def test_quality_scores_agree_with_held_out_labels(spark, data_dir):
    kept_by_id = dict(
        queries.quality_scores(spark, data_dir).select("doc_id", "kept").collect()
    )
    labels = read_table_rows(data_dir, "labels", "doc_id", "quality")
    assert np.mean([kept_by_id[doc_id] for doc_id, is_good in labels if is_good]) > 0.99
    assert (
        np.mean([kept_by_id[doc_id] for doc_id, is_good in labels if not is_good]) < 0.1
    )


def test_model_fit_on_bounded_sample_scores_edge_case_texts(spark, data_dir):
    rows = read_table_rows(data_dir, "documents", "doc_id", "text")
    good_ids = {
        doc_id
        for doc_id, is_good in read_table_rows(data_dir, "labels", "doc_id", "quality")
        if is_good
    }
    long_text = "\n".join({text for doc_id, text in rows if doc_id in good_ids})
    # The low-quality texts are synthetic test data.
    edge_cases = [
        (-1, None),
        (-2, ""),
        (-3, " \n"),
        (-4, "buy " * 500),
        (None, long_text),
        (None, long_text),
    ]
    documents = create_test_dataframe(
        spark, rows + edge_cases, clashing=["quality", "kept", "result", "votes"]
    )
    scored = score_quality(
        documents, fit_quality_model(documents, sample_rows=400)
    ).collect()
    assert len(scored) == len(rows + edge_cases) and {row.result for row in scored} == {
        "extra"
    }
    scores_by_id = {row.doc_id: (round(row.quality), row.kept) for row in scored}
    assert [scores_by_id[n] for n in (-1, -2, -3, -4, None)] == [(0, False)] * 4 + [
        (1, True)
    ]


def test_keeps_all_documents_in_clean_corpus(spark, data_dir):
    good_ids = {
        doc_id
        for doc_id, is_good in read_table_rows(data_dir, "labels", "doc_id", "quality")
        if is_good
    }
    rows = [
        row
        for row in read_table_rows(data_dir, "documents", "doc_id", "text")
        if row[0] in good_ids
    ]
    documents = create_test_dataframe(spark, rows)
    assert score_quality(documents, fit_quality_model(documents)).filter(
        "kept"
    ).count() == len(rows)


def test_empty_training_set_gives_neutral_score(spark):
    model = fit_quality_model(create_test_dataframe(spark, []))
    assert score_quality(create_test_dataframe(spark, []), model).count() == 0
    assert (
        score_quality(create_test_dataframe(spark, [(1, "words")]), model)
        .first()
        .quality
        == 0.5
    )
