import random
import zlib

import numpy as np
import pytest

from tabwright.llm import queries
from tabwright.llm.language import (
    decode,
    design_codewords,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpora import create_test_dataframe, read_table_rows

LABELLED_DOCUMENT_SCHEMA = "doc_id long, text string, lang string"


def generate_language_text(language, seed, num_words=40):
    """Generate text in a synthetic language defined by a random subset of syllables."""
    all_syllables = [a + b for a in "bdfgklmnprstж" for b in "aeiouéя"]
    syllables = random.Random(language).sample(all_syllables, 25)
    rng = random.Random(f"{language}{seed}")
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


@pytest.mark.parametrize("languages", [4, 6, 7, 40])
def test_decode_corrects_single_bit_error(languages):
    codewords = design_codewords(languages)
    margins = 3 * codewords
    margins[np.arange(languages), np.arange(languages) % codewords.shape[1]] *= -1
    scores = decode(margins, codewords, np.ones(codewords.shape))
    assert scores.argmax(axis=1).tolist() == list(range(languages))


def test_learns_many_languages_from_bounded_sample(spark):
    languages = [f"l{i}" for i in range(12)]
    train_rows = [
        (n, generate_language_text(lang, n), lang)
        for lang in languages
        for n in range(3 if lang == "l0" else 200)
    ]
    model = fit_language_model(
        create_test_dataframe(spark, train_rows, LABELLED_DOCUMENT_SCHEMA),
        sample_bytes=10_000,
    )
    test_rows = [
        (n, generate_language_text(lang, -n, 15), lang)
        for lang in languages
        for n in range(1, 30)
    ]
    predictions = identify_languages(
        create_test_dataframe(spark, test_rows, LABELLED_DOCUMENT_SCHEMA), model
    ).collect()
    assert (
        np.mean(
            [row.lang_pred == row.lang and not row.ambiguous for row in predictions]
        )
        > 0.97
    )


def test_identify_languages_handles_edge_case_texts(spark):
    rows = [
        (n, generate_language_text(lang, n), lang) for lang in "ab" for n in range(30)
    ]
    rows += [
        (n, generate_language_text("twin", n), lang) for lang in "yz" for n in range(30)
    ]
    edge_cases = [
        None,
        "",
        " 12 !? 😀",
        generate_language_text("a", "long", 50_000),
        generate_language_text("b", 0).upper(),
    ]
    rows += [(100 + n, text, None) for n, text in enumerate(edge_cases)] + [
        (None, None, "c")
    ] * 2
    documents = create_test_dataframe(
        spark, rows, LABELLED_DOCUMENT_SCHEMA, ["score", "result", "label"]
    )
    model = fit_language_model(documents)
    assert model.languages == ["a", "b", "y", "z"]
    predictions = identify_languages(documents, model).collect()
    assert len(predictions) == len(rows) and {row.result for row in predictions} == {
        "extra"
    }
    predictions_by_id = {
        row.doc_id: (row.lang_pred, round(row.score), row.ambiguous)
        for row in predictions
    }
    assert [predictions_by_id[n] for n in (None, 100, 101, 102)] == [
        ("und", 0, True)
    ] * 4
    assert [predictions_by_id[103], predictions_by_id[104]] == [
        ("a", 1, False),
        ("b", 1, False),
    ]
    assert all(row.ambiguous for row in predictions if row.lang in ("y", "z"))


@pytest.mark.parametrize(
    "rows, answer", [([], ("und", 0.0)), ([(1, "ab", "a")], ("a", 1.0))]
)
def test_handles_fewer_than_two_languages(spark, rows, answer):
    model = fit_language_model(
        create_test_dataframe(spark, rows, LABELLED_DOCUMENT_SCHEMA)
    )
    predictions = identify_languages(
        create_test_dataframe(spark, [(1, "words")]), model
    )
    assert tuple(predictions.select("lang_pred", "score").first()) == answer
    assert identify_languages(create_test_dataframe(spark, []), model).count() == 0


def test_held_out_accuracy_on_sample_corpus(spark, data_dir):
    labels = dict(read_table_rows(data_dir, "documents", "doc_id", "lang"))
    predictions = queries.predicted_languages(spark, data_dir).collect()
    assert len(predictions) == len(labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.97
    )
