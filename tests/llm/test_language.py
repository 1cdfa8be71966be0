"""Test byte-level CNN gradients and language identification on unseen text."""

from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_documents,
    generate_random_text,
    count_by_columns,
)
from tillworks.llm.byte_cnn import ByteCnn, train_byte_cnn
from tillworks.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
)

# Alphabets of the synthetic test languages.
LETTERS = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "αβγδεabc"}


@pytest.fixture(scope="module")
def labelled(spark):
    languages = [*LETTERS] * 20
    rows = [
        (i, generate_random_text(i, 80, LETTERS[lang]), lang)
        for i, lang in enumerate(languages)
    ]
    return create_documents_df(
        spark, [*rows, (90, "qqq", None), (91, None, "dd"), (92, "42", "ee")], "lang"
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, steps=80)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    windows = rng.integers(200, size=(6, 12), dtype=np.uint8)
    labels = np.arange(6) % 3
    trained = train_byte_cnn(windows, labels, filters_per_width=2, steps=3)
    network = ByteCnn(
        **{name: w.astype(np.float64) for name, w in vars(trained).items()}
    )

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(6), labels]).mean()

    for name, gradient in network.gradients(windows, labels).items():
        weights = getattr(network, name)
        baseline_loss = compute_loss()
        step = 1e-4 * gradient / np.linalg.norm(gradient)
        weights += step
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * step).sum(), rel=0.05
        ), name
        weights -= step


def test_prediction_uses_full_text_of_long_document(spark, model):
    mixed_text = f"{generate_random_text(1, 3000, LETTERS['aa'])} {generate_random_text(2, 7000, LETTERS['bb'])}"
    rows = list(
        enumerate(
            [
                mixed_text,
                *(
                    generate_random_text(99, 20, alphabet)
                    for alphabet in LETTERS.values()
                ),
            ]
        )
    )
    predictions = (
        identify_languages(create_documents_df(spark, rows), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in predictions] == ["bb", *LETTERS]
    assert predictions[0].score == pytest.approx(0.7, abs=0.03)


def test_training_skips_unusable_rows_and_is_partition_independent(labelled, model):
    retrained = train_language_model(labelled.repartition(4), steps=80)
    assert retrained.languages == model.languages == tuple(LETTERS)
    assert np.array_equal(retrained.network.kernel, model.network.kernel)


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = make_edge_case_documents()
    predictions = identify_languages(create_documents_df(spark, rows), model).collect()
    expected = Counter((i, not any(map(str.isalpha, text or ""))) for i, text in rows)
    assert (
        Counter((row.doc_id, row.lang_pred == "und") for row in predictions) == expected
    )
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0 < row.score <= 1
        for row in predictions
    )


def test_filter_drops_mixed_and_unselected_languages(spark, model):
    texts = [generate_random_text(7, 300, alphabet) for alphabet in LETTERS.values()]
    docs = create_documents_df(
        spark, list(enumerate([*texts, " ".join(texts), "12 34", None]))
    )
    assert count_by_columns(filter_by_language(docs, model), "doc_id") == Counter(
        [(0,), (1,), (2,)]
    )
    filtered_df = filter_by_language(docs, model, languages=["bb"])
    assert filtered_df.columns == docs.columns and count_by_columns(
        filtered_df, "doc_id"
    ) == {(1,): 1}


def test_unlabelled_corpus_is_undetermined_and_keeps_texts_with_letters(spark):
    docs = create_documents_df(spark, [(1, "some words", None), (2, "3", None)], "lang")
    model = train_language_model(docs)
    assert count_by_columns(identify_languages(docs, model), "lang_pred", "score") == {
        ("und", 0.0): 2
    }
    assert count_by_columns(filter_by_language(docs, model), "doc_id") == {(1,): 1}
