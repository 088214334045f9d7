import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    collect_sorted,
)
from wardtally.llm import language_id
from wardtally.llm.corpus import read_corpus
from wardtally.llm.language_id import (
    WINDOW_BYTES,
    LanguageModel,
    identify_languages,
    train_language_model,
)
from wardtally.llm.queries import language_predictions

# Two synthetic languages that share an alphabet and differ only in letter order.
SYLLABLES = {"ab": "ka lo mi tus", "ba": "ak ol im sut"}


def create_labelled_documents(spark, counts_by_lang):
    rows = [
        (n, generate_text(n, 40, SYLLABLES[lang]), lang)
        for lang, count in counts_by_lang.items()
        for n in range(count)
    ]
    return create_documents_df(spark, rows)


@pytest.fixture(scope="module")
def barely_trained():
    """Return sample windows, their labels, and double-precision weights after two training steps on them."""
    windows = language_id._build_windows(
        [generate_text(seed, 40).encode()[:WINDOW_BYTES] for seed in range(6)]
    )
    labels = np.arange(6) % 3
    weights = language_id._fit(windows, labels, 3, steps=2)
    return (
        windows,
        labels,
        {name: value.astype(float) for name, value in weights.items()},
    )


def reference_forward_pass(weights, window):
    """Compute class probabilities for one window by looping over each filter and position."""
    embeddings = [
        weights["embedding"][byte] for byte in window.ljust(2 * WINDOW_BYTES, b"\0")
    ]
    features = []
    for width, kernel, bias in zip(
        language_id._FILTER_WIDTHS, weights["kernel"].T, weights["filter_bias"]
    ):
        taps = kernel.reshape(-1, len(embeddings[0]))
        max_activation = max(
            sum(embeddings[pos + offset] @ taps[offset] for offset in range(width))
            for pos in range(WINDOW_BYTES)
        )
        features.append(max(max_activation + bias, 0))
    exp_logits = np.exp(features @ weights["output"] + weights["output_bias"])
    return exp_logits / exp_logits.sum()


def test_predictions_match_reference_forward_pass(spark, barely_trained):
    weights = barely_trained[2]
    texts = ["a", "\u00e9t\u00e9 " * 30, "x" * WINDOW_BYTES, generate_text(9, 60)]
    actual = sorted(
        identify_languages(
            create_documents_df(spark, texts), LanguageModel(tuple("abc"), weights)
        ).collect()
    )
    for row, text in zip(actual, map(str.encode, texts)):
        windows = [
            text[start : start + WINDOW_BYTES]
            for start in range(0, len(text), WINDOW_BYTES)
        ]
        probs = sum(
            len(window) * reference_forward_pass(weights, window) for window in windows
        ) / len(text)
        assert (row.lang_pred, row.score) == (
            "abc"[probs.argmax()],
            pytest.approx(probs.max()),
        )


def test_gradients_match_finite_differences(barely_trained):
    windows, labels, weights = barely_trained

    def compute_loss(overrides):
        return -np.mean(
            [
                np.log(
                    reference_forward_pass(weights | overrides, bytes(window))[label]
                )
                for window, label in zip(windows, labels)
            ]
        )

    for name, gradient in language_id._compute_gradients(
        weights, windows, labels
    ).items():
        perturbation = np.random.default_rng(0).normal(0, 1e-7, gradient.shape) * (
            weights[name] != 0
        )
        loss_delta = (
            compute_loss({name: weights[name] + perturbation})
            - compute_loss({name: weights[name] - perturbation})
        ) / 2
        assert (
            loss_delta == pytest.approx((gradient * perturbation).sum(), rel=1e-4)
            and loss_delta != 0
        )


def test_tie_resolves_to_first_language(spark, barely_trained):
    weights = barely_trained[2]
    zero_output_weights = weights | {
        name: np.zeros_like(weights[name]) for name in ("output", "output_bias")
    }
    (row,) = identify_languages(
        create_documents_df(spark, ["words"]),
        LanguageModel(tuple("abc"), zero_output_weights),
    ).collect()
    assert (row.lang_pred, row.score) == ("a", pytest.approx(1 / 3))


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="different values"):
        train_language_model(
            spark.range(language_id.MAX_LANGUAGES + 1).selectExpr(
                "id AS lang", "'words' AS text"
            )
        )


def test_held_out_accuracy_on_sample_corpus(spark, sample):
    rows = (
        language_predictions(spark, sample)
        .join(read_corpus(spark, sample), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.98


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = create_labelled_documents(spark, {"ab": 40, "ba": 40}).filter(
        is_held_out == (F.col("lang") == "ba")
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert {
        row.lang_pred for row in language_predictions(spark, str(tmp_path)).collect()
    } == {"ab"}


def test_capped_sample_includes_minority_language_and_prediction_uses_full_text(spark):
    docs = create_labelled_documents(spark, {"ab": 600, "ba": 12})
    model = train_language_model(docs, max_documents=40, steps=100)
    retrained_model = train_language_model(
        docs.repartition(5), max_documents=40, steps=100
    )
    assert np.allclose(model.weights["kernel"], retrained_model.weights["kernel"])
    mixed_text = (
        generate_text(1, 500, SYLLABLES["ab"])
        + " "
        + generate_text(2, 1500, SYLLABLES["ba"])
    )
    (row,) = identify_languages(
        create_documents_df(spark, [mixed_text]), model
    ).collect()
    assert row.lang_pred == "ba" and 0.7 < row.score < 0.8


def test_edge_case_rows(odd):
    actual = identify_languages(odd, train_language_model(odd, steps=5))
    has_letters_flags = [any(map(str.isalpha, row[1] or "")) for row in EDGE_CASE_ROWS]
    expected = [
        (row[0], *(("en", 1.0) if has_letters else ("und", 0.0)))
        for row, has_letters in zip(EDGE_CASE_ROWS, has_letters_flags)
    ]
    assert collect_sorted(actual) == collect_sorted(expected)


def test_empty_inputs(spark, no_documents):
    model = train_language_model(no_documents)
    assert collect_sorted(
        identify_languages(create_documents_df(spark, ["words"]), model)
    ) == [(0, "und", 0.0)]
    assert identify_languages(no_documents, model).count() == 0
