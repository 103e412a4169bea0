"""Tests for language identification and toxicity accuracy on held-out text. All words and insults are synthetic."""

import random
from collections import Counter
from dataclasses import replace
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from closebook.llm.factorization import Machine
from closebook.llm.language_id import (
    LanguageModel,
    drop_unidentified,
    identify_languages,
    train_language_model,
)
from closebook.llm.samples import SampleLimits, draw_sample, text_sample_key
from closebook.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from tests.llm.support import (
    SYLLABLES,
    to_multiset,
    collect_sorted_by_id,
    documents,
    generate_text,
    table,
    with_colliding_columns,
)

LABELLED_TEXT_SCHEMA = "lang string, text string"
LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def language_model(spark):
    rows = [
        (language, generate_text(60, seed, language))
        for language in SYLLABLES
        for seed in range(80)
    ]
    edge_case_rows = [
        (None, generate_text(50)),
        ("xx", None),
        ("xx", "123 !!"),
        rows[0],
    ]
    return train_language_model(
        table(spark, rows + edge_case_rows, LABELLED_TEXT_SCHEMA), steps=6000
    )


@pytest.fixture(scope="module")
def corpus(data_dir):
    rows = pq.read_table(
        data_dir / "sf0.1" / "documents.parquet", columns=["lang", "text"]
    ).to_pylist()
    return [(row["lang"], row["text"].encode()) for row in rows]


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    rows = [("en", generate_text(20, seed)) for seed in range(600)] + [
        ("de", generate_text(20, seed, "de")) for seed in range(60)
    ]
    rows += [("en", "one copy")] * 400 + [("fr", "rare"), (None, "unlabelled")]
    docs_df = table(spark, rows, "label string, text string")

    def sample_texts(df, limits):
        return draw_sample(
            df, "text", df.select("label", text_sample_key("text")), limits
        )

    sample = sample_texts(docs_df, SampleLimits(texts=80))
    label_counts = Counter(label for label, _ in sample)
    assert (
        len(set(sample)) == 80
        and label_counts["fr"] == 1
        and 25 < label_counts["de"] < 55
    )
    assert sample_texts(docs_df.repartition(5), SampleLimits(texts=80)) == sample
    assert (
        1800
        < sum(
            len(text)
            for _, text in sample_texts(docs_df, SampleLimits(total_bytes=2000))
        )
        <= 2000
    )


def test_identifies_language_of_unseen_texts(language_model):
    assert language_model.languages == ("de", "en", "fr")
    for language in SYLLABLES:
        predictions = [
            language_model.predict(generate_text(15, seed, language).encode())
            for seed in range(1000, 1100)
        ]
        assert {(predicted, rejected) for predicted, _, rejected in predictions} == {
            (language, False)
        }


def test_prediction_matches_softmax_of_mean_subword_embedding(language_model):
    model = language_model
    text = f"{generate_text(2, 7, 'de').upper()}, 42 {generate_text(2, 7)}!"
    words = [
        f" {word} "
        for word in text.lower().replace(", 42", "").removesuffix("!").split()
    ]
    subwords = [
        word[i : i + size]
        for word in words
        for size in range(1, 5)
        for i in range(len(word) - size + 1)
    ]
    buckets = [
        sum(
            ord(char) * 0x9E3779B1**power
            for power, char in enumerate(reversed(subword), 1)
        )
        % 2**32
        >> 15
        for subword in subwords
        if subword != " "
    ]
    logits = (
        np.mean([model.embeddings[bucket] for bucket in buckets], axis=0)
        @ model.weights
        + model.bias
    )
    exp_logits = np.exp(
        logits * model.sharpness * (len(buckets) / 1000) ** model.length_power
    )
    best_index = exp_logits[:-1].argmax()
    score = (
        exp_logits[best_index]
        / exp_logits.sum()
        * model.familiarity.chance(best_index, [np.array(buckets)])
    )
    assert model.predict(text.encode())[:2] == (
        model.languages[best_index],
        pytest.approx(score, rel=1e-4),
    )


def test_language_ties_are_broken_alphabetically(language_model):
    uniform_model = replace(
        language_model, weights=language_model.weights * 0, bias=language_model.bias * 0
    )
    assert uniform_model.predict(generate_text(30, 5, "fr").encode())[::2] == (
        "de",
        True,
    )


@pytest.mark.parametrize("left_out", ["de", "en", "es", "fr"])
def test_rejects_language_missing_from_training_data(corpus, left_out):
    model = LanguageModel.fit(
        [example for example in corpus[:800] if example[0] != left_out], steps=3000
    )
    results = [
        (language == left_out, model.predict(text)[2])
        for language, text in corpus[800:1400]
    ]
    assert np.mean([rejected for is_unseen, rejected in results if is_unseen]) > 0.9
    assert (
        np.mean([rejected for is_unseen, rejected in results if not is_unseen]) < 0.01
    )


def test_scores_are_calibrated_on_single_words(language_model):
    examples = [
        (language, generate_text(1, seed, language))
        for language in SYLLABLES
        for seed in range(1000, 1300)
    ]
    predictions = [
        (language, *language_model.predict(text.encode()))
        for language, text in examples
    ]
    accuracy = np.mean(
        [language == predicted for language, predicted, _, _ in predictions]
    )
    assert np.mean([score for _, _, score, _ in predictions]) == pytest.approx(
        accuracy, abs=0.1
    )


def test_rejects_texts_without_letters_or_in_unknown_script(spark, language_model):
    long_text = f"{generate_text(2000)} {generate_text(150_000, 0, 'fr')}"
    texts = [None, "", "12 345 €!", "Это совсем другое письмо и язык", long_text]
    texts += [generate_text(30, 999, "de")] * 2
    docs_df = with_colliding_columns(documents(spark, texts))
    predictions = collect_sorted_by_id(identify_languages(docs_df, language_model))
    assert [(row.lang_pred, row.score, row.rejected) for row in predictions[:3]] == [
        ("und", 0.0, True)
    ] * 3
    assert predictions[3].rejected and predictions[3].lang_pred in SYLLABLES
    assert [row.lang_pred for row in predictions[4:]] == ["fr", "de", "de"]
    assert to_multiset(drop_unidentified(docs_df, language_model)) == to_multiset(
        docs_df.filter("doc_id >= 4")
    )


def test_untrained_language_model_rejects_only_texts_without_letters(spark):
    model = train_language_model(table(spark, [], LABELLED_TEXT_SCHEMA))
    assert identify_languages(documents(spark, []), model).collect() == []
    assert to_multiset(
        identify_languages(documents(spark, ["abc", "1"]), model).drop("text")
    ) == to_multiset([(0, "und", 0.0, False), (1, "und", 0.0, True)])


def test_latent_factors_learn_interactions_that_linear_model_cannot():
    rng, examples = random.Random(2), []
    for seed in range(700):
        is_harsh = rng.random() < 0.5
        targets_people = rng.random() < 0.5
        pair = rng.choice(["grob", "snerk"] if is_harsh else ["cheap", "heavy"]), (
            "zorbs" if targets_people else "chairs"
        )
        examples.append(
            (
                is_harsh == targets_people,
                f"{generate_text(10, seed)} {pair[0]} {generate_text(10, -seed)} {pair[1]}".encode(),
            )
        )

    def evaluate_accuracy(num_factors):
        model = ToxicityModel.fit(examples[:500], num_factors)
        return np.mean(
            [
                (model.score(text) >= 0.5) == is_toxic
                for is_toxic, text in examples[500:]
            ]
        )

    assert evaluate_accuracy(num_factors=8) > 0.95
    assert evaluate_accuracy(num_factors=0) < 0.65


def test_probabilities_and_gradients_match_explicit_pairwise_sum():
    rng = np.random.default_rng(3)
    x = rng.choice([0, 1, 2.5], (6, 5))
    labels = rng.integers(2, size=6)
    model = Machine(0.3, rng.normal(0, 0.3, 5), rng.normal(0, 0.3, (5, 3)))

    def predict_proba(vectors):
        interactions = sum(
            x[:, i] * x[:, j] * (vectors[i] @ vectors[j])
            for i, j in combinations(range(5), 2)
        )
        return 1 / (1 + np.exp(-model.bias - x @ model.weights - interactions))

    def log_loss(vectors):
        return -np.log(
            np.where(labels, predict_proba(vectors), 1 - predict_proba(vectors))
        ).sum()

    assert model.chances(x) == pytest.approx(predict_proba(model.vectors))
    perturbations = 1e-6 * np.eye(15).reshape(15, 5, 3)
    numerical_gradients = [
        (log_loss(model.vectors + delta) - log_loss(model.vectors - delta)) / 2e-6
        for delta in perturbations
    ]
    assert model.slopes(x, labels).vectors.ravel() == pytest.approx(
        numerical_gradients, abs=1e-5
    )


def test_learns_pairwise_interactions_among_eighty_words_in_full_documents(corpus):
    rng, examples = random.Random(6), []
    words = ["".join(rng.choices("bcdfgkpvwxz", k=7)).encode() for _ in range(80)]
    for _, text in corpus[5000:]:
        insult_index = rng.randrange(40)
        group_index = rng.randrange(40, 80)
        examples.append(
            (
                insult_index % 2 == group_index % 2,
                b" ".join([words[insult_index], text, words[group_index]]),
            )
        )

    def evaluate_accuracy(num_factors):
        model = ToxicityModel.fit(examples[:4000], num_factors)
        return np.mean(
            [
                (model.score(text) >= 0.5) == is_toxic
                for is_toxic, text in examples[4000:]
            ]
        )

    assert evaluate_accuracy(num_factors=8) > 0.95
    assert evaluate_accuracy(num_factors=0) < 0.6


def test_flags_multiple_insult_variants_but_not_a_single_lookalike():
    def make_text(seed, num_variants):
        suffixes = random.Random(seed).sample(range(10_000), num_variants)
        return " ".join(
            [generate_text(40, seed), *(f"grob{suffix}" for suffix in suffixes)]
        ).encode()

    model = ToxicityModel.fit(
        [(seed % 3 == 2, make_text(seed, (0, 1, 4)[seed % 3])) for seed in range(300)]
    )
    for num_variants, is_toxic in [(0, False), (1, False), (4, True), (400, True)]:
        assert {
            model.score(make_text(seed, num_variants)) >= 0.5
            for seed in range(1000, 1030)
        } == {is_toxic}
    assert model.score(b" ".join([make_text(1000, 1)] * 2000)) == model.score(
        make_text(1000, 1)
    )


def test_detects_insults_at_any_position_and_scores_edge_case_rows(spark):
    insults = ["grobnik", "snerkle", "blatzo"]
    texts = [
        f"{generate_text(60, seed)} {insults[seed % 3] if seed % 4 == 0 else ''}"
        for seed in range(400)
    ] + [None]
    labels = [(seed, int(seed % 4 == 0)) for seed in range(400)] + [
        (400, 0),
        (1, 0),
        (2, None),
        (None, 1),
        (999, 1),
    ]
    model = train_toxicity_model(
        documents(spark, texts), table(spark, labels, LABELS_SCHEMA)
    )
    long_text = generate_text(150_000)
    unseen_texts = [
        None,
        "",
        generate_text(60, 900),
        f"{generate_text(60, 901)} SNERKLES!",
        long_text,
        f"{long_text} “Grobnik”",
    ]
    predictions = collect_sorted_by_id(
        score_toxicity(
            with_colliding_columns(documents(spark, unseen_texts * 2)), model
        )
    )
    assert [row.predicted for row in predictions] == [0, 0, 0, 1, 0, 1] * 2
    assert all(0 <= row.score <= 1 for row in predictions)


def test_toxicity_model_handles_empty_or_single_class_training_data(spark):
    model = train_toxicity_model(documents(spark, []), table(spark, [], LABELS_SCHEMA))
    assert score_toxicity(documents(spark, []), model).collect() == []
    assert model.score(b"anything") == 0
    assert ToxicityModel.fit([(False, b"calm words")]).score(b"other") < 0.5
    assert ToxicityModel.fit([(True, b"")]).score(b"other") > 0.5
