"""Test language identification on synthetic languages, each with its own letter distribution."""

import math
import random
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tabseries.llm import language
from tabseries.llm.language import (
    NgramConfig,
    TrainingConfig,
    identify_languages,
    train_language_model,
)
from tests.support import assert_rows

LABELLED_SCHEMA = "lang string, text string"
LETTERS = {"aa": "aaabcde ", "bb": "abbbcde ", "жж": "abcdeжжж "}
NGRAMS = NgramConfig(bits=12)


def make_examples(seed, count):
    rng = random.Random(seed)
    languages = rng.choices(list(LETTERS), k=count)
    return [(lang, "".join(rng.choices(LETTERS[lang], k=25))) for lang in languages]


def dense(model):
    starts = model.weights.starts
    matrix = np.zeros((len(model.idf), len(model.languages)))
    features = np.repeat(np.arange(len(model.idf)), np.diff(starts))
    matrix[features, model.weights.languages] = model.weights.values
    return matrix


def log_loss(model, rows):
    logits = np.array([model.logits(text) for _, text in rows]) / model.temperature
    labels = [model.languages.index(lang) for lang, _ in rows]
    return np.mean(
        np.logaddexp.reduce(logits, axis=1) - logits[range(len(rows)), labels]
    )


def test_held_out_accuracy_and_calibration(table):
    model = train_language_model(table(LABELLED_SCHEMA, make_examples(1, 2400)), NGRAMS)
    held_out = make_examples(2, 1500)
    rows = identify_languages(table(LABELLED_SCHEMA, held_out), model).collect()
    accuracy = np.mean([row.lang == row.lang_pred for row in rows])
    assert accuracy > 0.93
    assert np.mean([row.score for row in rows]) == pytest.approx(accuracy, abs=0.02)
    for factor in (0.5, 2):
        rescaled_model = replace(model, temperature=model.temperature * factor)
        assert log_loss(model, held_out) < log_loss(rescaled_model, held_out)


def test_idf_uses_all_rows_and_model_is_independent_of_partitioning(table):
    rows = [
        *make_examples(1, 200),
        *[("aa", "q")] * 99,
        (None, "q"),
        ("aa", None),
        ("zz", "123"),
    ]
    config = TrainingConfig(sample_per_language=20, shard_documents=25, epochs=2)
    first_model, second_model = (
        train_language_model(
            table(LABELLED_SCHEMA, rows).repartition(n), NgramConfig(), config
        )
        for n in (1, 5)
    )
    assert first_model.languages == ("aa", "bb", "жж")
    assert np.allclose(dense(first_model), dense(second_model), atol=1e-5)
    q_idf = first_model.idf[NgramConfig().count("q")[0]]
    assert sorted(q_idf) == pytest.approx([1, *[1 + math.log(300 / 100)] * 4])


def test_l1_penalty_produces_sparse_weights(table):
    docs_df = table(LABELLED_SCHEMA, make_examples(1, 300))
    baseline_weights, sparse_weights = (
        train_language_model(docs_df, NGRAMS, TrainingConfig(epochs=1, l1=l1)).weights
        for l1 in (0, 0.3)
    )
    assert (
        0 < len(sparse_weights.values) < 0.5 * len(baseline_weights.values)
        and sparse_weights.values.all()
    )


def test_language_is_undetermined_for_text_without_letters_or_empty_model(table):
    docs_df = table(
        "text string, score string", [(t, "x") for t in (None, "", "1 ?", "é", "é")]
    )
    undetermined_rows = [(text, 0.0, "und") for text in (None, "", "1 ?")]
    monolingual_model = train_language_model(
        table(LABELLED_SCHEMA, [("aa", "a")]), NGRAMS
    )
    assert_rows(
        identify_languages(docs_df, monolingual_model),
        undetermined_rows + [("é", 1.0, "aa")] * 2,
    )
    empty_model = train_language_model(table(LABELLED_SCHEMA, []), NGRAMS)
    assert_rows(
        identify_languages(docs_df, empty_model),
        undetermined_rows + [("é", 0.0, "und")] * 2,
    )


def feature_of(ngram):
    state = 0
    for character in ngram:
        state = ((state ^ state >> 15) + ord(character)) * 0x9E3779B1 % 2**32
    return state >> 32 - NGRAMS.bits


def reference_tfidf_vectors(texts):
    """Return each text's L2-normalized TF-IDF vector as a dictionary keyed by feature."""
    counts = {}
    for text in texts:
        padded = f" {text} "
        ngrams = (
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        )
        counts[text] = Counter(map(feature_of, ngrams))
    doc_freqs = Counter(feature for text in texts for feature in counts[text])
    vectors = {}
    for text, term_freqs in counts.items():
        idf = {
            f: 1 + math.log((1 + len(texts)) / (1 + doc_freqs[f])) for f in term_freqs
        }
        values = {f: (1 + math.log(n)) * idf[f] for f, n in term_freqs.items()}
        vectors[text] = {
            f: value / math.hypot(*values.values()) for f, value in values.items()
        }
    return vectors


def reference_ftrl_weight(z, grad_sq_sum, config):
    if abs(z) <= config.l1:
        return 0.0
    denominator = (config.beta + math.sqrt(grad_sq_sum)) / config.alpha + config.l2
    return (math.copysign(config.l1, z) - z) / denominator


def reference_probabilities(vector, state, config, temperature=1):
    def compute_logit(lang):
        feature_states = ((x, state.get((f, lang), (0, 0))) for f, x in vector.items())
        return sum(
            x * reference_ftrl_weight(*accumulators, config)
            for x, accumulators in feature_states
        )

    max_logit = max(map(compute_logit, LETTERS))
    exp_logits = {
        lang: math.exp((compute_logit(lang) - max_logit) / temperature)
        for lang in LETTERS
    }
    return {
        lang: exp_logit / sum(exp_logits.values())
        for lang, exp_logit in exp_logits.items()
    }


def reference_ftrl(shards, vectors, config):
    """Return z and the sum of squared gradients for each (feature, language), averaged across shards."""
    averaged_state = {}
    for epoch in range(config.epochs):
        shard_states = defaultdict(list)
        for rows in shards:
            keys = {
                (f, lang) for row in rows for f in vectors[row.text] for lang in LETTERS
            }
            state = {key: averaged_state.get(key, (0, 0)) for key in keys}
            for row in (
                rows[i] for i in np.random.default_rng(epoch).permutation(len(rows))
            ):
                for lang, prob in reference_probabilities(
                    vectors[row.text], state, config
                ).items():
                    for f, x in vectors[row.text].items():
                        (z, grad_sq_sum), gradient = state[f, lang], x * (
                            prob - (lang == row.lang)
                        )
                        norm_delta = math.sqrt(grad_sq_sum + gradient**2) - math.sqrt(
                            grad_sq_sum
                        )
                        proximal_term = (
                            norm_delta
                            / config.alpha
                            * reference_ftrl_weight(z, grad_sq_sum, config)
                        )
                        state[f, lang] = (
                            z + gradient - proximal_term,
                            grad_sq_sum + gradient**2,
                        )
            for key, accumulators in state.items():
                shard_states[key].append(
                    accumulators
                    if reference_ftrl_weight(*accumulators, config)
                    else (0, 0)
                )
        averaged_state = {
            key: tuple(np.mean(states, axis=0)) for key, states in shard_states.items()
        }
    return averaged_state


def test_vectors_weights_and_temperature_match_reference(table):
    rows = make_examples(3, 60)
    config = TrainingConfig(1000, shard_documents=20, epochs=2)
    model = train_language_model(table(LABELLED_SCHEMA, rows), NGRAMS, config)
    vectors = reference_tfidf_vectors([text for _, text in rows])
    for text, vector in vectors.items():
        assert dict(zip(*model.vector(text))) == pytest.approx(vector, rel=1e-5)

    sample = language._sample_per_language(
        table(LABELLED_SCHEMA, rows), config.sample_per_language
    )
    sample = (
        sample.withColumn("shard", pmod(F.hash("lot"), lit(3))).sort("lot").collect()
    )
    shards = [
        [row for row in sample if row.shard == n and row.place % 5] for n in range(3)
    ]
    state = reference_ftrl(shards, vectors, config)
    expected = np.zeros_like(dense(model))
    for (feature, lang), accumulators in state.items():
        expected[feature, model.languages.index(lang)] = reference_ftrl_weight(
            *accumulators, config
        )
    assert np.allclose(dense(model), expected, atol=1e-4) and expected.max() > 1

    held_out = [row for row in sample if row.place % 5 == 0]
    label_smoothing = 1 / (len(held_out) + 2)

    def compute_loss(temperature):
        return -sum(
            (label_smoothing / 3 + (1 - label_smoothing) * (lang == row.lang))
            * math.log(p or 1e-300)
            for row in held_out
            for lang, p in reference_probabilities(
                vectors[row.text], state, config, temperature
            ).items()
        )

    assert model.temperature == min(language.TEMPERATURES, key=compute_loss)


def test_probability_ties_resolve_to_first_language(table):
    docs_df = table(LABELLED_SCHEMA, [("жж", "x"), ("bb", "y")])
    model = train_language_model(docs_df, NGRAMS, TrainingConfig(l1=100, epochs=1))
    assert_rows(
        identify_languages(docs_df, model).select("lang_pred", "score"),
        [("bb", 0.5)] * 2,
    )


def test_weights_stay_sparse_with_many_languages(table):
    rng = random.Random(4)
    alphabets = {
        f"l{n}": [chr(0x4E00 + 3 * n + i) for i in range(3)] for n in range(150)
    }
    rows = [
        (lang, "".join(rng.choices(alphabets[lang], k=40)))
        for lang in list(alphabets) * 8
    ]
    model = train_language_model(
        table(LABELLED_SCHEMA, rows[150:]), training=TrainingConfig(epochs=2)
    )
    assert [model.predict(text)[0] for _, text in rows[:150]] == list(alphabets)
    assert len(model.weights.values) < 0.01 * 150 * len(model.idf)
    with pytest.raises(ValueError, match="max_weights"):
        train_language_model(
            table(LABELLED_SCHEMA, rows[:9]),
            NGRAMS,
            TrainingConfig(max_weights=5, epochs=1),
        )
