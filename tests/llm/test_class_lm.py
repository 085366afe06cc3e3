import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest

from meterloom.llm.class_lm import (
    find_best_classes,
    fit_class_model,
    log_likelihood,
    score_texts,
)
from meterloom.llm.queries import class_model_scores
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, read_rows, make_texts_df


def tokens(text):
    return [*(text or "").encode().lower().split(), b""]


def base_score(text, counts, total):
    return sum(
        log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1)))
        for t in tokens(text)
    )


def get_word_class(model, word):
    vocabulary = model.vocabulary.value
    rank = vocabulary.ranks.get(word, vocabulary.word_units)
    return model.classes[
        rank if rank < vocabulary.word_units else vocabulary.ending_unit(word)
    ]


def test_find_best_classes_maximizes_likelihood():
    stream = np.random.default_rng(0).integers(12, size=400)
    bigrams = np.zeros((12, 12))
    np.add.at(bigrams, (np.roll(stream, 1), stream), 1)
    classes = np.append(0, 1 + np.arange(11) % 3)
    self_counts = bigrams.diagonal()
    off_diagonal = bigrams - np.diag(self_counts)
    context_counts = np.stack(
        [
            np.c_[counts @ np.eye(4)[classes], self_counts]
            for counts in (off_diagonal, off_diagonal.T)
        ]
    )

    def count_class_bigrams(unit, target_class):
        membership = np.eye(4)[np.where(np.arange(12) == unit, target_class, classes)]
        return membership.T @ bigrams @ membership

    for unit in range(1, 12):
        expected = 1 + np.argmax(
            [log_likelihood(count_class_bigrams(unit, target)) for target in (1, 2, 3)]
        )
        assert find_best_classes(
            count_class_bigrams(0, 0), classes[unit], context_counts[:, [unit]]
        ) == [expected]


def test_words_with_different_roles_get_disjoint_classes(spark):
    rng = np.random.default_rng(1)
    roles = ("article", "noun", "verb")
    rows = [
        (n, " ".join(f"{r}{rng.integers(6)}" for r in roles * 5)) for n in range(100)
    ]
    model = fit_class_model(
        make_texts_df(spark, rows), n_classes=6, passes=20, word_units=32
    )
    role_classes = [
        {get_word_class(model, f"{role}{n}".encode()) for n in range(6)}
        for role in roles
    ]
    assert sum(map(len, role_classes)) == len(set.union(*role_classes))


def test_scores_match_reference_for_edge_cases_and_rare_or_unknown_words(spark):
    training = [
        *EDGE_CASE_TEXTS,
        *((n, generate_text(n, 40, "xyzuvw")) for n in range(20)),
    ]
    rows = [*training, (1, "words never seen before")]
    params = {
        "n_classes": 4,
        "passes": 2,
        "word_units": 8,
        "ending_units": 5,
        "common_words": 20,
    }
    model = fit_class_model(make_texts_df(spark, training), **params)

    counts = Counter(token for _, text in training for token in tokens(text))
    class_ids = [
        get_word_class(model, token) for _, text in training for token in tokens(text)
    ]
    transitions = Counter(zip([0, *class_ids], class_ids))
    class_counts = Counter(class_ids)
    vocab_sizes = Counter(get_word_class(model, word) for word in counts)

    def expected_row(doc_id, text):
        score, prev_class = 0.0, 0
        for token in tokens(text):
            token_class = get_word_class(model, token)
            score += log10(
                (transitions[prev_class, token_class] + 0.1)
                / (class_counts[prev_class] + 0.1 * 4)
            )
            score += log10(
                (counts[token] + 0.1)
                / (class_counts[token_class] + 0.1 * (vocab_sizes[token_class] + 1))
            )
            prev_class = token_class
        n_tokens = len(tokens(text))
        n_known = sum(counts[token] > 0 for token in tokens(text))
        baseline = base_score(text, counts, len(class_ids))
        return (
            doc_id or 0,
            n_tokens,
            n_known,
            baseline,
            score,
            10 ** (-score / n_tokens),
        )

    actual = (
        score_texts(make_texts_df(spark, rows), model).fillna(0, "doc_id").collect()
    )
    assert np.array(sorted(actual)) == pytest.approx(
        np.array(sorted(expected_row(*r) for r in rows))
    )


def test_model_outperforms_unigram_baseline_on_held_out_data(spark, sample_dir):
    documents = dict(read_rows(sample_dir, "documents", "doc_id", "text"))
    held_out = {
        doc_id for doc_id in documents if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    counts = Counter(
        t for doc_id in documents.keys() - held_out for t in tokens(documents[doc_id])
    )
    rows = class_model_scores(spark, sample_dir).collect()
    total = counts.total()

    assert sorted(row.doc_id for row in rows) == sorted(documents)
    for row in rows:
        doc_tokens = tokens(documents[row.doc_id])
        n_known = sum(token in counts for token in doc_tokens)
        assert row[1:5] == (row.doc_id in held_out, len(doc_tokens), n_known, total)
        assert row.base_score == pytest.approx(
            base_score(documents[row.doc_id], counts, total)
        )
    gains = [
        (row.score - row.base_score) / row.n_tokens for row in rows if row.held_out
    ]
    assert np.mean(gains) > 0.1


def test_model_fit_on_empty_input_treats_all_tokens_as_unknown(spark):
    model = fit_class_model(make_texts_df(spark, []))
    assert score_texts(make_texts_df(spark, []), model).collect() == []
    (row,) = score_texts(make_texts_df(spark, [(1, "two words")]), model).collect()
    assert (row.n_tokens, row.n_known, row.perplexity) == (3, 0, pytest.approx(32))
