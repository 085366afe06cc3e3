import zlib

import numpy as np
import pyarrow as pa
import pytest

from meterloom.llm.learning import calibrate, sigmoid
from meterloom.llm.quality import fit_quality_model, learn_word_vectors, score_quality
from meterloom.llm.queries import quality_scores
from tests.compare import frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    read_rows,
    make_texts_df,
    write_table,
)

LABELS = "doc_id long, quality int"


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def generate_labelled_texts(count):
    """Return documents and their labels: 1 for clean text, 0 for deliberately corrupted text."""
    clean_texts = [generate_text(n, 30 + n % 50) for n in range(count)]
    texts = [
        text if n % 3 else text.upper().replace(" ", "!! ")
        for n, text in enumerate(clean_texts)
    ]
    return list(enumerate(texts)), [(n, int(n % 3 > 0)) for n in range(count)]


def test_calibration_recovers_temperature_of_overconfident_logits():
    rng = np.random.default_rng(0)
    true_logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < sigmoid(true_logits)).astype(int)
    assert calibrate(3 * true_logits, labels, np.ones(20_000)) == (
        pytest.approx(3, rel=0.1),
        0,
    )


def test_words_with_same_context_get_same_vector(spark):
    lines = ["the cat purrs", "the kitten purrs", "a stock fell"]
    vectors = learn_word_vectors(make_texts_df(spark, enumerate(lines * 5)))
    cat, kitten, stock = vectors.pool(pa.array(["cat", "kitten", "stock"]))[:, :64]
    assert cat == pytest.approx(kitten) and cat @ stock < 0.5 * cat @ cat


def test_held_out_accuracy_and_calibration_on_sample_data(spark, sample_dir):
    labels = dict(read_rows(sample_dir, "labels", "doc_id", "quality"))
    rows = quality_scores(spark, sample_dir).collect()
    assert len(rows) == len(read_rows(sample_dir, "documents", "doc_id"))
    assert all(row.held_out == is_held_out(row.doc_id) for row in rows)
    assert all(row.predicted == (row.score >= 0.3) for row in rows)

    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) >= 0.95
    )
    assert (
        np.mean([(row.score - labels[row.doc_id]) ** 2 for row in held_out_rows]) < 0.04
    )


def test_held_out_labels_do_not_affect_scores(spark, folder):
    documents, labels = generate_labelled_texts(90)
    scores = []
    for name, flip in (("true", 0), ("flipped", 1)):
        (folder / name).mkdir()
        label_rows = [
            (doc_id, label ^ flip if is_held_out(doc_id) else label)
            for doc_id, label in labels
        ]
        write_table(
            spark, folder / name, "documents", documents, "doc_id long, text string"
        )
        write_table(spark, folder / name, "labels", label_rows, LABELS)
        scores.append(sorted(quality_scores(spark, str(folder / name)).collect()))
    assert scores[0] == scores[1]


def test_handles_edge_case_texts_and_invalid_labels(spark):
    documents, labels = generate_labelled_texts(150)
    docs_df = make_texts_df(spark, documents + EDGE_CASE_TEXTS)
    edge_case_labels = [
        (None, 0),
        (1, None),
        (2, 7),
        (4, 0),
        (4, 1),
        (-1, 0),
        (9000, 0),
        (9006, 1),
    ]
    labels_df = frame(spark, labels[:100] + edge_case_labels, LABELS)
    scored_df = score_quality(
        docs_df, fit_quality_model(docs_df, labels_df, max_training_rows=80)
    )
    assert scored_df.columns == [*docs_df.drop("score").columns, "score"]

    rows = scored_df.collect()
    scores = {row.text: row.score for row in rows}
    assert len(rows) == len(documents + EDGE_CASE_TEXTS)
    assert all(0 <= row.score == scores[row.text] <= 1 for row in rows)
    assert scores[None] == scores[""]
    assert [
        (doc_id, round(scores[text])) for doc_id, text in documents[100:]
    ] == labels[100:]


@pytest.mark.parametrize("labels, expected", [([], 1 / 2), ([(1, 1), (2, 1)], 3 / 4)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, expected):
    docs_df = make_texts_df(spark, [(1, "some text"), (2, "more text"), (3, None)])
    model = fit_quality_model(docs_df, frame(spark, labels, LABELS))
    assert [row.score for row in score_quality(docs_df, model).collect()] == [
        expected
    ] * 3
    assert score_quality(make_texts_df(spark, []), model).collect() == []
