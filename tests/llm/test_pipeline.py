from collections import Counter

import corpus_pipeline
from meterloom.storage import materialize
from tests.compare import frame
from tests.llm.corpus import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
    write_table,
)

LABELS = "doc_id long, quality int"
# Dummy password for testing redaction.
PASSWORD = "made-up-for-a-test-1"


def test_each_stage_transforms_previous_stage_output(spark, folder):
    high_quality = [(n, generate_text(n + 100, 60 + n)) for n in range(90)]
    # Deliberately corrupt the text to simulate low-quality documents.
    low_quality = [
        (n, generate_text(n + 100, 60).replace(" ", "### ")) for n in range(100, 130)
    ]
    injected = [
        (200, high_quality[1][1]),
        (201, f"{generate_text(999, 120)} password={PASSWORD}"),
    ]
    rows = [
        (doc_id, text, None, (None, "a", "b")[n % 3], text and len(text) or None)
        for n, (doc_id, text) in enumerate(
            high_quality + low_quality + injected + EDGE_CASE_TEXTS
        )
    ]
    labels = [(doc_id, 1) for doc_id, _ in high_quality[:70]] + [
        (doc_id, 0) for doc_id, _ in low_quality[:22]
    ]
    write_table(spark, folder, "labels", labels, LABELS)

    docs, results = frame(spark, rows, DOCUMENTS), []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == frame(spark, [], DOCUMENTS).dtypes
        docs = materialize(stage(spark, with_conflicting_columns(docs), str(folder)))
        results.append(docs.collect())
    accepted, deduplicated, redacted, mixed, pieces = results

    def count_ids(stage_rows):
        return Counter(row.doc_id for row in stage_rows)

    assert count_ids(accepted).keys() >= dict(high_quality + injected).keys()
    assert count_ids(accepted).keys().isdisjoint(dict(low_quality))
    assert (
        count_ids(deduplicated).keys() >= dict(high_quality).keys()
        and count_ids(deduplicated)[200] == 0
    )
    assert count_ids(deduplicated)[9006] == 1

    (changed,) = set(redacted) - set(deduplicated)
    assert count_ids(redacted) == count_ids(deduplicated)
    assert changed.text.endswith("password=[SECRET]") and changed.n_chars == len(
        changed.text
    )
    assert set(mixed) <= set(redacted) and max(Counter(mixed).values()) == 2
    assert count_ids(piece for piece in pieces if piece.start == 0) == count_ids(mixed)


def test_empty_tables_pass_through_all_stages(spark, folder):
    write_table(spark, folder, "documents", [], DOCUMENTS)
    write_table(spark, folder, "labels", [], LABELS)
    assert corpus_pipeline.run(spark, str(folder)).collect() == []
