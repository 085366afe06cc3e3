import pytest

from meterloom.operators import copies
from meterloom.storage import materialize
from tests.compare import assert_same_rows, frame


@pytest.mark.parametrize("is_small", [True, False])
def test_small_file_deduplication_skips_filter_and_returns_same_rows(
    spark, monkeypatch, is_small
):
    if not is_small:
        monkeypatch.setattr(copies, "SMALL_FILE_BYTES", 0)
    rows = [
        ("a", 1),
        ("a", 1),
        ("a", 2),
        (None, 3),
        (None, 3),
        (None, 3),
        ("", None),
        ("", None),
    ]
    input_df = materialize(
        frame(spark, rows, "`reply.body` string, id bigint").coalesce(1)
    )
    deduplicated_df = copies.deduplicate_and_repartition(input_df, "id")
    plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("Exchange") == 1) == is_small
    assert deduplicated_df.columns == ["reply.body", "id", "copies"]
    assert_same_rows(
        deduplicated_df.toDF("body", "id", "copies"),
        [("a", 1, 2), ("a", 2, 1), (None, 3, 3), ("", None, 2)],
    )
