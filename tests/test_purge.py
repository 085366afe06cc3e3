import pytest

from meterloom.jobs.purge import TablePurger
from meterloom.storage import Folder
from tests.compare import assert_same_rows, frame

OPEN_ROWS = [("open", "gone", 1), ("open", "gone", 1), ("open", None, 2)]
CLOSED_ROWS = [("gone", "open", 1), ("gone", "open", 1), ("Open", "x", 3)]


@pytest.mark.parametrize("moves", [0, 1, 2])
def test_interrupted_purge_resumes_and_is_recorded_once(
    spark, folder, monkeypatch, moves
):
    df = frame(
        spark, OPEN_ROWS + CLOSED_ROWS, "space_id string, body string, month int"
    )
    df.write.partitionBy("month").parquet(f"{folder}/table")
    workspaces = frame(spark, [("open",)], "space_id string")
    purger = TablePurger(
        spark, "replies", f"{folder}/table", f"{folder}/ledger", ["month"]
    )

    allowed_moves = iter([Folder.move_to] * moves)
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(Folder, "move_to", lambda *args: next(allowed_moves)(*args))
        purger.run(workspaces)
    purger.run(workspaces)
    paths_before_rerun = set(folder.rglob("*"))
    purger.run(workspaces)

    assert set(folder.rglob("*")) == paths_before_rerun
    assert_same_rows(spark.read.parquet(purger.path), OPEN_ROWS)
    assert not (folder / "table" / "month=3").exists()
    ledger = spark.read.parquet(purger.ledger_path).drop("purge_id")
    assert_same_rows(ledger, [("replies", "gone", 2), ("replies", "Open", 1)])
    assert_same_rows(
        spark.read.parquet(*purger.retired_folders()), OPEN_ROWS + CLOSED_ROWS
    )
