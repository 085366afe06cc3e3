from datetime import datetime

from meterloom import responses_to_rows
from meterloom.sources.json_files import (
    as_responses,
    describe_documents,
    source_json_documents,
)
from tests.compare import assert_same_rows


def test_json_lines_are_parsed_independently(spark, folder):
    # Synthetic responses, one of them deliberately truncated.
    lines = {
        ' {"items":[1,2]} ': ("object", 2),
        '{"results":[': ("invalid", None),
        "[[]]": ("array", 1),
        '"é"': ("string", 0),
        "1e3": ("number", 0),
        "false": ("boolean", 0),
        "null": ("null", 0),
    }
    (folder / "replies.jsonl").write_text("\n  \n".join(lines), encoding="utf-8")
    result_df = describe_documents(source_json_documents(spark, str(folder)))
    assert_same_rows(result_df, [(line, *expected) for line, expected in lines.items()])


def test_multiline_json_files_are_flattened_to_rows(spark, folder):
    (folder / "listed.json").write_text('{\n  "results": [\n    {"id": 4}\n  ]\n}\n')
    (folder / "empty.json").write_text("[\n]")
    documents_df = source_json_documents(spark, str(folder), whole_file=True)
    result_df = responses_to_rows(
        as_responses(documents_df, "space", datetime(2024, 1, 25))
    )
    run_metadata = ("2024-01-25T00:00:00+00:00", "space", 1705881600000, 1708560000000)
    assert_same_rows(
        result_df, [(*run_metadata, 0, 4, None), (*run_metadata, -1, None, "[\n]")]
    )
