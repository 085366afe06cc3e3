import json

from hypothesis import HealthCheck, given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterloom.functions.documents import (
    is_valid_json,
    parse_json_strict,
    serialize_json,
)
from meterloom.functions.envelopes import detect_envelope, extract_records
from meterloom.functions.leaves import leaf_name
from meterloom.operators.records import explode_leaves
from tests.awkward import EMPTY_BODIES, INVALID_BODIES
from tests.compare import frame

# Synthetic response bodies mapped to their expected envelope type and records.
ENVELOPES = {
    "[2,1,1]": ("root", [2, 1, 1]),
    "[null,7,{}]": ("root", [None, 7, {}]),
    '{"items":[1],"results":[2]}': ("results", [2]),
    '{"results":[],"items":[1]}': ("results", []),
    '{"results":"[1]","entities":{"id":1},"items":null,"records":[3]}': (
        "records",
        [3],
    ),
    '{"\\u0069tems":[4]}': ("items", [4]),
    '{"Results":[1]}': ("unknown", []),
    '{"data":{"results":[1]}}': ("unknown", []),
    '{"recordMap":{"z":{"k2":1,"k1":null},"s":"[9]","a":[3],"n":4}}': (
        "recordMap",
        [1, None, 3],
    ),
    '{"records":[],"recordMap":{"a":[1]}}': ("records", []),
    '{"recordMap":{"a":{},"b":[]}}': ("recordMap", []),
    '{"recordMap":[1]}': ("unknown", []),
    '{"recordmap":{"a":[1]}}': ("unknown", []),
    "null": ("unknown", []),
    '"été"': ("unknown", []),
    "{bad": ("invalid", None),
}

_keys = st.text("ab./~_ É", max_size=3)
_scalars = (
    st.none() | st.booleans() | st.integers(-(2**63), 2**63 - 1) | st.text('a{}"\\é')
)
_values = st.recursive(
    _scalars,
    lambda children: st.lists(children, max_size=2) | st.dictionaries(_keys, children),
    max_leaves=8,
)


def make_bodies_df(spark, bodies):
    return frame(spark, list(enumerate(bodies)), "number int, body string")


def test_detects_envelope_and_extracts_records_in_order(spark):
    result_df = make_bodies_df(spark, ENVELOPES).select(
        detect_envelope(parse_json_strict("body")),
        serialize_json(extract_records("body")),
    )
    actual = [
        (name, records and json.loads(records)) for name, records in result_df.collect()
    ]
    assert actual == list(ENVELOPES.values())


def test_extract_records_accepts_custom_list_keys(spark):
    bodies_df = make_bodies_df(spark, ['{"results":[1],"a.b\\"c":[2]}'])
    assert (
        bodies_df.select(serialize_json(extract_records("body", ['a.b"c']))).first()[0]
        == "[2]"
    )


def test_valid_body_requires_single_standard_json_value(spark):
    invalid = [
        *INVALID_BODIES,
        '{"a":1,"a":2}',
        '[{"b":{"a":1,"\\u0061":2}}]',
        '"a\tb"',
        "1 2",
    ]
    result_df = make_bodies_df(spark, invalid + EMPTY_BODIES).select(
        is_valid_json("body"), parse_json_strict("body").isNotNull()
    )
    expected = [(False, False)] * len(invalid) + [(True, True)] * len(EMPTY_BODIES)
    assert result_df.collect() == expected


def walk(value, keys=()):
    if not isinstance(value, dict):
        yield keys, value
        return
    for key, child in value.items():
        yield from walk(child, (*keys, key))


def assert_leaves_match_reference(spark, records):
    parsed = make_bodies_df(spark, map(json.dumps, records)).withColumn(
        "record", parse_json_strict("body")
    )
    leaves = explode_leaves(parsed).select(
        "number", "path", leaf_name("path"), F.to_json("value")
    )
    actual = {
        (i, path): (name, json.loads(text)) for i, path, name, text in leaves.collect()
    }
    expected = {}
    for i, record in enumerate(records):
        for keys, value in walk(record):
            path = "".join(
                "/" + key.replace("~", "~0").replace("/", "~1") for key in keys
            )
            expected[i, path] = ("_".join(keys).replace(".", "_"), value)
    assert actual == expected


@examples(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    records=st.lists(
        st.dictionaries(_keys, _values, max_size=4), min_size=15, max_size=15
    )
)
def test_explode_leaves_matches_reference_on_arbitrary_records(spark, records):
    assert_leaves_match_reference(spark, records)


def test_explode_leaves_handles_deep_nesting(spark):
    record = {"bottom": 1}
    for level in range(120):
        record = {"down": record, "here": level}
    assert_leaves_match_reference(spark, [record])


def test_explode_leaves_handles_wide_nested_objects_and_braces_in_strings(spark):
    wide_object = {f"k{i}": {"a": '}}\\"}', "z": {"}": {"n": i}}} for i in range(3000)}
    assert_leaves_match_reference(spark, [{"a": {"b": {"c": {"d": wide_object}}}}])
