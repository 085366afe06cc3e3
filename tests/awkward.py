"""Small input tables covering edge cases. All values, including malformed text, are synthetic."""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterloom.schemas import METADATA_COLUMNS, TABLE_SCHEMAS

NAN, INF = float("nan"), float("inf")
SPACES = ["busy", "busy", "busy", "Busy", " busy", "é", "closed", "quiet"]
TEXTS = [
    *(
        None,
        "",
        " ",
        "plain",
        "Plain",
        " padded ",
        "a,b",
        'say "hi"',
        '"',
        '""',
        "back\\slash\\",
    ),
    *(
        "two\nlines",
        "crlf\r\nline",
        "lone\rreturn",
        "null",
        "007",
        "#hash",
        "É😀",
        "\ttab",
        "[1]",
    ),
]
TIME_TEXTS = [
    *(
        "2024-01-22T00:30:00+01:00",
        "2024-01-21T20:00:00-05:00",
        "2024-02-21T23:59:59.999999Z",
    ),
    *("2024-03-10T02:30:00", "2023-11-05T05:30:00.12Z", "2024-02-29T12:00:00+18:00"),
    *(
        "",
        "2024-02-30T00:00:00",
        "2024-01-22T24:00:00",
        "2024-01-22 00:00:00",
        "2024-01-22",
    ),
    *(
        "2024-01-22T00:00:00+18:01",
        "2024-01-22T00:00:00.1234567",
        "2024-01-22T00:00:00Z\n",
    ),
]
INVALID_BODIES = [
    *(
        None,
        "",
        " ",
        "{bad",
        '{"results":[{"id":1}',
        '{"results":[]} x',
        "[1][2]",
        "1,2",
        "[1]]",
    ),
    *("[1,]", "[NaN]", "{'a':1}", "01", "<html></html>"),
]
EMPTY_BODIES = [
    *("null", "7", '"été"', "[]", " {}\r\n", '{"results":[],"items":[{"id":1}]}'),
    *(
        '{"Results":[{"id":1},7]}',
        '{"data":{"results":[],"entities":[{"id":2}]}}',
        '{"data":[3]}',
    ),
    *('{"recordMap":[{"id":1}]}', '{"recordmap":{"a":[{"id":1}]}}'),
    '{"recordMap":{"a":{},"b":[]}}',
]
_EXTRA_FIELDS = [
    *({"Title": "x"}, {"usage_runs": 1}, {"space": {"id": "x"}}, {"Entity_Index": 3}),
    *(
        {"response_json": 1},
        {"model.tier": "s"},
        {"model.tier": 1, "model": {"tier": "l"}},
    ),
    *(
        {"enabled": True},
        {"enabled": "true"},
        {"a/b~1": 1},
        {"c d": None},
        {"t`ick": 1.5},
    ),
    *({"e": {}}, {"n": [1, None]}, {"N": [2.5]}, {"flags": [True]}, {"flags": []}),
    {"void": [None]},
    *(
        {"mix": [1, "a"]},
        {"grid": [[1]]},
        {"big": 2**63},
        {"É": 1},
        {"é": 2},
        {'q"uote': "x"},
    ),
    {"a": {"b": {"c": {"d": {"e": {"f": {"g": {"h": {"i": "{", "j": {}}}}}}}}}},
]


def ms(timestamp: datetime) -> int:
    return int(timestamp.replace(tzinfo=UTC).timestamp()) * 1000


PERIOD_BOUNDARIES = [
    datetime(2023, 12, 22),
    *(datetime(2024, month, 22) for month in (1, 2, 3, 4)),
]


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all input tables to ``data_dir``; omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def _with_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    all_rows = rows + rng.choices(rows, k=len(rows) // 6)
    return rng.sample(all_rows, len(all_rows))


def _random_timestamp(rng: Random) -> datetime:
    anchor = rng.choice(
        [*PERIOD_BOUNDARIES[:4], datetime(2024, 3, 10, 2), datetime(2024, 3, 1)]
    )
    return anchor + rng.choice(
        [
            timedelta(microseconds=rng.randint(-1, 1)),
            timedelta(minutes=5 * rng.randint(-8, 8)),
            timedelta(days=rng.randint(-9, 9), seconds=rng.randint(0, 86_399)),
        ]
    )


def _random_item(rng: Random):
    if rng.random() < 0.1:
        return rng.choice([None, 7, "text", [1, {"id": 1}], True, {}])
    usage = {
        "amount": rng.choice([1, 2.5, 0.123456789012345, 2.5e-12, -3, 1e22, None, "4"]),
        "runs": rng.choice([0, 3, 3.0, "3", None]),
        "detail": {"tokens": {"in": rng.choice([5, 5.5])}},
    }
    item = {
        "id": rng.choice([1, 2, 3, 4, -5, 2**63 - 1, 2**63, 1.0, "1", None, True]),
        "title": rng.choice([*TEXTS, 5, {"x": 1}]),
        "kind": rng.choice(["agent", None, False]),
        "usage": rng.choice([usage, usage, usage, None, 5]),
        "author": rng.choice([{"team": rng.choice(TEXTS)}, "system"]),
        "error": {"code": rng.choice([429, "429"])},
    }
    sampled_fields = {key: value for key, value in item.items() if rng.random() < 0.85}
    return sampled_fields | (rng.choice(_EXTRA_FIELDS) if rng.random() < 0.4 else {})


def _random_body(rng: Random) -> str | None:
    if rng.random() < 0.4:
        return rng.choice(INVALID_BODIES + EMPTY_BODIES)
    items = [_random_item(rng) for _ in range(rng.randint(1, 5))]
    items_by_key = {str(9 - index): item for index, item in enumerate(items[1:])}
    envelope = rng.choice(
        [
            items,
            {"items": [{"id": 0}], "results": items},
            {"results": "[1]", "entities": {"id": 1}, "items": None, "records": items},
            {"workflowResults": items, "recordMap": {"a": [{"id": 0}]}},
            {
                "recordMap": {
                    "z": items_by_key,
                    "s": '{"a":9}',
                    "n": None,
                    "a": items[:1],
                },
                "RECORDMAP": 1,
            },
        ]
    )
    return json.dumps(
        envelope, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )


def _random_period_bounds(rng: Random) -> tuple[int, int]:
    index = rng.randrange(3)
    start = ms(PERIOD_BOUNDARIES[index])
    end = ms(PERIOD_BOUNDARIES[index + 1])
    invalid_bounds = [(start + 3_600_000, end), (start, end - 1), (0, end)]
    return rng.choice([(start, end)] * 6 + invalid_bounds)


def _generate_history(rng: Random) -> list[tuple]:
    rows = {}
    for _ in range(150):
        timestamp = _random_timestamp(rng).replace(tzinfo=UTC).isoformat()
        run_key = (
            rng.choice([timestamp] * 5 + [rng.choice(TIME_TEXTS)]),
            rng.choice(SPACES),
        )
        start, end = _random_period_bounds(rng)
        indexes = rng.choice([[-1], [-1, 0], *[rng.sample(range(8), 5)] * 4, range(3)])
        for index in indexes:
            entity = (
                rng.choice([1, 2, 3, 4, 5, None]),
                rng.choice([*TEXTS, *["same"] * 40]),
                rng.choice(["agent"] * 5 + [None]),
                rng.choice(
                    [None, NAN, INF, 0.0, -1.25, 0.123456789012345, 2.5, 7.0, 7.0]
                ),
                rng.choice([None, 2**62]),
                rng.choice(
                    ["ops"] * 9 + [None, "", " Ops ", "\tops", "É", "unassigned"]
                ),
                None,
                rng.choice([None, [], [None, *rng.sample(TEXTS, 2)]]),
                None,
            )
            fallback = (*[None] * 8, rng.choice(EMPTY_BODIES + INVALID_BODIES[:6]))
            values = fallback if index < 0 else entity
            rows[*run_key, start, index] = (*run_key, start, end, index, *values)
    return _with_duplicates(rng, list(rows.values()))


def generate_edge_case_facts(rng: Random, count: int = 1500) -> list[tuple]:
    amounts = [None, "0", "-4.50", "0.10", "0.20", "1", "1", "2.25", "3", "80"]
    delays = [0, 0, 5, -5, 86_400, 86_401, 3_000_000]
    facts = []
    for fact_id in rng.sample(range(10 * count), count):
        event_time = _random_timestamp(rng)
        amount = "9999999999999999.99" if rng.random() < 0.002 else rng.choice(amounts)
        facts.append(
            (
                fact_id,
                rng.choice(SPACES),
                rng.choice(
                    ["workflow"] * 5 + ["Workflow", "workflow ", "connector", None]
                ),
                rng.choice([None, 1, 1, 1, 2, 3, rng.randint(4, 40)]),
                rng.choice([None, rng.randint(1, 30)]),
                event_time,
                event_time + timedelta(seconds=rng.choice(delays)),
                amount and Decimal(amount),
            )
        )
    return _with_duplicates(rng, facts)


def _generate_entities(rng: Random) -> list[tuple]:
    def maybe_null(value):
        return value if rng.random() < 0.85 else None

    def random_number():
        return rng.choice([None, NAN, -INF, 0.123456789012345, 1e-12, 2.0, 1e300])

    parents = {1: None, 2: 999, 3: 3, 4: 5, 5: 6, 6: 4, 7: 4, 8: 9, 9: 8, 10: 2}
    parents |= {entity_id: entity_id - 1 for entity_id in range(11, 31)}
    parents |= {
        entity_id: rng.choice([None, 1, 1, 7, 20]) for entity_id in range(31, 70)
    }
    rows = []
    for entity_id, parent_id in parents.items():
        spend = {
            "mean": random_number(),
            "recent": maybe_null([random_number() for _ in range(entity_id % 3)]),
        }
        profile = {
            "title": rng.choice(TEXTS),
            "enabled": rng.choice([True, True, False, None]),
            "space_id": "template",
            "author": maybe_null(
                {"handle": rng.choice(TEXTS), "team": rng.choice(TEXTS)}
            ),
            "metrics": maybe_null(
                {"success_rate": random_number(), "spend": maybe_null(spend)}
            ),
            "tags": maybe_null(rng.sample(TEXTS, entity_id % 3)),
        }
        scope = (rng.choice(SPACES), rng.choice(["workflow", "workflow", "Workflow"]))
        rows.append(
            (
                entity_id,
                *scope,
                parent_id,
                maybe_null(_random_timestamp(rng)),
                maybe_null(profile),
            )
        )
    return rows


def _generate_csv_files() -> list[tuple]:
    header = ",".join(METADATA_COLUMNS)
    prefix = "t,s,1,2"
    numbers = "3.0 3.5 3e2 -0 +7 .5e1 5. 30e-1 1e19 9223372036854775807.0 9223372036854775808 NaN"
    numbers += " 1e999 0e999 3.00000000000000000000001 0x10 1_0 1d . e5 Infinity ３"
    contents = [
        *(None, "", "\n", header, f"{header}\n{prefix}", f"{header}\n{prefix},0,extra"),
        f"{header},title\r\n\r\n{prefix},0,a\r\n\n{prefix},1.0,\n{prefix},2,lone\rreturn\r",
        f'\n"title",title,{header}\n"a,""b""\r\n\nc",second,{prefix},0\n"",,{prefix},1\n"""""",,{prefix},2',
        *(
            f"{header},title\n{prefix},0,{malformed}\n"
            for malformed in ('"open', 'in"side', '"a"b', ' "a"')
        ),
        f"{header.upper()}\n{prefix},0\n",
        f"{header},title\n{prefix},0, padded\\ \n \n",
        f"{header},id,usage_amount\n"
        + "".join(f"{prefix},0,{n},{n}\n" for n in numbers.split()),
        f'{header},title\n{prefix},0,"' + 'long ""text""\n' * 20_000 + '"\n',
    ]
    return list(enumerate(contents))


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    rng = Random(seed)
    runs = [
        (
            run_id,
            rng.choice(SPACES),
            _random_timestamp(rng),
            rng.choice([None] * 14 + TIME_TEXTS),
        )
        for run_id in rng.sample(range(1000), 160)
    ]
    replies = [
        (
            run_id + rng.choice([0] * 9 + [1000]),
            rng.choice([space_id] * 9 + ["other"]),
            started_at
            + timedelta(microseconds=rng.choice([-1, 0, 7, 60_000_000, 60_000_001])),
            rng.choice([200] * 12 + [None, 304, 399, 400, 401, 403, 599, 600]),
            _random_body(rng),
            rng.choice([None] * 12 + ["", "timeout"]),
        )
        for run_id, space_id, started_at, _ in runs
    ]
    responses = [
        (
            response_id,
            _random_timestamp(rng),
            rng.choice(SPACES),
            *_random_period_bounds(rng),
            _random_body(rng),
        )
        for response_id in rng.sample(range(1000), 220)
    ]
    workspaces = [
        ("busy", " Busy ", 28, Decimal("400"), 1),
        ("Busy", None, None, Decimal("0.10"), 0),
        (" busy", "", 29, Decimal("0"), 3),
        ("é", "É", 1, None, 7),
        ("quiet", "Quiet", 0, Decimal("90"), None),
        ("unused", "Quiet", 22, Decimal("-1"), 1),
    ]
    return write_tables(
        data_dir,
        workspaces=workspaces,
        scheduled_runs=runs,
        api_replies=_with_duplicates(rng, replies),
        responses=_with_duplicates(rng, responses),
        snapshot_history=_generate_history(rng),
        csv_exports=_generate_csv_files(),
        usage_facts=generate_edge_case_facts(rng),
        entity_records=_generate_entities(rng),
    )
