"""Tests for validating and flattening raw documents. The malformed documents are synthetic."""

from __future__ import annotations

from kerbline import schemas
from kerbline.operators import documents
from tests.support import make_df, get_physical_plan, collect_sorted_rows


def with_vehicle(fields: str) -> str:
    return '{"l": [{"vs": [{' + fields + "}]}]}"


def make_documents_df(spark, payloads):
    rows = [
        (f"dt=d/hh=h/{i}.json", None, payload) for i, payload in enumerate(payloads)
    ]
    return make_df(spark, schemas.DOCUMENTS, rows)


def test_triage_assigns_expected_status_to_each_payload(spark):
    payloads_by_status = {
        "blank": ["", " \t\r\n", "null", " NuLL\n"],
        "invalid": [
            "{",
            "{} x",
            "{}]}",
            "{},{}",
            "{'hr': 'a'}",
            with_vehicle('"py": NaN'),
        ],
        "wrong_type": [
            "[]",
            "7",
            '{"hr": true}',
            '{"l": ""}',
            '{"l": {}}',
            '{"l": [7]}',
            '{"l": [{"sl": 1.0}]}',
            '{"l": [{"sl": "1"}]}',
            '{"l": [{"lt1": ["x"]}]}',
            *map(
                with_vehicle,
                ['"p": 1.0', '"p": 1e2', '"ta": {}', '"a": "true"', '"a": 1'],
            ),
            *map(
                with_vehicle, ['"py": "1.5"', '"py": "NaN"', '"px": ""', '"p": -1e999']
            ),
        ],
        "no_vehicles": [
            "{}",
            '{"l": null}',
            '{"l": [null, {}, {"vs": []}, {"vs": [null]}]}',
        ],
        "ok": [
            with_vehicle(""),
            with_vehicle('"p": "1.5", "ta": "{}"'),
            with_vehicle('"p": 123456789012345678901, "ta": "true"'),
            with_vehicle('"p": null, "other": [1.5], "py": 1, "py": 2'),
        ],
    }
    expected = {
        payload: status
        for status, payloads in payloads_by_status.items()
        for payload in payloads
    }

    triaged_df = documents.triage(make_documents_df(spark, expected))

    assert dict(collect_sorted_rows(triaged_df, "payload", "status")) == expected


def test_content_errors_take_precedence_over_partition_path_errors(spark):
    valid_payload = with_vehicle("")
    rows = [
        ("a.json", None, "{"),
        ("b.JSON", None, ""),
        ("dt=1/c.json", None, valid_payload),
    ]

    triaged_df = documents.triage(make_df(spark, schemas.DOCUMENTS, rows))

    assert collect_sorted_rows(
        triaged_df, "file_path", "dt", "status", "n_positions"
    ) == [
        ("a.json", None, "invalid", 0),
        ("b.JSON", None, "not_json", 0),
        ("dt=1/c.json", "1", "misplaced", 0),
    ]


def test_flattening_preserves_raw_values(spark):
    payload = r"""{"hr": 7, "l": [{"c": " São ", "sl": 2, "lt0": "", "lt1": null, "vs": [
        {"p": 123456789012345678901, "a": false, "ta": "x", "py": 999, "px": -46.1}, null, {}, {}
    ]}]}"""
    line_values = ("d", "h", "7", " São ", "", None, 2)

    assert collect_sorted_rows(
        documents.extract_positions(make_documents_df(spark, [payload]))
    ) == [
        (*line_values, None, None, None, None, None),
        (*line_values, None, None, None, None, None),
        (*line_values, "123456789012345678901", False, "x", 999.0, -46.1),
    ]


def test_filters_do_not_duplicate_json_parsing(spark):
    plan = get_physical_plan(
        documents.extract_positions(make_documents_df(spark, ["{}"]))
    )

    assert sum("from_json" in operator for operator in plan.splitlines()) == 1
