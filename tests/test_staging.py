"""Tests for flattening JSON with an unknown schema."""

import json
import re

import pytest

from tests.support import utc_timestamp, response, to_sorted_rows, run_sql, write_tables
from tidemark.audits.drift import result_schema_inference
from tidemark.jobs.staging import nested_tables_normalize, profile_struct_flatten
from tidemark.operators.nested import NameCollision, flatten_struct_columns
from tidemark.warehouse import Warehouse


def run_staging_job(spark, base_dir, location, *bodies, job=nested_tables_normalize):
    responses = [response("2025-07-20", "A", body) for body in bodies]
    return job(
        spark, write_tables(base_dir / "data", profile_responses=responses), location
    )


def flatten_record(record) -> dict:
    """Flatten a nested record one level at a time, to a maximum depth of five keys."""
    values_by_path = {(key,): value for key, value in record.items()}
    for _ in range(4):
        for path, value in list(values_by_path.items()):
            if isinstance(value, dict):
                values_by_path |= {
                    (*path, key): child
                    for key, child in values_by_path.pop(path).items()
                }
    column_names = {
        path: re.sub("(?<=[a-z0-9])(?=[A-Z])", "_", "__".join(path)).lower()
        for path in values_by_path
    }
    return {
        column_names[path]: value
        for path, value in values_by_path.items()
        if value not in (None, {})
    }


def read_successful_bodies(data_dir: str, response_type: str) -> dict[int, dict]:
    rows = run_sql(
        data_dir,
        f"SELECT response_id, body FROM checked_{response_type}_responses WHERE good",
    ).to_pylist()
    return {row["response_id"]: json.loads(row["body"]) for row in rows}


@pytest.mark.parametrize("split_size", ["128", "128m"])
def test_duplicate_failed_and_incomplete_responses_are_staged_at_most_once(
    spark, tmp_path, configure, split_size
):
    configure({"spark.sql.files.maxPartitionBytes": split_size})
    # Synthetic bodies, including one that is truncated.
    valid_body = '{"results": [{"n": 1}, {"n": null}]}'
    bodies = [
        valid_body,
        valid_body,
        None,
        "",
        valid_body[:-2],
        "[]",
        "{}",
        '{"results": null}',
    ]
    responses = [response("2025-07-20", "A", body) for body in bodies]
    responses += [
        response("2025-07-20", "A", valid_body, status) for status in (500, None)
    ]
    responses += [
        response("2025-07-20", None, valid_body),
        responses[0] | {"response_id": None},
    ]
    data_dir = write_tables(tmp_path / "data", result_responses=responses * 3)
    assert to_sorted_rows(nested_tables_normalize(spark, data_dir)) == [
        ("results", "n", 8, 4)
    ]


def test_flatten_preserves_literals_and_keeps_objects_beyond_max_depth_as_json(
    spark, tmp_path, location
):
    body = r"""{"ratio": 1.50, "big": 1E3, "text": "a\u00e5\n\"", "flag": false, "none": null, "hollow": {"x": {}},
        "list": [1],
        "a": {"b": {"c": {"d": {"gone": {}, "e": {"z": [1.0, null, {"n": null}], "y": null, "x": "å"}}}}}}"""
    flat_df = run_staging_job(
        spark, tmp_path, location, body, job=profile_struct_flatten
    )
    assert {name: value for _, name, value in to_sorted_rows(flat_df)} == {
        "ratio": "1.50",
        "big": "1E3",
        "text": 'aå\n"',
        "flag": "false",
        "a__b__c__d__e": '{"x":"å","z":[1.0,null,{}]}',
    }


def test_json_like_strings_are_not_parsed_as_json(spark, tmp_path, location):
    # Synthetic strings that resemble numbers, null fields and escape sequences.
    json_like_strings = [
        'x: 1.50, "y":null',
        "back\\",
        '{"a":null}',
        "[1.0]",
        "-0",
        "true",
        "$1 " * 20_000,
    ]
    fields = {f"k{i}": text for i, text in enumerate(json_like_strings)} | {
        '"z":null,': 0.5
    }
    body = json.dumps(
        {
            **fields,
            "a": {"b": {"c": {"d": {"e": {"first": None, **fields, "last": None}}}}},
        }
    )
    numeric_bodies = [
        f'{{"n": {number}}}' for number in ("-0", "10", "100.0", "1" + "0" * 40, "2e-0")
    ]
    rows = to_sorted_rows(
        run_staging_job(
            spark, tmp_path, location, body, *numeric_bodies, job=profile_struct_flatten
        )
    )
    expected = fields | {
        '"z":null,': "0.5",
        "a__b__c__d__e": json.dumps(fields, separators=",:", sort_keys=True),
    }
    assert {name: value for _, name, value in rows if name != "n"} == expected
    assert [
        f'{{"n": {value}}}' for _, name, value in rows if name == "n"
    ] == numeric_bodies


def test_same_key_can_hold_scalar_object_or_array(spark, tmp_path, location):
    bodies = [
        {"x": "text"},
        {"x": {"y": 1}},
        {"x": [True, {"z": 2}]},
        {"x": {}},
        {"x": 7},
    ]
    assert to_sorted_rows(run_staging_job(spark, tmp_path, location, *bodies)) == [
        ("profiles", "x", 5, 2),
        ("profiles", "x__y", 5, 1),
        ("profiles__x", "value", 2, 1),
        ("profiles__x", "z", 2, 1),
    ]
    flat_df = profile_struct_flatten(spark, str(tmp_path / "data"))
    assert [row[1:] for row in to_sorted_rows(flat_df)] == [
        ("x", "text"),
        ("x__y", "1"),
        ("x", "7"),
    ]


def test_infers_narrowest_compatible_column_type(spark, tmp_path, location):
    first_body = {
        "n": 1,
        "x": 1,
        "code": 1,
        "when": "2025-07-01T14:00:00+02:00",
        "huge": 2**63,
        "odd `key`.": True,
    }
    second_body = {"n": -(2**63), "x": 0.5, "code": "L1", "day": "2025-02-30T00:00:00Z"}
    run_staging_job(spark, tmp_path, location, first_body, second_body)
    staged_df = (
        Warehouse(spark, location)
        .read("staging.profiles")
        .drop("_load_id", "_row_id", "_waters_id")
    )
    assert staged_df.columns[1:] == [
        "code",
        "day",
        "huge",
        "n",
        "odd `key`.",
        "when",
        "x",
    ]
    assert [row[1:] for row in to_sorted_rows(staged_df)] == [
        ("1", None, 2.0**63, 1, True, utc_timestamp("2025-07-01T12:00"), 1.0),
        ("L1", "2025-02-30T00:00:00Z", None, -(2**63), None, None, 0.5),
    ]


def test_child_rows_reference_parent_rows_at_any_depth(spark, tmp_path, location):
    run_staging_job(
        spark,
        tmp_path,
        location,
        {"site": {"riskFactors": [{"tags": []}, {"tags": ["a", None, [1]]}]}},
    )
    warehouse = Warehouse(spark, location)
    (root,) = warehouse.read("staging.profiles").collect()
    assert (root["_load_id"], root["_waters_id"]) == ("20250720T000000Z", "A")
    factors = to_sorted_rows(warehouse.read("staging.profiles__site__risk_factors"))
    assert [factor[1:] for factor in factors] == [
        (root["_row_id"], 0),
        (root["_row_id"], 1),
    ]
    tags_df = warehouse.read("staging.profiles__site__risk_factors__tags").drop(
        "_row_id"
    )
    assert to_sorted_rows(tags_df) == [
        (factors[1][0], 0, "a"),
        (factors[1][0], 1, None),
        (factors[1][0], 2, "[1]"),
    ]


@pytest.mark.parametrize(
    "bodies",
    [
        [{"euType": 1}, {"eu_type": 2}],
        [{"a": {"b": 1}, "a__b": 2}],
        [{"a": {"b": [1]}}, {"a": [{"b": [2]}]}],
        [{"_row_id": 1}],
    ],
)
def test_name_collision_raises_before_any_table_is_written(
    spark, tmp_path, location, bodies
):
    with pytest.raises(NameCollision):
        run_staging_job(spark, tmp_path, location, *bodies)
    assert Warehouse(spark, location).tables() == []


def test_duplicate_key_keeps_last_value_without_dropping_response(
    spark, tmp_path, location
):
    # Synthetic record with duplicate keys.
    record = '{"algae": false, "algae": true, "x": {"a": 1, "a": 2}}'
    flat_df = run_staging_job(
        spark, tmp_path, location, record, job=profile_struct_flatten
    )
    assert [row[1:] for row in to_sorted_rows(flat_df)] == [
        ("algae", "true"),
        ("x__a", "2"),
    ]
    response_row = response("2025-07-20", "A", f'{{"results": [{record}]}}')
    fields_df = result_schema_inference(
        spark, write_tables(tmp_path / "results", result_responses=[response_row])
    )
    assert [row[:3] for row in to_sorted_rows(fields_df)] == [
        ("algae", "boolean", 1),
        ("x", "json", 1),
    ]


def test_typed_structs_flatten_to_same_column_names_as_json(spark):
    water_expr = "struct(1 AS typeId, struct(2 AS n) AS deep)"
    nested_df = spark.sql(
        f"SELECT struct({water_expr} AS bathingWater, array(3) AS list) AS doc"
    )
    flat_df = nested_df.select(flatten_struct_columns(nested_df, "doc", max_depth=2))
    assert flat_df.first().asDict() == {
        "bathing_water__type_id": 1,
        "bathing_water__deep": '{"n":2}',
    }
    with pytest.raises(NameCollision):
        flatten_struct_columns(
            spark.sql("SELECT struct(1 AS euType, 2 AS eu_type) AS doc"), "doc"
        )
