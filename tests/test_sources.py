import csv
import json

import pytest
from pyspark.errors import SparkRuntimeException

from tests.support import (
    utc_timestamp,
    municipality,
    response,
    to_sorted_rows,
    write_tables,
)
from tidemark.cli import main
from tidemark.sources.listings import validate_landed_listings
from tidemark.sources.responses import parse_bodies
from tidemark.sources.tables import SCHEMAS, read_municipality_csv, read_table

MASTER_COLUMNS = [
    column.split()[0] for column in SCHEMAS["municipality_master"].split(",")
]


def test_parse_bodies_requires_single_json_object_and_status_200(spark, tmp_path):
    valid_bodies = ["{}", ' {"a": 1}\n', '{"other": [{"x": "]}"}]}', '{"a": null}']
    # Synthetic bodies that are intentionally invalid.
    invalid_bodies = [
        "",
        None,
        "null",
        "12",
        '"x"',
        "[]",
        "[{}]",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]}",
        '{"a": 1',
        "{'a': 1}",
    ]
    invalid_bodies += [
        '{"x": NaN}',
        '{"x": tru}',
        '{"x": [1,}',
        '{"x": "\\q"}',
        '{"a": 1,}',
        "<html>503</html>",
    ]
    invalid_bodies += ['{"a": 1}],"x":[1', '{},null],"x":[1', "{},null]}"]
    rows = [response("2025-07-16", "good", body) for body in valid_bodies]
    rows += [response("2025-07-16", "failed", body) for body in invalid_bodies]
    rows += [
        response("2025-07-16", "failed", "{}", status) for status in (None, 201, 500)
    ]
    responses_df = read_table(
        spark, write_tables(tmp_path, result_responses=rows + rows), "result_responses"
    )
    for body_schema in (
        "struct<a: bigint>",
        "struct<unused: string>",
        "map<string, variant>",
    ):
        status_df = parse_bodies(responses_df, body_schema).selectExpr(
            "response_id", "if(doc IS NULL, 'failed', 'good')"
        )
        assert to_sorted_rows(status_df) == [
            (row["response_id"], row["_waters_id"]) for row in rows
        ]


def test_strict_validation_reports_record_with_empty_id(spark, tmp_path, capsys):
    def write_listing(response_id: int, *waters: dict) -> None:
        body = json.dumps(
            {"waters": [{"id": "outdated", "bathingWater": water} for water in waters]}
        )
        record = {
            "response_id": response_id,
            "load_ts": "2025-07-16T02:00:00Z",
            "status": 200,
            "body": body,
        }
        (tmp_path / f"{response_id}.json").write_text(json.dumps(record))

    write_listing(1, {"id": " ", "name": "Udden"})
    valid_df = validate_landed_listings(spark, tmp_path, strict=True)
    assert to_sorted_rows(valid_df) == [
        (1, 0, utc_timestamp("2025-07-16T02:00"), " ", "Udden", None)
    ]
    write_listing(2, {"id": "A"}, {"id": "", "name": "Viken"})
    with pytest.raises(
        SparkRuntimeException,
        match=r"Record 1 of listing response 2 \(Viken\).*empty_id",
    ):
        validate_landed_listings(spark, tmp_path, strict=True).count()
    main(["check-listings", str(tmp_path)])
    assert "empty_id" in capsys.readouterr().out


def test_seed_csv_preserves_string_values(spark, tmp_path):
    names = [
        "Håbo",
        "Habo",
        " padded ",
        'Lilla "Viken", norra',
        "back\\slash",
        "two\nlines",
        "",
        "NULL",
        "#hash",
    ]
    with open(tmp_path / "master.csv", "w", encoding="utf-8", newline="") as file:
        writer = csv.DictWriter(file, MASTER_COLUMNS, quoting=csv.QUOTE_NONNUMERIC)
        writer.writeheader()
        writer.writerows(municipality(name, "East") for name in names)
    master_df = read_municipality_csv(spark, tmp_path / "master.csv")
    assert [row.municipality for row in master_df.collect()] == names


def test_seed_csv_with_reordered_columns_is_rejected(spark, tmp_path):
    (tmp_path / "master.csv").write_text(
        ",".join(reversed(MASTER_COLUMNS)) + "\n" + ",".join("1" * 11) + "\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        read_municipality_csv(spark, tmp_path / "master.csv").collect()
