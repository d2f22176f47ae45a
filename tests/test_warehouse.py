from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_tables_equal,
    utc_timestamp,
    municipality,
    to_sorted_rows,
    write_tables,
)
from tidemark import scratch
from tidemark.functions.codes import Code, Lookup
from tidemark.jobs.seeds import ALIASES, KNOWN_ALIASES, store_geography, store_lookups
from tidemark.operators.constraints import (
    ConstraintViolation,
    check_constraints,
    not_null,
    primary_key,
    unique,
)
from tidemark.operators.relational import create_literal_df
from tidemark.sources.tables import SCHEMAS, read_table
from tidemark.warehouse import (
    Append,
    ConcurrentWriteError,
    Replace,
    ReplaceParts,
    TableReport,
    Warehouse,
)


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_replace_supports_query_on_same_table(spark, warehouse, location):
    warehouse.commit(Replace("core.t", spark.range(3)))
    reports = warehouse.replace(
        Replace(
            "core.t", warehouse.read("core.t").selectExpr("id + 1 AS id", "'x' AS note")
        )
    )
    assert reports == [TableReport("core.t", 3, {"id": "bigint", "note": "string"})]
    assert ids(Warehouse(spark, location).read("core.t")) == [1, 2, 3]


def test_commit_is_atomic_when_a_write_fails(spark, warehouse, location):
    warehouse.commit(Replace("core.a", spark.range(2)), bookmarks={"step": 1})
    failing_df = spark.range(2).selectExpr("assert_true(id = 0) IS NULL AS ok")
    with pytest.raises(Exception, match="is not true"):
        warehouse.commit(
            Replace("core.a", spark.range(9)),
            Append("core.b", failing_df),
            bookmarks={"step": 2},
        )
    reopened = Warehouse(spark, location)
    assert (
        reopened.tables(),
        ids(reopened.read("core.a")),
        reopened.bookmark("step"),
    ) == (["core.a"], [0, 1], 1)


def test_concurrent_write_raises_and_preserves_first_commit(spark, warehouse, location):
    concurrent_writer = Warehouse(spark, location)
    warehouse.commit(Append("raw.t", spark.range(1)))
    with pytest.raises(ConcurrentWriteError):
        concurrent_writer.commit(Append("raw.t", spark.range(5)))
    assert ids(Warehouse(spark, location).read("raw.t")) == [0]


def test_replace_parts_overwrites_only_specified_partitions(spark, warehouse):
    partition_expr = F.expr("id div 10")
    warehouse.commit(ReplaceParts("raw.t", spark.range(5, 30, 10), partition_expr, []))
    warehouse.commit(
        ReplaceParts("raw.t", spark.range(11, 13), partition_expr, ["1", "2"])
    )
    assert ids(warehouse.read("raw.t")) == [5, 11, 12] and ids(
        warehouse.read("raw.t", ["0"])
    ) == [5]
    with pytest.raises(ValueError, match="not being replaced"):
        warehouse.commit(ReplaceParts("raw.t", spark.range(1), partition_expr, ["1"]))
    assert warehouse.report("raw.t").row_count == 3


def test_append_supports_schema_evolution_and_type_widening(spark, warehouse):
    def append_row(schema: str, *row) -> None:
        warehouse.commit(Append("raw.t", create_literal_df(spark, schema, [row])))

    append_row(
        "n int, code bigint, `a.b` timestamp",
        1,
        2**53 + 1,
        utc_timestamp("2025-07-01T12:00"),
    )
    append_row("n int, code double", 2, 12.0)
    assert dict(warehouse.read("raw.t").dtypes)["code"] == "double"
    append_row("n int, code string, `a.b` string", 3, "L7", "soon")
    expected = [
        (1, str(2**53 + 1), "2025-07-01T12:00:00Z"),
        (2, "12", None),
        (3, "L7", "soon"),
    ]
    assert to_sorted_rows(warehouse.read("raw.t")) == expected


def test_tables_are_published_to_the_catalog(spark, location, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "existing"))
    warehouse = Warehouse(spark, location)
    warehouse.publish("published_")
    warehouse.adopt("raw.t", str(tmp_path / "existing"), spark.range(0).schema)
    for start in (2, 3):
        warehouse.commit(
            Append(
                "raw.t", spark.range(start, start + 1).withColumn("note", F.lit("new"))
            )
        )
    by_year = spark.range(4).selectExpr("int(2020 + id) AS year", "id")
    warehouse.commit(
        Replace("core.by_year", by_year, partition_by="year"),
        Replace("mart.nothing", spark.range(0)),
    )
    for table in warehouse.tables():
        assert_tables_equal(spark.table(f"published_{table}"), warehouse.read(table))
    assert ids(spark.table("published_raw.t")) == [0, 1, 2, 3]


def test_unused_folders_are_listed_but_not_deleted(spark, warehouse):
    warehouse.commit(
        Replace("core.t", spark.range(1)),
        ReplaceParts("raw.t", spark.range(2), F.col("id"), []),
    )
    assert warehouse.unused_folders() == []
    old_snapshot = warehouse.read("core.t")
    warehouse.commit(
        Replace("core.t", spark.range(2)),
        ReplaceParts("raw.t", spark.range(1), F.col("id"), ["0"]),
    )
    table_dir, partition_dir = map(Path, warehouse.unused_folders())
    assert (table_dir.parent.parent.name, partition_dir.name) == (
        "core",
        "table_part=0",
    )
    assert not any(
        f"{partition_dir.parent.name}/{partition_dir.name}" in file
        for file in warehouse.read("raw.t").inputFiles()
    )
    assert ids(old_snapshot) == [0]


def test_stage_writes_to_configured_checkpoint_dir(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            scratch.CHECKPOINT_SETTING: str(tmp_path),
        }
    )
    assert all(
        str(tmp_path) in file for file in scratch.stage(spark.range(2)).inputFiles()
    )


def test_check_constraints_counts_violating_rows(spark):
    df = create_literal_df(
        spark, "k string", [("a",), ("a",), ("",), (None,), (None,), (None,)]
    )
    report = check_constraints(
        [not_null("t", df, "k"), primary_key("t", df, "k"), unique("t", df, "k")]
    )
    assert to_sorted_rows(report.select("kind", "violating_rows")) == [
        ("not_null", 3),
        ("primary_key", 5),
        ("unique", 2),
    ]


@pytest.mark.parametrize(
    "aliases", [[("a", "x"), ("a", "y")], [(None, "x")], [("a", None)]]
)
def test_invalid_aliases_do_not_overwrite_stored_aliases(
    spark, warehouse, tmp_path, aliases
):
    data_dir = write_tables(
        tmp_path, municipality_master=[municipality("Habo", "East")]
    )
    master = read_table(spark, data_dir, "municipality_master")
    store_geography(warehouse, master)
    with pytest.raises(ConstraintViolation):
        store_geography(
            warehouse,
            master,
            create_literal_df(spark, SCHEMAS["municipality_aliases"], aliases),
        )
    assert to_sorted_rows(warehouse.read(ALIASES)) == list(KNOWN_ALIASES)


@pytest.mark.parametrize(
    "second", [Code(1, "b", "B", 2), Code(2, "a", "B", 2), Code(2, "b", None, 2)]
)
def test_invalid_lookup_is_not_written(warehouse, second):
    with pytest.raises(ConstraintViolation):
        store_lookups(
            warehouse,
            {
                Lookup("trial", (Code(1, "a", "A", 1), second)): (
                    "core.trial",
                    "trial_id",
                )
            },
        )
    assert warehouse.tables() == []
