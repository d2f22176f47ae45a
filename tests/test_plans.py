"""Check that physical plans scale to large inputs: scan counts, shuffles, pushdown and skew handling."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support import (
    assert_tables_equal,
    utc_timestamp,
    land,
    get_formatted_plan,
    response,
    sample,
    write_tables,
)
from tidemark.analytics.counts import site_rolling_geomean
from tidemark.analytics.episodes import fail_recovery_times
from tidemark.audits.loads import load_lineage_audit
from tidemark.audits.tables import repeated_samples
from tidemark.jobs.refresh import RefreshRunner
from tidemark.jobs.results import results_late_upsert
from tidemark.jobs.rollback import warehouse_rollback
from tidemark.jobs.staging import parse_root_records
from tidemark.jobs.star import fact_water_samples, store_fact
from tidemark.models.risk import bacteria_risk_model, bloom_risk_model
from tidemark.models.temperature import water_temp_model
from tidemark.names import FACT, RESULTS
from tidemark.operators.history import merge_snapshots
from tidemark.operators.running import (
    SLICE_MICROS,
    accumulate_all_preceding_rows,
    over_earlier_rows,
    up_to_each_time,
)
from tidemark.operators.skew import (
    HOT_KEY_ROWS_CONF,
    find_hot_keys,
    salted_join,
    repartition_small_scan,
)
from tidemark.operators.tallies import count_join_pairs, count_join_pairs_with_distinct
from tidemark.plans.dashboard import season_kpis
from tidemark.plans.dimension import read_sites_with_geography
from tidemark.plans.fact import filter_by_year_range, read_fact
from tidemark.plans.seasons import build_weekly_counts
from tidemark.sources.results import parse_result_records
from tidemark.sources.tables import read_responses, read_table
from tidemark.warehouse import Append, Warehouse

NUM_ROWS = 60_000


@pytest.fixture
def skewed(spark, configure):
    """Return a DataFrame with key 0 in a third of its rows, and configure Spark to treat small inputs as large."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.shuffle.partitions": "32",
            HOT_KEY_ROWS_CONF: "1000",
        }
    )
    return spark.range(0, NUM_ROWS, 1, 16).selectExpr(
        "id",
        "if(id % 3 = 0, 0, id % 3000) AS key",
        f"(id - 30000) * {SLICE_MICROS // 200} AS micros",
        "id AS amount",
    )


def largest_partition_share(df) -> float:
    partition_sizes = (
        df.withColumn("task", F.spark_partition_id()).toPandas().task.value_counts()
    )
    return partition_sizes.max() / partition_sizes.sum()


@pytest.fixture
def executed(spark, monkeypatch) -> list[str]:
    """Capture the plan of every DataFrame that is written, checkpointed, counted or collected during a test."""
    plans = []

    def patch_action(cls, method_name: str, get_df) -> None:
        original = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            plans.append(get_formatted_plan(get_df(self)))
            return original(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    patch_action(DataFrameWriter, "parquet", lambda writer: writer._df)
    for method_name in ("checkpoint", "collect", "count", "toArrow"):
        patch_action(type(spark.range(0)), method_name, lambda df: df)
    return plans


def test_fact_plan_has_no_join_or_shuffle(spark, realistic, warehouse, executed):
    assert not re.search(
        "Exchange|Join", get_formatted_plan(read_fact(spark, realistic))
    )
    warehouse.commit(Append(RESULTS, read_table(spark, realistic, "raw_results")))
    store_fact(warehouse)
    assert "is_bloom" in executed[-1] and not re.search("Exchange|Join", executed[-1])


@pytest.mark.parametrize(
    "job, n_samples", [(warehouse_rollback, 5_400), (fact_water_samples, 6_000)]
)
def test_fact_write_limits_rows_per_task(
    spark, tmp_path, location, monkeypatch, job, n_samples
):
    monkeypatch.setattr("tidemark.jobs.star.FACT_ROWS_PER_TASK", 300)
    times = ["2023-07-01"] * 3_000 + [
        f"2024-07-{day:02d}" for day in range(1, 25)
    ] * 100
    earlier_results = [sample("A", time, _load_id="20240725T020000Z") for time in times]
    results = earlier_results + [sample("A", "2025-07-01") for _ in range(600)]
    data_dir = write_tables(tmp_path / "data", raw_results=results)
    job(spark, data_dir, location)

    fact_df = Warehouse(spark, location).read(FACT, file_column="file")
    task_counts_df = fact_df.groupBy(
        F.regexp_extract("file", r"/part-(\d+)-", 1)
    ).count()
    assert max(n_rows for _, n_rows in task_counts_df.collect()) <= 450
    assert_tables_equal(
        fact_df.drop("file"),
        read_fact(spark, data_dir).orderBy("taken_at").limit(n_samples),
    )


def test_fact_rebuild_scans_timestamps_once_and_full_rows_once(
    tmp_path, warehouse, monkeypatch, executed
):
    monkeypatch.setattr("tidemark.jobs.star.FACT_ROWS_PER_TASK", 10)
    results = [sample("A", f"{year}-07-01") for year in range(2000, 2025)]
    runner = RefreshRunner(
        warehouse, write_tables(tmp_path / "data", raw_results=results)
    )
    assert [(report.table, report.row_count) for report in runner.core_facts()] == [
        (RESULTS, 25),
        (FACT, 25),
    ]

    plans = "".join(plan for plan in executed if "raw_results" in plan)
    timestamp_schema, row_schema = re.findall(r"ReadSchema: struct<(.*)>", plans)
    assert (
        timestamp_schema == "taken_at:timestamp"
        and "water_temp" in row_schema
        and "rangepartitioning" not in plans
    )


def test_time_range_partitioning_preserves_edge_case_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tidemark.jobs.star.FACT_ROWS_PER_TASK", 3)
    times = [
        "1969-12-31T23:59:59.5",
        "1970-01-01",
        "2024-12-31T23:59:59",
        "2025-01-01",
        "9999-12-30",
    ]
    results = [sample("A", time) for time in times]
    results += [
        results[3] | {column: None} for column in ("taken_at", "_row_id", "_waters_id")
    ] + [{}]
    data_dir = write_tables(tmp_path / "data", raw_results=results * 2)
    assert_tables_equal(fact_water_samples(spark, data_dir), read_fact(spark, data_dir))


@pytest.mark.parametrize("query", [site_rolling_geomean, fail_recovery_times])
def test_reports_scan_results_once_when_a_site_is_a_hot_key(
    spark, realistic, configure, executed, query
):
    configure({HOT_KEY_ROWS_CONF: "1000"})
    query(spark, realistic).toArrow()
    assert (
        "_slice" in executed[-1]
        and len(re.findall(r"Location: .*raw_results", "".join(executed))) == 1
    )


@pytest.mark.parametrize(
    "query, n_scans",
    [
        (load_lineage_audit, 2),
        (repeated_samples, 2),
        (water_temp_model, 3),
        # One scan of the training years, then two of the later years: hot key detection and scoring.
        (bloom_risk_model, 3),
        (bacteria_risk_model, 3),
    ],
)
def test_hot_key_detection_reuses_existing_counts_instead_of_rescanning(
    spark, realistic, configure, executed, query, n_scans
):
    configure({HOT_KEY_ROWS_CONF: "1"})
    query(spark, realistic).toArrow()
    assert (
        "_salt" in executed[-1]
        and len(re.findall(r"Location: .*raw_results", "".join(executed))) == n_scans
    )


def test_responses_are_deduplicated_without_shuffling_bodies(
    spark, realistic, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "16k"})
    plan = get_formatted_plan(
        parse_result_records(read_table(spark, realistic, "result_responses"))
    )
    (exchange,) = re.findall(r"\) Exchange\n.*\n.*", plan)
    assert "body" not in exchange and "hashpartitioning(response_id" in exchange


@pytest.mark.parametrize("resource", ["results", "profiles"])
@pytest.mark.parametrize("split_size", ["4k", "128m"])
def test_untyped_bodies_are_shuffled_once_before_parsing(
    spark, realistic, configure, executed, resource, split_size
):
    configure({"spark.sql.files.maxPartitionBytes": split_size})
    parse_root_records(resource, read_responses(spark, realistic, resource))
    (plan,) = executed
    (exchange_node_id,) = re.findall(r"\((\d+)\) Exchange\n", plan)
    (parse_node_id,) = re.findall(r"\((\d+)\) Generate.*\n.*\n.*from_json", plan)
    assert int(exchange_node_id) < int(parse_node_id)


def test_upsert_shuffles_each_side_once_for_both_join_and_write(
    spark, tmp_path, location, executed
):
    data_dir = write_tables(tmp_path / "data", raw_results=[sample("A", "2025-07-01")])
    for load_date in ("2025-07-16", "2025-07-17"):
        land(
            data_dir,
            "result_responses",
            [response(load_date, "A", {"results": [{"takenAt": "2025-07-01T00:00Z"}]})],
        )
        executed.clear()
        results_late_upsert(spark, data_dir, location)
        (plan,) = [plan for plan in executed if "FullOuter" in plan]
        assert plan.count(") Exchange\n") == 2


def test_snapshot_merge_shuffles_once_on_content_hash(spark):
    df = spark.range(9).selectExpr(
        "id", "'r' _row_id", "'l' _load_id", "now() _valid_from", "now() load_ts"
    )
    plan = get_formatted_plan(
        merge_snapshots(df, df, ["id"], [utc_timestamp("2025-07-16")])
    )
    assert re.findall(r"hashpartitioning\((\w+)#\d+, \d+\)", plan) == ["_content_id"]


def test_weekly_counts_scan_five_result_columns_once(spark, realistic):
    plan = get_formatted_plan(
        build_weekly_counts(
            read_fact(spark, realistic), read_sites_with_geography(spark, realistic)
        )
    )
    (columns,) = re.findall(r"ReadSchema: struct<(.*taken_at.*)>", plan)
    assert len(columns.split(",")) == 5


def test_filters_on_derived_columns_are_pushed_down(spark, realistic):
    assert re.search(
        r"PushedFilters: .*EqualTo\(algal_id,3\)",
        get_formatted_plan(read_fact(spark, realistic).where("is_bloom")),
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(taken_at",
        get_formatted_plan(season_kpis(spark, realistic)),
    )
    fact_df = fact_water_samples(spark, realistic)
    assert re.search(
        r"PartitionFilters: .*sample_year",
        get_formatted_plan(filter_by_year_range(fact_df, 2025, 2025)),
    )


def test_response_body_is_parsed_once_without_a_shuffle(spark, realistic, configure):
    configure({"spark.sql.files.maxPartitionBytes": "16k"})
    records_df = parse_result_records(
        read_table(spark, realistic, "result_responses"), keep_copies=True
    )
    plan = get_formatted_plan(records_df.where("taken_at IS NOT NULL AND algal_id = 3"))
    assert plan.count("from_json") == 1 and "Exchange" not in plan


def test_scan_with_enough_partitions_is_not_repartitioned(spark):
    partitioned_df = spark.range(0, 100, 1, 8)
    assert repartition_small_scan(partitioned_df) is partitioned_df


def test_salted_join_distributes_hot_key_without_aqe_skew_join(
    spark, skewed, configure
):
    configure({"spark.sql.adaptive.skewJoin.enabled": "false"})
    lookup_df = spark.range(2000).selectExpr("id div 2 AS key", "id AS version")
    assert find_hot_keys(skewed, "key") == [0]
    salted_df = salted_join(skewed, lookup_df, ["key"], spread_by=["id"])
    unsalted_df = skewed.join(lookup_df, "key", "left").select(salted_df.columns)
    assert_tables_equal(salted_df, unsalted_df)
    assert (
        largest_partition_share(salted_df)
        < 0.1
        < 0.3
        < largest_partition_share(unsalted_df)
    )


def test_hot_key_threshold_defaults_to_average_partition_size(spark, configure):
    df = spark.range(1_200_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 12 = 1 THEN -2 ELSE id END AS key"
    )
    assert find_hot_keys(df, "key") == [-1]
    configure({"spark.sql.shuffle.partitions": "32"})
    assert find_hot_keys(df, "key") == [-1, -2]
    assert find_hot_keys(spark.range(100).selectExpr("1 AS key"), "key") == []


def test_join_pairs_are_counted_without_materializing_many_to_many_join(spark, skewed):
    dimension_df = spark.range(200_000).selectExpr(
        "if(id < 2000, id, 0) AS key", "id % 2 AS kind"
    )
    fact_df = skewed.withColumn("slot", F.col("id") % 5)
    count_conditions = {"n": "true", "n_large": "amount >= 30000"}
    counts_df = count_join_pairs(
        fact_df, dimension_df, ["kind"], ["slot"], count_conditions, on="key"
    )
    assert_tables_equal(
        counts_df,
        count_join_pairs_with_distinct(
            fact_df, dimension_df, ["kind"], ["slot"], count_conditions, on="key"
        ),
    )
    n_non_hot_pairs = sum(i % 3 > 0 and i % 3000 < 2000 for i in range(NUM_ROWS))
    assert (
        counts_df.agg(F.sum("n")).first()[0]
        == NUM_ROWS // 3 * 198_001 + n_non_hot_pairs
    )


def test_salted_join_to_aggregate_detects_hot_keys_from_probe_input(skewed):
    key_counts_df = skewed.groupBy("key").count()
    salted_df = salted_join(
        skewed.distinct(), key_counts_df, ["key"], spread_by=["id"], probe=skewed
    )
    assert (
        largest_partition_share(salted_df)
        < 0.1
        < 0.3
        < largest_partition_share(skewed.join(key_counts_df, "key"))
    )


def test_salted_join_detects_hot_keys_from_precomputed_counts(skewed):
    key_counts_df = skewed.groupBy("key").count()
    salted_df = salted_join(
        skewed, key_counts_df, ["key"], spread_by=["id"], size="count"
    )
    assert find_hot_keys(key_counts_df, "key", size="count") == [0]
    assert_tables_equal(
        salted_df, skewed.join(key_counts_df, "key").select(salted_df.columns)
    )
    assert largest_partition_share(salted_df) < 0.1


@pytest.mark.parametrize("scan", [over_earlier_rows, up_to_each_time])
def test_running_totals_distribute_hot_key_across_partitions(skewed, scan):
    unsliced_df, sliced_df = (
        scan(skewed, "key", "micros", {"amount": F.sum}, hot_keys)
        for hot_keys in ([], [0])
    )
    assert_tables_equal(sliced_df, unsliced_df)
    assert (
        largest_partition_share(sliced_df)
        < 0.1
        < 0.3
        < largest_partition_share(unsliced_df)
    )


def test_running_totals_distribute_hot_key_with_identical_timestamps(skewed, configure):
    configure({"spark.sql.adaptive.skewJoin.enabled": "false"})
    same_timestamp_df = skewed.withColumn("micros", F.expr("if(key = 0, 0, micros)"))
    unsliced_df, sliced_df = (
        up_to_each_time(same_timestamp_df, "key", "micros", {"amount": F.sum}, hot_keys)
        for hot_keys in ([], [0])
    )
    assert_tables_equal(sliced_df, unsliced_df)
    assert largest_partition_share(sliced_df) < 0.1


def test_global_running_total_is_distributed_across_partitions(skewed):
    totals_df = accumulate_all_preceding_rows(
        skewed.select("id", "amount"), "id", {"amount": F.sum}
    )
    assert_tables_equal(
        totals_df,
        skewed.selectExpr("id", "if(id = 0, NULL, id * (id - 1) div 2) AS amount"),
    )
    assert largest_partition_share(totals_df) < 0.3
