"""Validate sketches, confidence intervals and models against exact values and held-out data."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_tables_equal,
    read_rows,
    to_sorted_rows,
    run_sql,
    sample,
    write_tables,
)
from tidemark.analytics.counts import approx_count_quantiles
from tidemark.analytics.estimates import approx_site_coverage, fail_rate_bootstrap
from tidemark.models.risk import bacteria_risk_model, bloom_risk_model
from tidemark.models.segments import site_risk_segments
from tidemark.models.temperature import water_temp_model
from tidemark.operators.kmeans import with_segments
from tidemark.operators.relational import create_literal_df
from tidemark.operators.sketches import (
    build_sketches,
    estimate_cardinality,
    merge_sketches,
)
from tidemark.scratch import stage

SHARE_COLUMNS = ["bloom_share", "warning_share", "fail_share"]


@pytest.fixture(params=["sf0.1", "messy"])
def data_dir(request, data_root, messy) -> str:
    return messy if request.param == "messy" else str(data_root / request.param)


def copy_with_modified_samples(data_dir: str, output_dir, get_overrides) -> str:
    """Copy the tables to ``output_dir``, updating each sample with the values returned by ``get_overrides``."""
    unchanged_tables = {
        name: read_rows(data_dir, name)
        for name in ("raw_profiles", "municipality_master", "municipality_aliases")
    }
    return write_tables(
        output_dir,
        raw_results=[
            row | get_overrides(row) for row in read_rows(data_dir, "raw_results")
        ],
        **unchanged_tables,
    )


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_approx_site_counts_are_within_tolerance_at_every_rollup_level(spark, data_dir):
    exact = run_sql(
        data_dir,
        """SELECT sample_year, sample_week, count(*), count(DISTINCT id) FROM fact_water_samples
           WHERE has_algae_data OR has_bacteria_data GROUP BY ROLLUP (sample_year, sample_week)""",
    )
    estimated = to_sorted_rows(approx_site_coverage(spark, data_dir).drop("level"))
    for (*period, estimate), (*exact_period, n_sites) in zip(
        estimated, to_sorted_rows(exact), strict=True
    ):
        assert period == exact_period and abs(estimate - n_sites) <= max(
            2, 0.05 * n_sites
        )


@pytest.mark.usefixtures("every_busy_key_is_hot")
def test_regional_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    counts = run_sql(
        data_dir,
        """SELECT nuts2_name, sample_year, indicator, list(value ORDER BY value)
           FROM bacteria_counts JOIN placed_sites USING (id) GROUP BY ALL""",
    )
    for row, (*group, values) in zip(
        to_sorted_rows(approx_count_quantiles(spark, data_dir)),
        to_sorted_rows(counts),
        strict=True,
    ):
        n = len(values)
        assert list(row[:5]) == [*group, n, values[-1]] and list(row[5:]) == sorted(
            row[5:]
        )
        for q, estimate in zip((0.5, 0.9, 0.95, 0.99), row[5:]):
            assert estimate in (
                value
                for rank, value in enumerate(values, 1)
                if abs(rank - q * n) <= 0.002 * n + 1
            )


def test_bootstrap_intervals_match_direct_site_resampling(spark, data_dir):
    site_counts = run_sql(
        data_dir,
        """SELECT region, water_type, count(*), count(*) FILTER (is_bacteria_fail) FROM site_samples
           WHERE has_bacteria_data AND region IS NOT NULL AND water_type IS NOT NULL GROUP BY region, water_type, id""",
    )
    groups = defaultdict(list)
    for region, water_type, *counts in to_sorted_rows(site_counts):
        groups[region, water_type].append(counts)
    result = fail_rate_bootstrap(spark, data_dir).collect()
    assert {row[:2] for row in result} == groups.keys()
    for row in result:
        samples, fails = np.array(groups[row[:2]]).T
        assert row[2:6] == (
            len(samples),
            samples.sum(),
            fails.sum(),
            100 * fails.sum() / samples.sum(),
        )
        if len(samples) < 20:
            assert row.low_pct is None and row.high_pct is None
            continue
        indices = np.random.default_rng(0).integers(
            len(samples), size=(10_000, len(samples))
        )
        bounds = np.percentile(
            100 * fails[indices].sum(axis=1) / samples[indices].sum(axis=1),
            [0.5, 6, 94, 99.5],
        )
        assert (
            bounds[0] <= row.low_pct <= bounds[1]
            and bounds[2] <= row.high_pct <= bounds[3]
        )


@pytest.mark.parametrize("query", [fail_rate_bootstrap, site_risk_segments])
def test_randomized_queries_do_not_depend_on_partitioning(
    spark, realistic, configure, query
):
    baseline = to_sorted_rows(query(spark, realistic))
    configure(
        {"spark.sql.shuffle.partitions": "5", "spark.sql.adaptive.enabled": "false"}
    )
    assert to_sorted_rows(query(spark, realistic)) == baseline


@pytest.mark.parametrize(
    ("model", "scored_rows", "least_area"),
    [
        (
            bloom_risk_model,
            "is_bloom FROM fact_water_samples WHERE has_algae_data",
            0.72,
        ),
        (
            bacteria_risk_model,
            "(is_bacteria_fail OR is_bacteria_warning) IS TRUE FROM fact_water_samples WHERE has_bacteria_data",
            0.74,
        ),
    ],
    ids=["bloom", "bacteria"],
)
def test_risk_models_rank_held_out_seasons_without_label_leakage(
    spark, realistic, tmp_path, model, scored_rows, least_area
):
    scored = to_sorted_rows(model(spark, realistic))
    expected = run_sql(
        realistic, f"SELECT _row_id, id, {scored_rows} AND sample_year >= 2024"
    )
    assert [row[:3] for row in scored] == to_sorted_rows(expected)
    labels, probabilities = (
        pd.Series([row[column] for row in scored]) for column in (2, 3)
    )
    assert (
        probabilities.between(0, 1).all()
        and area_under_curve(labels, probabilities) >= least_area
    )
    assert 1 / 1.3 < probabilities.mean() / labels.mean() < 1.3

    def flip_labels(row: dict) -> dict:
        algal = row["algal_id"]
        ecoli = row["escherichia_coli_assess_id"]
        flipped = {
            "algal_id": {3: 4, 4: 3}.get(algal, algal),
            "escherichia_coli_assess_id": {1: 3, 3: 1}.get(ecoli, ecoli),
        }
        return flipped if row["taken_at"].year >= 2024 else {}

    assert [
        row[3]
        for row in to_sorted_rows(
            model(spark, copy_with_modified_samples(realistic, tmp_path, flip_labels))
        )
    ] == list(probabilities)


@pytest.mark.parametrize(
    "history", [[], [sample("A", "2020-07-01")] * 3], ids=["no history", "no event"]
)
def test_models_predict_with_empty_or_single_class_training_data(
    spark, tmp_path, history
):
    data_dir = write_tables(
        tmp_path,
        raw_results=[*history, sample("A", "2024-07-01"), sample("B", "2025-01-05")],
    )
    assert [
        0 < row.bloom_probability < 1
        for row in bloom_risk_model(spark, data_dir).collect()
    ] == [True, True]
    assert {row[1:] for row in water_temp_model(spark, data_dir).collect()} == {
        ("missing", None, 15.0, 15.0)
    }


def test_temperature_model_outperforms_mean_baseline_on_held_out_days(spark, realistic):
    result = water_temp_model(spark, realistic).toPandas()
    train, test = (result[result.role == role] for role in ("train", "test"))
    rmse, baseline_rmse = (
        np.sqrt(((test.measured_temp - prediction) ** 2).mean())
        for prediction in (test.predicted_temp, train.measured_temp.mean())
    )
    assert len(test) > 1000 and rmse < 0.55 * baseline_rmse


@pytest.mark.usefixtures("every_busy_key_is_hot")
def test_temperature_model_predicts_every_sample_from_training_rows_only(
    spark, messy, tmp_path
):
    result = water_temp_model(spark, messy).toArrow()
    roles_sql = """SELECT _row_id,
        CASE WHEN celsius IS NULL THEN 'missing' WHEN day(sample_date) % 5 = 0 THEN 'test' ELSE 'train' END AS role,
        celsius AS measured_temp
        FROM (SELECT *, if(water_temp BETWEEN -2 AND 40, water_temp, NULL) AS celsius FROM fact_water_samples)"""
    assert_tables_equal(
        result.select(["_row_id", "role", "measured_temp"]), run_sql(messy, roles_sql)
    )
    imputed = result.to_pandas()
    assert imputed.predicted_temp.between(-2, 40).all()
    assert imputed.filled_temp.equals(
        imputed.measured_temp.fillna(imputed.predicted_temp)
    )

    modified_dir = copy_with_modified_samples(
        messy,
        tmp_path,
        lambda row: {"water_temp": "39"} if row["taken_at"].day % 5 == 0 else {},
    )
    prediction_columns = ["_row_id", "predicted_temp"]
    assert_tables_equal(
        water_temp_model(spark, modified_dir).select(prediction_columns),
        result.select(prediction_columns),
    )


def test_segments_explain_most_of_the_variance(spark, data_dir):
    result = site_risk_segments(spark, data_dir).toArrow()
    assert_tables_equal(
        result.drop_columns("segment"), run_sql(data_dir, "FROM site_risk_shares")
    )
    sites = result.to_pandas()
    inertia = (
        (
            (
                sites[SHARE_COLUMNS]
                - sites.groupby("segment")[SHARE_COLUMNS].transform("mean")
            )
            ** 2
        )
        .to_numpy()
        .sum()
    )
    assert (
        inertia
        <= 0.35
        * ((sites[SHARE_COLUMNS] - sites[SHARE_COLUMNS].mean()) ** 2).to_numpy().sum()
    )
    assert (
        set(sites.segment) == set(range(5))
        and (sites.groupby(SHARE_COLUMNS).segment.nunique() == 1).all()
    )


def test_kmeans_handles_fewer_distinct_points_than_segments(spark):
    points_df = create_literal_df(spark, "share double", [(1.0,), (0.0,), (1.0,)])
    assert to_sorted_rows(with_segments(points_df, ["share"], 5)) == [
        (0.0, 0),
        (1.0, 1),
        (1.0, 1),
    ]


def test_sketches_do_not_depend_on_duplicates_or_partitioning(spark):
    sizes = [1, 40, 6_000, 170_000, 230_000, 700_000]
    distinct_df = (
        spark.range(sizes[-1])
        .select("id", F.explode(F.lit(sizes)).alias("size"))
        .where("id < size")
    )
    duplicated_df = distinct_df.union(distinct_df.where("id % 2 = 0")).repartition(13)
    distinct_sketches, duplicated_sketches = (
        stage(build_sketches(df, ["size"], "id")) for df in (distinct_df, duplicated_df)
    )
    assert (
        distinct_sketches.select("size", "sketch")
        .subtract(duplicated_sketches.select("size", "sketch"))
        .isEmpty()
    )
    estimates = to_sorted_rows(
        distinct_sketches.select("size", estimate_cardinality("sketch"))
    )
    assert all(abs(estimated - size) <= 0.02 * size for size, estimated in estimates)
    assert to_sorted_rows(
        merge_sketches(distinct_sketches, []).select(
            "n_rows", estimate_cardinality("sketch")
        )
    ) == [(sum(sizes), estimates[-1][1])]
