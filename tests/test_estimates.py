"""Tests that approximate results stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from datetime import timedelta

import pytest

from tests.support import SqlResults, make_edit_row, sample_data_dir, write_inputs
from zonelevy import Store
from zonelevy.plans import delays, finance


def test_large_approx_counts_are_independent_of_row_order_and_partitioning(
    spark, town, tmp_path
):
    roll_df = spark.range(200_000).selectExpr(
        "string(id) AS pid", "string(id DIV 9) AS aan", "string(id % 2) AS code"
    )
    estimates = []
    for df in (
        roll_df.coalesce(1),
        roll_df.orderBy("aan").coalesce(1),
        roll_df.repartition(7),
    ):
        Store(spark, tmp_path).write("roll", df)
        estimates.append(
            {
                row[0]: row[1:]
                for row in finance.approx_counts_by_code(
                    spark, town, tmp_path
                ).collect()
            }
        )
    assert estimates[0] == estimates[1] == estimates[2]
    assert estimates[0][None] == pytest.approx((200_000, 22_223, 200_000), rel=0.05)


def test_levied_area_preview_misclassifies_only_boundary_records(spark, town, expected):
    preview = finance.approx_levied_area_preview(spark, town).toPandas()
    merged = preview.merge(
        expected["levied_area_bounds"].to_pandas(), how="outer", validate="1:1"
    )
    assert merged.approx_records.between(
        merged.certain_records, merged.possible_records
    ).all()
    assert merged.approx_area.between(
        merged.certain_area - 1e-6, merged.possible_area + 1e-6
    ).all()


def test_approx_lag_quantiles_are_within_rank_error(spark, town, expected):
    gaps = expected["stream_timing_gap"].to_pylist()
    lags = sorted(
        (gap["drawn_at"] - gap["linked_at"]) / timedelta(days=1)
        for gap in gaps
        if gap["drawn_at"]
    )
    quantiles = sorted(delays.approx_polygon_lag_quantiles(spark, town).collect())
    assert [(row.percent, row.n_pids) for row in quantiles] == [
        (percent, len(lags)) for percent in delays.PERCENTS
    ]
    for percent, n, lag in quantiles:
        ranks = range(
            bisect_left(lags, lag - 1e-12) + 1, bisect_right(lags, lag + 1e-12) + 1
        )
        assert any(abs(rank - percent * n / 100) <= n / 100 + 1 for rank in ranks)


def area_under_roc(scores, labels):
    n_positive = labels.sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (~labels).sum()
    )


def test_delay_model_beats_area_baseline_on_test_set(spark, tmp_path):
    input_dir = str(sample_data_dir("sf0.1"))
    predictions = delays.predict_polygon_delay(
        spark, input_dir, str(tmp_path)
    ).toPandas()
    assert predictions.risk.between(0, 1).all()
    assert (predictions.delayed.isna() == (predictions.split == "open")).all()

    sql_results = SqlResults(input_dir)
    assert sorted(predictions.pid) == sorted(
        sql_results["stream_timing_gap"]["pid"].to_pylist()
    )
    test_set = predictions[predictions.split == "test"].merge(
        sql_results["first_accounts_largest_area"].to_pandas()
    )
    labels = test_set.delayed.astype(bool)
    auc = area_under_roc(test_set.risk, labels)
    assert auc > area_under_roc(test_set.largest_area, labels)
    assert Store(spark, tmp_path).latest("delay_model_quality")[
        "area_under_roc"
    ] == pytest.approx(auc, abs=0.01)


def test_single_class_training_data_predicts_constant_risk(spark, tmp_path):
    account_edits = [
        make_edit_row(day, day, "upsert", pid=f"new{day}", aan="a")
        for day in (1, 2, 100, 150)
    ]
    predictions = delays.predict_polygon_delay(
        spark, write_inputs(tmp_path, account_edits=account_edits)
    ).collect()
    assert sorted(row.split for row in predictions) == [
        "open",
        "test",
        "train",
        "train",
    ]
    assert {row.risk for row in predictions} == {1.0}
