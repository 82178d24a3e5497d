"""Measure the lag from account link to polygon creation, and predict which new parcels will be delayed."""

import logging
import uuid

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from zonelevy.config import CURRENT_SEASON, Season
from zonelevy.operators.overlay import measure_records
from zonelevy.operators.relational import aggregate, skew_join
from zonelevy.operators.timing import IS_LINK, first_events, timing_gaps
from zonelevy.plans.assessment import Assessment
from zonelevy.session import materialize
from zonelevy.sources.inputs import Inputs
from zonelevy.sources.store import Store

PERCENTS = (25, 50, 75, 90, 95, 99)
MODEL = "delay_model"

# All features are available on the date of a pid's first account link. Large holdings are rural and are mapped last.
FEATURES = {
    "log_largest_area": "ln(1 + coalesce(largest_area, 0))",
    "no_mapped_land": "double(largest_area IS NULL)",
    "log_parcels_owned": "ln(1 + coalesce(n_owned, 0))",
    "unconfirmed": "double(NOT tax_confirm <=> 'T')",
}

log = logging.getLogger(__name__)


def _load_timing_gaps(tables: Inputs) -> DataFrame:
    return timing_gaps(
        first_events(tables.account_edits, tables.parcel_edits), tables.parcels
    )


def approx_polygon_lag_quantiles(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    season: Season = CURRENT_SEASON,
) -> DataFrame:
    """Compute approximate quantiles of the lag in days from a new parcel's first account link to its first polygon."""
    lag_expr = "CAST(drawn_at - linked_at AS decimal(20, 6)) / 86400D AS lag"
    lags = (
        _load_timing_gaps(Assessment.fresh(spark, inputs, output, season).tables)
        .where("drawn_at IS NOT NULL")
        .selectExpr(lag_expr)
    )
    probabilities = ", ".join(f"{percent / 100}D" for percent in PERCENTS)
    quantiles = lags.selectExpr(
        "count(*) AS n_pids",
        f"approx_percentile(lag, array({probabilities}), 10000) AS quantiles",
    )
    return quantiles.selectExpr(
        "n_pids", "posexplode(quantiles) AS (place, lag_days)"
    ).selectExpr(f"array{PERCENTS}[place] AS percent", "n_pids", "lag_days")


def _build_examples(tables: Inputs, season: Season) -> DataFrame:
    """Build one example per newly linked pid, with ``split``, ``delayed``, ``label`` and ``features`` columns."""
    first_link_expr = (
        "min_by(struct(aan, tax_confirm), struct(edited_at, edit_id)) AS link"
    )
    first_links = aggregate(
        tables.account_edits.where(IS_LINK), ["pid"], first_link_expr
    ).selectExpr("pid", "link.*")
    owned_pids = skew_join(
        tables.accounts.select("aan", "pid"),
        first_links.select("aan").distinct(),
        "aan",
        "semi",
    ).distinct()
    owned_parcels = skew_join(
        tables.parcels, owned_pids.select("pid").distinct(), "pid", "semi"
    )
    owned_areas = skew_join(
        owned_pids,
        aggregate(measure_records(owned_parcels), ["pid"], "max(area) AS area"),
        "pid",
        "left",
    )
    account_stats = aggregate(
        owned_areas, ["aan"], "max(area) AS largest_area", "count(*) AS n_owned"
    )

    # Links from November onward are left unlabeled because their 60-day window is incomplete at year end.
    split_expr = f"""CASE WHEN linked_at < TIMESTAMP_NTZ '{season.tax_year}-10-01' THEN 'train'
                     WHEN linked_at < TIMESTAMP_NTZ '{season.tax_year}-11-01' THEN 'test' ELSE 'open' END"""
    delayed_expr = f"if({split_expr} = 'open', NULL, status IN ('WAITING', 'CLOSED_LATE')) AS delayed"
    enriched = skew_join(
        _load_timing_gaps(tables).join(first_links, "pid"), account_stats, "aan", "left"
    )
    feature_exprs = (f"{expression} AS {name}" for name, expression in FEATURES.items())
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    assembled = assembler.transform(
        enriched.selectExpr(
            "pid", f"{split_expr} AS split", delayed_expr, *feature_exprs
        )
    )
    return assembled.selectExpr(
        "pid", "split", "delayed", "double(delayed) AS label", "features"
    )


def _train(examples: DataFrame, store: Store) -> None:
    """Fit and save the model. If the examples have fewer than two classes, skip fitting and store only the base rate."""
    base_rate = examples.selectExpr("coalesce(avg(label), 0)").first()[0]
    model_dir = f"{MODEL}/model-{uuid.uuid4().hex}" if 0 < base_rate < 1 else None
    if model_dir:
        LogisticRegression(regParam=1e-4, tol=1e-4).fit(examples).save(
            f"{store.root}/{model_dir}"
        )
    store.commit(MODEL, folder=model_dir, rate=base_rate, features=list(FEATURES))


def _score(examples: DataFrame, store: Store) -> DataFrame:
    """Add a ``risk`` column using the stored model, or the base rate if no model was fitted."""
    model_metadata = store.latest(MODEL)
    if model_metadata["folder"] is None:
        return examples.selectExpr("*", f"{model_metadata['rate']}D AS risk")
    predictions = LogisticRegressionModel.load(
        f"{store.root}/{model_metadata['folder']}"
    ).transform(examples)
    return predictions.select(
        *examples.columns, vector_to_array("probability")[1].alias("risk")
    )


def _report_quality(test_predictions: DataFrame, store: Store) -> None:
    n_rows, n_delayed = test_predictions.selectExpr(
        "count(*)", "count_if(delayed)"
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk")
    auc = evaluator.evaluate(test_predictions) if 0 < n_delayed < n_rows else None
    log.info(
        "The delay model's area under the ROC curve is %s on %d test rows.", auc, n_rows
    )
    store.commit(
        f"{MODEL}_quality", area_under_roc=auc, n_rows=n_rows, n_delayed=n_delayed
    )


def predict_polygon_delay(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    season: Season = CURRENT_SEASON,
) -> DataFrame:
    """Predict each newly linked parcel's risk of a polygon delay over 60 days, so it can be billed manually.

    Trains a logistic regression on links created before October and evaluates it on October's links. The ROC AUC
    is logged and recorded as ``delay_model_quality``.
    """
    run = Assessment.fresh(spark, inputs, output, season)
    examples = materialize(_build_examples(run.tables, season))
    _train(examples.where("split = 'train'"), run.store)
    predictions = _score(examples, run.store)
    _report_quality(predictions.where("split = 'test'"), run.store)
    return predictions.selectExpr("pid", "split", "delayed", "risk")
