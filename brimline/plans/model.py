"""Model stage, quality gate, and the training and scoring jobs for a saved model."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, lit

from brimline.estimation.attribution import explain, summarize_contributions
from brimline.estimation.boosting import (
    BoostingSettings,
    CeilingModel,
    is_unconstrained,
)
from brimline.estimation.ensemble import (
    Ensemble,
    FittedEnsemble,
    Learned,
    RuleBased,
    get_analysis_columns,
    estimate,
    get_expected_outlet_ids,
    impute_missing_predictions,
)
from brimline.estimation.peers import PeerGroupModel
from brimline.estimation.rules import (
    MAX_VOLUME_COLUMN,
    AVG_VOLUME_COLUMN,
    P95_VOLUME_COLUMN,
)
from brimline.operators.frames import materialize, materialize_with_metrics
from brimline.plans.bronze import read_bronze
from brimline.plans.silver import read_silver
from brimline.reports import diagnostics
from brimline.reports.gate import REQUIRED_COLUMNS, audit_predictions
from brimline.session import run_concurrently
from brimline.sources.datasets import OUTLETS
from brimline.sources.files import Folder, MissingTable
from brimline.sources.lake import (
    ANALYSIS,
    CONTRIBUTIONS,
    ENSEMBLE,
    GATE_REPORT,
    MODEL_READY,
    PREDICTIONS,
    SCORES,
    Lake,
    bronze_path,
)

log = logging.getLogger(__name__)

_PEERS, _CEILING = "peer_groups.json", "ceiling"
_DIAGNOSTICS = {
    "methods": diagnostics.compare_methods,
    "constrained_outlets": diagnostics.summarize_constraints,
    "range_and_history_coverage": diagnostics.summarize_predictions,
    "mean_prediction_by_size": diagnostics.mean_by_size,
    "percentiles": diagnostics.percentiles,
}
# Columns the diagnostics need in addition to the analysis columns.
_DIAGNOSTIC_COLUMNS = (
    AVG_VOLUME_COLUMN,
    MAX_VOLUME_COLUMN,
    "outlet_size_encoded",
    "uplift",
)


def build_predictions(lake: Lake, ensemble: Ensemble = Learned()) -> DataFrame:
    """Fit the ensemble on the gold table, save it for later updates, and write the predictions."""
    if isinstance(ensemble, Learned):
        ensemble = ensemble.fit(lake.read(MODEL_READY))
    with lake.change() as txn:
        predictions, _ = run_concurrently(
            lake.spark,
            lambda: write_predictions(txn, ensemble),
            lambda: txn.store(ENSEMBLE, partial(_save_ensemble, ensemble)),
        )
    return predictions


def load_ensemble(lake: Lake) -> RuleBased | FittedEnsemble:
    """Load the ensemble used for the stored predictions. Rule-based ensembles save no parameters."""
    (folder,) = (Folder(lake.spark, path) for path in lake.paths(ENSEMBLE))
    if not (folder / _PEERS).exists():
        return RuleBased()
    peer_model = PeerGroupModel.from_json((folder / _PEERS).read_text())
    return FittedEnsemble(peer_model, CeilingModel.load((folder / _CEILING).path))


def write_predictions(lake: Lake, ensemble: RuleBased | FittedEnsemble) -> DataFrame:
    """Score every outlet in the gold table and overwrite the analysis, predictions and reports.

    Return the analysis rows plus imputed rows for bronze outlets that have no prediction.
    """
    features = lake.read(MODEL_READY)
    if isinstance(ensemble, RuleBased):
        outlet_types = read_silver(lake, OUTLETS).select("outlet_id", "outlet_type")
        features = features.join(outlet_types, "outlet_id", "left")
    estimates = estimate(features, ensemble)
    potential = materialize(
        estimates.select(*get_analysis_columns(estimates), *_DIAGNOSTIC_COLUMNS)
    )
    raw_outlets = read_bronze(lake, OUTLETS) if lake.has(bronze_path(OUTLETS)) else None

    def write_report(name: str) -> None:
        lake.report(name, _DIAGNOSTICS[name](potential))

    predictions, *_ = run_concurrently(
        lake.spark,
        lambda: export_predictions(lake, write_analysis(lake, potential), raw_outlets),
        *[partial(write_report, name) for name in _DIAGNOSTICS],
    )
    return predictions


def write_analysis(lake: Lake, potential: DataFrame) -> DataFrame:
    """Overwrite and return the analysis table, which explains each prediction."""
    return lake.write(ANALYSIS, potential.select(*get_analysis_columns(potential)))


def export_predictions(
    lake: Lake, potential: DataFrame, raw_outlets: DataFrame | None
) -> DataFrame:
    """Overwrite the predictions CSV, imputing missing predictions for ``raw_outlets`` if given."""
    if raw_outlets is None:
        predictions = potential.withColumn("reinjected", lit(False))
    else:
        predictions = impute_missing_predictions(potential, raw_outlets)
    predictions, metrics = materialize_with_metrics(
        predictions, reinjected=count_if("reinjected")
    )
    lake.write_csv(PREDICTIONS, predictions.select(*REQUIRED_COLUMNS))
    log.info(
        "Re-injected %d quarantined outlets with the median", metrics["reinjected"]
    )
    lake.report(
        "first_predictions", diagnostics.preview(predictions.select(*REQUIRED_COLUMNS))
    )
    return predictions


def audit_export(
    lake: Lake, raw_outlets: DataFrame | None = None, history: DataFrame | None = None
) -> DataFrame:
    """Audit the exported predictions CSV, then write and return the quality gate report.

    By default, predictions must cover all bronze outlets and are compared with the gold table, if any.
    """
    predictions = lake.read_csv(PREDICTIONS)
    if raw_outlets is None:
        raw_outlets = read_bronze(lake, OUTLETS)
    expected_rows = get_expected_outlet_ids(raw_outlets).count()
    if history is None and lake.has(MODEL_READY):
        history = lake.read(
            MODEL_READY, f"outlet_id string, {AVG_VOLUME_COLUMN} double"
        )
    return lake.write(
        GATE_REPORT, audit_predictions(predictions, expected_rows, history)
    )


def train_model(
    features: DataFrame,
    model_path: str,
    settings: BoostingSettings = BoostingSettings(),
) -> CeilingModel:
    """Fit the ceiling model on the unconstrained outlets in ``features`` and save it."""
    model = CeilingModel.fit(features, is_unconstrained(), settings=settings)
    model.save(model_path)
    return model


def score_outlets(features: DataFrame, model_path: str, lake: Lake) -> DataFrame:
    """Score outlets with a saved model without retraining, then write and return the scores."""
    scores = CeilingModel.load(model_path).ceilings(features)
    return lake.write(
        SCORES,
        scores.select("outlet_id", P95_VOLUME_COLUMN, "ml_prediction", "m4_ml_ceiling"),
    )


def explain_ceilings(lake: Lake) -> DataFrame:
    """Overwrite and return the table of feature contributions to each outlet's predicted ceiling.

    The saved model is explained using the gold table's unconstrained outlets as the baseline.
    """
    ensemble = load_ensemble(lake)
    if not isinstance(ensemble, FittedEnsemble):
        raise MissingTable(
            f"The run under {lake.root} was rule-based and stored no model"
        )
    contributions = explain(
        ensemble.ceiling, lake.read(MODEL_READY), is_unconstrained()
    )
    stored_contributions = lake.write(CONTRIBUTIONS, contributions)
    lake.report("contributions_by_input", summarize_contributions(stored_contributions))
    return stored_contributions


def _save_ensemble(ensemble: RuleBased | FittedEnsemble, folder: Folder) -> None:
    if isinstance(ensemble, FittedEnsemble):
        (folder / _PEERS).write_text(ensemble.peers.to_json())
        ensemble.ceiling.save((folder / _CEILING).path)
