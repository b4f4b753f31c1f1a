import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetpanel.config import TARGET
from fleetpanel.models import ridge, sequence
from fleetpanel.operators import features
from fleetpanel.plans.definitions import load_definition
from fleetpanel.plans.workspace import Workspace
from fleetpanel.sources.table import Table
from tests.compare import assert_same_rows
from tests.made_up import LAST_DAY


@pytest.fixture(scope="module")
def work(spark, made_up_dir):
    return Workspace(spark, made_up_dir)


def read_stored_table(workspace, name):
    return Table(workspace.spark, workspace.path(name)).read().toPandas()


def compute_unexplained_variance_ratio(predictions_pdf, transform=np.log1p):
    actual = transform(predictions_pdf["y_true"])
    predicted = transform(predictions_pdf["y_hat"])
    assert np.isfinite(predicted).all()
    return np.mean((actual - predicted) ** 2) / np.var(actual)


def test_gram_matrix_ridge_matches_ridge_on_standardized_features():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(200, 3)) * [1, 50, 0.01] + [0, 900, 1]
    y = x @ [2, 0.1, -30] + rng.normal(size=200)
    z = (x - x.mean(0)) / x.std(0)
    expected = y.mean() + z @ np.linalg.solve(z.T @ z + 0.3 * 200 * np.eye(3), z.T @ y)

    x_with_constant = np.column_stack([x, np.full(200, 0.1)])
    weights = ridge.fit(ridge.gram_matrix(x_with_constant, y), 0.3)
    assert weights[0] + x_with_constant @ weights[1:] == pytest.approx(expected)


def test_sequence_forecast_has_no_same_day_or_future_leakage(work):
    recent_df = work.features().where(F.col("date") > LAST_DAY - dt.timedelta(180))
    cutoff_date = LAST_DAY - dt.timedelta(40)
    is_before_cutoff = F.col("date") < cutoff_date
    perturbed_columns = {
        name: F.when(is_before_cutoff, F.col(name)).otherwise(5.0)
        for name in (TARGET, "total_rev")
    }
    series_filter = "spot_id = 1 AND vehicle_type = 'Compact'"
    prediction_dfs = [
        sequence.cross_validate(df.where(series_filter), ["total_rev"])
        for df in (recent_df, recent_df.withColumns(perturbed_columns))
    ]
    baseline, perturbed = (
        df.where(F.col("date") <= cutoff_date).drop("y_true").toArrow()
        for df in prediction_dfs
    )
    assert_same_rows(baseline, perturbed, 1e-6)
    is_untrained = baseline.to_pandas().groupby("fold")["y_hat"].count() == 0
    assert is_untrained.to_dict() == {2: True, 3: False, 4: False}
