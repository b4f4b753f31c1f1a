import numpy as np
import pandas as pd
import pytest

from fleetpanel.config import SERIES_KEY, TARGET
from fleetpanel.models import segments
from fleetpanel.plans.definitions import load_definition
from fleetpanel.plans.explore import queries
from tests.compare import run_sql


def fit_dummy_variable_regression(pdf):
    series_dummies = pd.get_dummies(pdf.groupby(SERIES_KEY).ngroup()).to_numpy(float)
    date_dummies = pd.get_dummies(pdf["date"]).to_numpy(float)
    x = np.column_stack(
        [
            np.log(pdf["inventory_est"]),
            pdf["avg_vehicle_age_inv"],
            series_dummies,
            date_dummies,
        ]
    )
    x_pinv = np.linalg.pinv(x.T @ x, 1e-12, hermitian=True) @ x.T
    coefs = x_pinv @ pdf[TARGET]
    std_errors = np.linalg.norm(
        (x_pinv[:2] * (pdf[TARGET].to_numpy() - x @ coefs)) @ series_dummies, axis=1
    )
    return [coefs[0], std_errors[0], coefs[1], std_errors[1]]


def test_coefficients_and_standard_errors_match_dummy_variable_regression(
    spark, made_up_dir, monkeypatch
):
    monkeypatch.setattr(segments, "_ROWS_PER_TASK", 1000)
    monkeypatch.setattr(segments, "_PARTS_PER_SUM", 2)
    effects = {
        row.segment: row
        for row in queries.segment_effects(spark, made_up_dir).collect()
    }
    query_names = "inventory_attributes", "daily_panel"
    inventory_pdf, panel_pdf = (
        run_sql(load_definition(name), made_up_dir).to_pandas() for name in query_names
    )
    daily_pdf = inventory_pdf.merge(panel_pdf).dropna(subset="avg_vehicle_age_inv")
    for segment, predicate in {
        "Compact": "vehicle_type == 'Compact'",
        "108": "spot_id <= 4",
    }.items():
        segment_pdf = daily_pdf.query(predicate)
        assert (
            effects[segment].n_rows == len(segment_pdf)
            and effects[segment].inventory_effect < 0
        )
        assert effects[segment][4:] == pytest.approx(
            fit_dummy_variable_regression(segment_pdf), rel=1e-5
        )
    assert effects["159"][3:] == (3, None, None, None, None)
