from pathlib import Path

import pytest

from fleetpanel.models import sequence
from fleetpanel.sources.scratch import application_folder


def test_packed_series_use_less_storage_than_raw_values(spark):
    folder = Path(application_folder(spark).removeprefix("file:"))
    store_df = spark.range(100 * 600).selectExpr(
        "date_add(DATE '2023-01-01', int(id % 600)) AS date",
        "id DIV 600 AS spot_id",
        "'van' AS vehicle_type",
        "1000D * (1 + id % 7) AS rev_per_vehicle",
        "2L AS inventory_est",
    )
    existing_paths = set(folder.rglob("*"))
    predictions_pdf = sequence.cross_validate(
        store_df, ["inventory_est", "rev_per_vehicle"]
    ).toPandas()
    bytes_written = sum(
        file.stat().st_size
        for file in set(folder.rglob("*")) - existing_paths
        if file.is_file()
    )
    assert 0 < bytes_written < 100 * 600 * 3 * 8 / 10
    assert len(predictions_pdf) == 100 * 500
    assert predictions_pdf["y_hat"].to_numpy() == pytest.approx(
        predictions_pdf["y_true"].to_numpy(), rel=0.05
    )
