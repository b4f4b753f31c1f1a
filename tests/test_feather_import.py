import datetime as dt

import numpy as np
import pyarrow as pa
import pyarrow.feather
import pytest
from pyspark.sql import DataFrameWriter

from fleetpanel.config import WEATHER_MEASURES
from fleetpanel.fleet import Fleet
from fleetpanel.jobs.store import (
    FeatureStore,
    build_feature_store,
    import_feature_store,
    read_store,
)
from fleetpanel.operators.features import STORE_TYPES, DuplicateKeyError
from fleetpanel.period import Period
from fleetpanel.plans.workspace import Workspace
from fleetpanel.sources import files
from fleetpanel.sources.feather_scan import cast_losslessly, scan_feather
from fleetpanel.sources.versions import Versions
from tests.compare import assert_same_rows
from tests.made_up import LAST_DAY, line, write_tables


@pytest.fixture(scope="module")
def work(spark, made_up_dir):
    return Workspace(spark, made_up_dir)


@pytest.fixture(scope="module")
def exported(work):
    """Return the feature store as an Arrow table with pandas dtypes and reordered rows and columns."""
    pdf = (
        work.features()
        .toPandas()
        .rename(columns={name: name.upper() for name in WEATHER_MEASURES})
    )
    dtypes = {
        "date": "datetime64[ns]",
        "vehicle_type": "category",
        "vehicle_count": float,
    }
    pdf = (
        pdf.astype(dtypes).sample(frac=1, random_state=0).assign(remark="not a feature")
    )
    return pa.table(
        {name: pa.array(pdf[name], from_pandas=False) for name in pdf.columns[::-1]}
    )


def write_feather_file(table, path, **options):
    path.parent.mkdir(exist_ok=True)
    pyarrow.feather.write_feather(table, path, **options)
    return str(path)


def with_column(table, name, values):
    return table.drop_columns(name).append_column(name, [values])


def test_single_file_is_split_across_partitions_and_matches_built_store(
    work, exported, tmp_path, out
):
    path = write_feather_file(
        exported, tmp_path / "일별 100%.feather", compression="zstd", chunksize=300
    )
    sizes = (
        scan_feather(work.spark, path, {"spot_id": "bigint"}, {})
        .rdd.glom()
        .map(len)
        .collect()
    )
    assert (
        len(sizes) > 1
        and max(sizes) - min(sizes) <= 600
        and sum(sizes) == len(exported)
    )

    imported_df = import_feature_store(work.spark, path, out)
    assert_same_rows(imported_df.toArrow(), work.features().toArrow())
    store = FeatureStore(work.fleet, out)
    last_day = Period(LAST_DAY, LAST_DAY)
    assert store.period == work.fleet.period and store.stays() is work.fleet.stays
    assert (
        store.days(last_day).count()
        == imported_df.where(last_day.contains()).count()
        > 0
    )


def test_mixed_file_import_preserves_strings_and_64_bit_ids(
    spark, exported, tmp_path, out
):
    ids = [2**63 - 1, 2**53 + 1, -5]
    types = ["경형 ", "", "😀"]
    edge_cases = with_column(
        with_column(exported[:3], "spot_id", ids), "vehicle_type", types
    )
    write_feather_file(
        edge_cases, tmp_path / "export" / "odd.feather", compression="uncompressed"
    )
    write_feather_file(exported, tmp_path / "export" / "whole.arrow", chunksize=10**6)
    write_feather_file(exported[:0], tmp_path / "export" / "nothing.feather")
    (tmp_path / "export" / "_SUCCESS").touch()
    imported_df = import_feature_store(spark, str(tmp_path / "export"), out)
    assert (
        imported_df.count() == len(exported) + 3
        and dict(imported_df.dtypes) == STORE_TYPES
    )
    assert {*zip(ids, types)} < {
        *imported_df.select("spot_id", "vehicle_type").distinct().collect()
    }


def test_import_bypasses_spark_parquet_writer_and_keeps_null_dates(
    spark, exported, tmp_path, out, monkeypatch
):
    dates = [dt.date(2024, 3, 31), dt.date(2024, 4, 1), None]
    path = write_feather_file(
        with_column(exported[:3], "date", dates), tmp_path / "export"
    )
    monkeypatch.delattr(DataFrameWriter, "parquet")
    assert {row.date for row in import_feature_store(spark, path, out).collect()} == {
        *dates
    }
    april_df = FeatureStore(Fleet(spark), out).days(Period(dates[1], dates[1]))
    assert len(april_df.inputFiles()) == april_df.count() == 1


def test_invalid_export_leaves_existing_table_unchanged(spark, exported, tmp_path, out):
    valid_table = exported[:3]
    import_feature_store(
        spark, write_feather_file(valid_table, tmp_path / "sound"), out
    )
    invalid_tables = {
        "lacks the columns rh": valid_table.drop_columns("RH"),
        "vehicle_count .* does not fit": with_column(
            valid_table, "vehicle_count", [1.0, 2.5, np.nan]
        ),
    }
    for n, (message, table) in enumerate(invalid_tables.items()):
        with pytest.raises(Exception, match=message):
            import_feature_store(
                spark, write_feather_file(table, tmp_path / f"faulty{n}"), out
            )
    with pytest.raises(DuplicateKeyError):
        import_feature_store(
            spark,
            write_feather_file(valid_table.take([0, 1, 0]), tmp_path / "twice"),
            out,
        )
    with pytest.raises(FileNotFoundError):
        import_feature_store(spark, str(tmp_path / "absent*"), out)
    assert read_store(spark, out).count() == 3


@pytest.mark.parametrize(
    ("value", "kind"),
    [
        (2**31, pa.int32()),
        (np.inf, pa.int64()),
        (2**53 + 1, pa.float64()),
        (2, pa.bool_()),
        ("many", pa.float64()),
        (dt.datetime(2024, 3, 10, 0, 0, 1), pa.date32()),
    ],
)
def test_lossy_cast_is_rejected(value, kind):
    with pytest.raises(pa.ArrowInvalid):
        cast_losslessly(pa.array([value, None]), kind)


def test_timezone_aware_midnight_casts_to_local_date():
    midnight = pa.array([dt.datetime(2024, 3, 9, 15)], pa.timestamp("ns", "+09:00"))
    assert cast_losslessly(midnight, pa.date32()).to_pylist() == [dt.date(2024, 3, 10)]


@pytest.mark.parametrize(
    ("hadoop", "arrow"),
    [("s3a", "s3"), ("s3n", "s3"), ("wasbs", "abfss"), ("gs", "gs"), ("hdfs", "hdfs")],
)
def test_hadoop_uri_schemes_map_to_arrow_schemes(hadoop, arrow):
    assert files.to_arrow_uri(f"{hadoop}://host/s3a:b") == f"{arrow}://host/s3a:b"


def test_store_and_stays_are_published_atomically(
    spark, tmp_path_factory, out, monkeypatch
):
    fleets = [
        Fleet(
            spark,
            write_tables(tmp_path_factory.mktemp("in"), {"rentals": [line(spot=spot)]}),
        )
        for spot in (1, 2)
    ]
    build_feature_store(fleets[0], out)
    original_publish = Versions.publish

    def fail_on_store_publish(version_log, description):
        if version_log.path == out:
            raise OSError("made-up crash before the store's version")
        original_publish(version_log, description)

    monkeypatch.setattr(Versions, "publish", fail_on_store_publish)
    with pytest.raises(OSError, match="made-up"):
        build_feature_store(fleets[1], out)
    store = FeatureStore(fleets[1], out)
    assert store.days().first().spot_id == store.stays().first().spot_id == 1
