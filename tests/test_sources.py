import csv
import datetime as dt
import gzip
import math

import pandas as pd
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fleetpanel.fleet import Fleet
from fleetpanel.jobs import ingest, store
from fleetpanel.sources import extracts, feather
from fleetpanel.sources.schemas import MissingColumnsError
from fleetpanel.sources.table import Table
from fleetpanel.sources.versions import Versions
from tests.compare import assert_same_rows
from tests.made_up import make_arrow_table, day, make_fleet, line

# Synthetic coupon names that are hard to round-trip through CSV.
CSV_EDGE_CASES = [
    "a,b",
    'say "hi"',
    '"',
    "back\\",
    '\\"',
    "l\nf",
    "cr\r\nlf",
    " pad ",
    "NULL",
    "😀",
    "#",
]


def write_extract(
    path, lines, headers=tuple(extracts.RENTAL_HEADERS), encoding="utf-8"
):
    with open(path, "w", newline="", encoding=encoding) as file:
        writer = csv.writer(file, lineterminator="\n")
        writer.writerow(headers)
        writer.writerows(
            [row.get(extracts.RENTAL_HEADERS.get(h)) for h in headers] for row in lines
        )


def test_read_extracts_maps_columns_by_header_and_preserves_text(spark, tmp_path):
    # 02:30 on this date falls in the DST gap of the session time zone.
    dst_gap_time = dt.datetime(2023, 3, 12, 2, 30, 0, 250)
    january = [line(coupon_name=name) for name in CSV_EDGE_CASES]
    february = [
        line(end=None, spot=None, is_business=None, source_file="revenue_202302.csv")
    ]
    march = [line(rental_start=dst_gap_time, source_file="revenue_202303.csv")] * 2
    folder = tmp_path / "billing exports"
    (folder / "revenue_202303.csv").mkdir(parents=True)
    write_extract(folder / "revenue_202301.csv", january)
    reordered_headers = ["memo", *reversed(extracts.RENTAL_HEADERS)]
    write_extract(
        folder / "revenue_202302.csv", february, reordered_headers, "utf-8-sig"
    )
    for part in (0, 1):
        write_extract(folder / "revenue_202303.csv" / f"part-{part}.csv", march[:1])
    write_extract(folder / "notes.csv", january)

    loaded = extracts.read_extracts(spark, f"{folder}/revenue_*.csv").toArrow()
    assert_same_rows(loaded, make_arrow_table("rentals", january + february + march))


def test_read_extracts_supports_gzipped_part_files(spark, tmp_path):
    lines = [line(coupon_name=name) for name in CSV_EDGE_CASES]
    folder = tmp_path / "revenue_202301.csv"
    write_extract(tmp_path / "plain", lines, [*reversed(extracts.RENTAL_HEADERS)])
    folder.mkdir()
    (folder / "part-0.csv.gz").write_bytes(
        gzip.compress((tmp_path / "plain").read_bytes())
    )
    loaded = extracts.read_extracts(spark, f"{tmp_path}/revenue_*.csv").toArrow()
    assert_same_rows(loaded, make_arrow_table("rentals", lines))


def test_read_extracts_parses_date_only_timestamps(spark, tmp_path):
    write_extract(
        tmp_path / "revenue_202301.csv", [line() | {"rental_start": "2023-01-10"}]
    )
    loaded = extracts.read_extracts(spark, f"{tmp_path}/*.csv").first()
    assert loaded.rental_start == dt.datetime(2023, 1, 10)


def test_missing_header_or_file_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        extracts.read_extracts(spark, f"{tmp_path}/revenue_*.csv")
    write_extract(
        tmp_path / "revenue_202301.csv", [line()], list(extracts.RENTAL_HEADERS)[1:]
    )
    with pytest.raises(MissingColumnsError, match="운행시작일"):
        extracts.read_extracts(spark, f"{tmp_path}/revenue_*.csv")


def test_missing_parquet_column_raises(spark, tmp_path):
    path = tmp_path / "rentals.parquet"
    pq.write_table(
        make_arrow_table("rentals", [line()]).drop_columns("is_business"), path
    )
    with pytest.raises(MissingColumnsError, match="is_business"):
        Fleet(spark, rentals=str(path)).input("rentals")


def write_station(folder, code):
    measurements = {"T": [1.0, math.nan], "RH": 50, "P": [4.0, 0.0], "W": 2.0, "S": 3.0}
    dates = {"date": pd.to_datetime(["2023-01-06", "2023-01-07"])}
    pd.DataFrame({"note": "unused"} | measurements | dates).to_feather(
        folder / f"{code}.feather"
    )


def test_imports_only_referenced_weather_stations(spark, tmp_path, out):
    folder = tmp_path / "날씨 files"
    folder.mkdir()
    write_station(folder, 108)
    (folder / "999.feather").write_text("made up: not a Feather file, and never opened")
    fleet = make_fleet(
        spark,
        spots=[(1, "서울특별시", "a", 1.0, 1.0), (2, "부산광역시", "b", 1.0, 1.0)],
    )
    weather_df = ingest.import_weather_files(fleet, f"{folder}/{{code}}.feather", out)
    assert sorted(weather_df.collect()) == [
        (108, day("01-06"), 1, 50, 4, 2, 3),
        (108, day("01-07"), None, 50, 0, 2, 3),
    ]
    assert Table(spark, f"{out}/stations_without_file").read().collect() == [(159,)]


def test_missing_feather_column_raises(spark, tmp_path):
    pd.DataFrame({"일자": [day("01-01")]}).to_feather(tmp_path / "holidays.feather")
    with pytest.raises(PySparkException, match="휴일명"):
        feather.read_holidays(spark, f"{tmp_path}/holidays.feather").collect()


def test_store_from_exports_matches_store_from_tables(spark, tmp_path, out):
    lines = [line("01-06", "01-08"), line(spot=2, label="전기"), line(spot=66)]
    write_extract(tmp_path / "revenue_202301.csv", lines)
    (tmp_path / "spots.csv").write_text(
        "지역(구/군),스팟ID,지역(시/도)\n중구,1,서울특별시\n중구,,경기도\n", "utf-8"
    )
    pd.DataFrame({"일자": ["2023-01-23"], "휴일명": ["설날"]}).to_feather(
        tmp_path / "off.feather"
    )
    write_station(tmp_path, 108)
    export_fleet = ingest.with_exports(
        Fleet(spark),
        rental_csv=f"{tmp_path}/revenue_*.csv",
        spot_csv=f"{tmp_path}/spots.csv",
        holiday_feather=f"{tmp_path}/off.feather",
        weather_feather=f"{tmp_path}/{{code}}.feather",
        blocked_ids=[66],
    )
    table_fleet = make_fleet(
        spark,
        lines,
        spots=[(1, "서울특별시", "중구", None, None)],
        holidays=[(day("01-23"), "설날")],
        station_weather=[
            (108, day("01-06"), 1, 50, 4, 2, 3),
            (108, day("01-07"), None, 50, 0, 2, 3),
        ],
        blocked_spots=[(66,)],
    )
    stores = [
        store.build_feature_store(fleet, out).toArrow()
        for fleet in (export_fleet, table_fleet)
    ]
    assert_same_rows(*stores)


@pytest.fixture
def table(spark, out):
    table = Table(spark, out, part=F.col("id") % 3)
    table.replace(spark.range(6).withColumn("value", F.lit("old")))
    return table


def test_upsert_rewrites_only_affected_partitions(spark, table):
    unaffected_files = set(table.read({"1", "2"}).inputFiles())
    table.upsert(
        spark.createDataFrame([(3, "new"), (9, "new")], "id long, value string"), ["id"]
    )
    assert dict(table.read().collect()) == dict.fromkeys(range(6), "old") | {
        3: "new",
        9: "new",
    }
    assert unaffected_files < set(table.read().inputFiles())


def test_merge_can_empty_partition(spark, table):
    table.merge(
        table.read({"0"}), lambda target_df, source_df: target_df.exceptAll(source_df)
    )
    assert sorted(row.id for row in table.read().collect()) == [1, 2, 4, 5]


def test_failed_write_leaves_table_unchanged(spark, table):
    before = sorted(table.read().collect())
    failing_df = spark.range(6).withColumn(
        "value", F.raise_error("made-up failure").cast("string")
    )
    for write in (table.replace, table.append, lambda df: table.upsert(df, ["id"])):
        with pytest.raises((PySparkException, Py4JJavaError)):
            write(failing_df)
        assert sorted(table.read().collect()) == before


def test_append_is_idempotent_per_batch_id(spark, table):
    batch_df = spark.createDataFrame([(7, "new")], "id long, value string")
    for batch_id in (0, 0, 1, 1):
        table.append(batch_df, batch_id)
    assert table.read().count() == 8


def test_replaced_snapshot_stays_readable_and_is_listed_as_unused(spark, table):
    snapshot_df = table.read()
    assert table.unused_folders() == []
    table.replace(spark.range(2).withColumn("value", F.lit("new")))
    (unused_folder,) = table.unused_folders()
    assert (snapshot_df.count(), table.read().count()) == (6, 2)
    assert all(unused_folder in path for path in snapshot_df.inputFiles())


def test_commit_based_on_stale_version_is_rejected(spark, out):
    version_log = Versions(spark, out)
    version_log.publish({"made_by": "first"}, after={})
    with pytest.raises(FileExistsError):
        version_log.publish({"made_by": "second"}, after={})
    assert version_log.newest()["made_by"] == "first"
