"""Test that streaming output matches the batch SQL regardless of batching, order or restarts."""

import random
from dataclasses import asdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fleetpanel.fleet import Fleet
from fleetpanel.jobs import streams
from fleetpanel.jobs.reporting import publish
from fleetpanel.operators.panel import summarize_days, vehicle_days
from fleetpanel.plans.definitions import load_definition
from fleetpanel.sources.table import Table
from fleetpanel.sources.versions import Versions
from tests.compare import assert_same_rows, run_sql
from tests.made_up import make_arrow_table, day, make_input_df, line


def write_landing_file(folder: Path, name: str, arrow_table) -> None:
    target = folder / f"{name}.parquet"
    target.mkdir(exist_ok=True)
    pq.write_table(arrow_table, target / f"{len(list(target.iterdir()))}.parquet")


def crash_after_first_publication(patch):
    original_publish = Versions.publish

    def publish_then_crash(*args, **kwargs):
        original_publish(*args, **kwargs)
        raise OSError("made-up crash between a table's commit and the stream's")

    patch.setattr(Versions, "publish", publish_then_crash)


@pytest.mark.parametrize(
    ("job", "source"),
    [
        (streams.stream_rental_ingest, "rentals"),
        (streams.stream_daily_summary, "rentals"),
        (streams.stream_presence_intervals, "rentals"),
        (streams.stream_weather_scores, "weather_responses"),
    ],
)
def test_stream_matches_batch_after_out_of_order_input_and_crash(
    spark, made_up_dir, tmp_path, out, monkeypatch, job, source
):
    source_table = pq.read_table(f"{made_up_dir}/{source}.parquet")
    shuffled_indices = random.Random(0).sample(
        range(source_table.num_rows), source_table.num_rows
    )
    fleet = Fleet(
        spark, str(tmp_path), blocked_spots=f"{made_up_dir}/blocked_spots.parquet"
    )
    period = Fleet(spark, made_up_dir).period
    options = asdict(period) if job is streams.stream_daily_summary else {}

    write_landing_file(tmp_path, source, source_table.take(shuffled_indices[0::3]))
    job(fleet, out, **options)
    write_landing_file(tmp_path, source, source_table.take(shuffled_indices[1::3]))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        crash_after_first_publication(patch)
        job(fleet, out, **options)
    write_landing_file(tmp_path, source, source_table.take(shuffled_indices[2::3]))

    result = job(fleet, out, **options).toArrow()
    assert_same_rows(result, run_sql(load_definition(job.__name__), made_up_dir))
    if source == "weather_responses":
        assert Table(spark, f"{out}/unusable").read().count() == 6


@pytest.fixture
def landing(spark, tmp_path):
    """Provide a helper that lands billing lines and returns Fleet over all files so far."""

    def land_lines(*lines):
        write_landing_file(tmp_path, "rentals", make_arrow_table("rentals", lines))
        return Fleet(
            spark,
            str(tmp_path),
            blocked_spots=make_input_df(spark, "blocked_spots", []),
        )

    return land_lines


def test_late_arriving_rental_merges_adjacent_intervals(landing, out):
    def ingest_and_get_intervals(*lines):
        intervals_df = streams.stream_presence_intervals(landing(*lines), out)
        return sorted(intervals_df.select("start_date", "end_date").collect())

    adjacent = [(day("01-17"), day("02-16")), (day("02-17"), day("03-19"))]
    assert ingest_and_get_intervals(line("02-01"), line("03-04")) == adjacent
    assert ingest_and_get_intervals(line("02-10")) == [(day("01-17"), day("03-19"))]


def test_summary_handles_empty_start_and_extracts_years_apart(
    spark, landing, tmp_path, out
):
    (tmp_path / "rentals.parquet").mkdir()
    empty_fleet = Fleet(
        spark, str(tmp_path), blocked_spots=make_input_df(spark, "blocked_spots", [])
    )
    assert streams.stream_daily_summary(empty_fleet, out, n_buckets=1).isEmpty()
    assert streams.stream_daily_summary(
        landing(line(source_file="undated.csv")), out
    ).isEmpty()
    batches = [
        [line("2022-11-20", "2099-12-31"), line("2025-02-03", "2025-03-02")],
        [line("2025-02-10", source_file="revenue_202502.csv")],
        [line("2022-12-24", source_file="revenue_202212.csv")],
    ]
    for lines in batches:
        actual_df = streams.stream_daily_summary(fleet := landing(*lines), out)
        expected_df = summarize_days(vehicle_days(fleet.clean_rentals, fleet.period))
        assert_same_rows(actual_df.toArrow(), expected_df.toArrow())

    extended_period = fleet.period.widened(30, 30)
    actual_df = streams.stream_daily_summary(fleet, out, **asdict(extended_period))
    expected_df = summarize_days(vehicle_days(fleet.clean_rentals, extended_period))
    assert_same_rows(actual_df.toArrow(), expected_df.toArrow())


def test_new_extract_backfills_days_outside_previous_period(landing, out):
    initial_df = streams.stream_daily_summary(
        landing(line("01-30", "02-02", "40,000")), out
    )
    assert [row.total_rev for row in initial_df.collect()] == [10_000] * 2
    february = line("02-10", source_file="revenue_202302.csv")
    updated_df = streams.stream_daily_summary(landing(february), out)
    assert [row.total_rev for row in updated_df.collect()] == [10_000] * 5


@pytest.mark.parametrize(
    "job", [streams.stream_daily_summary, streams.stream_presence_intervals]
)
def test_late_arriving_row_rewrites_one_bucket(landing, out, job):
    def ingest_and_get_bucket_dirs(*lines):
        return {
            path.rpartition("/")[0] for path in job(landing(*lines), out).inputFiles()
        }

    before = ingest_and_get_bucket_dirs(*(line(spot=spot) for spot in range(30)))
    after = ingest_and_get_bucket_dirs(line("01-11", spot=3))
    assert len(before) == len(after) == 4 and len(after - before) == 1


def test_alert_is_raised_cleared_and_reversed(spark, landing, out):
    bands = [
        (day("01-10"), 1, "Microcar", 2, 8000.0, 20_000.0),
        (day("01-10"), 2, "Microcar", 2, None, None),
    ]
    schema = ["date", "spot_id", "vehicle_type", "inventory_est", "y_q10", "y_q90"]
    publish(spark.createDataFrame(bands, schema), f"{out}/bands")

    def ingest_and_get_alerts(*lines):
        alerts_df = streams.stream_band_alerts(landing(*lines), f"{out}/bands", out)
        return alerts_df.select("actual", "direction").collect()

    assert ingest_and_get_alerts(line(), line(spot=2), line("01-11")) == [(5000, "low")]
    assert ingest_and_get_alerts(line(amount="30,000")) == []
    assert ingest_and_get_alerts(line("01-09", "01-10", amount="4")) == [
        (20_001, "high")
    ]
    assert ingest_and_get_alerts(line(amount="-40,002")) == []
