import pytest

from fleetpanel import cli
from fleetpanel.jobs.store import read_store
from tests.made_up import line, write_tables


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert exc_info.value.code == 0 and "--save" in capsys.readouterr().out


def test_jobs_chain_via_output_paths(spark, tmp_path, out, capsys):
    data_dir = write_tables(tmp_path, {"rentals": [line(), line(spot=2)]})
    cli.main(
        [
            "build-feature-store",
            "--data",
            data_dir,
            "--blocked-ids",
            "2",
            "--out",
            f"{out}/store",
        ]
    )
    cli.main(["eda-report", "--store", f"{out}/store", "--out", f"{out}/report"])
    cli.main(
        [
            "query",
            "--name",
            "extract_period",
            "--data",
            data_dir,
            "--save",
            f"{out}/period",
        ]
    )

    assert "rev_per_vehicle" in capsys.readouterr().out
    assert read_store(spark, f"{out}/store").count() == 26
    assert read_store(spark, f"{out}/period").first().n_days == 26
    weekday_df = read_store(spark, f"{out}/report/type_weekday")
    assert weekday_df.columns == ["vehicle_type", *"0123456"]
    assert weekday_df.first()["1"] == pytest.approx(10_000 / 3)
