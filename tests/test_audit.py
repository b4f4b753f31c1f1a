import re

from fleetpanel.operators import rentals
from tests.made_up import make_fleet, line


def test_detects_duplicates_across_source_files_with_one_shuffle_of_lines(
    spark, capsys
):
    later_extract = {"source_file": "revenue_202302.csv"}
    fleet = make_fleet(
        spark, [line(), line(), line() | later_extract, line(spot=77) | later_extract]
    )
    audit_df = rentals.audit_lines(fleet.input("rentals").repartition(3), fleet.blocked)
    audit_df.explain()
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(.*vehicle_id", capsys.readouterr().out
            )
        )
        == 1
    )
    actual = sorted(
        audit_df.select("source_file", "n_rows", "n_repeats", "n_late").collect()
    )
    assert actual == [("revenue_202301.csv", 2, 1, 0), ("revenue_202302.csv", 2, 1, 2)]
