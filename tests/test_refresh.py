from fleetpanel.jobs import store
from fleetpanel.operators import refresh
from fleetpanel.sources.scratch import materialize
from tests.made_up import make_fleet, line


def test_upserts_and_unchanged_rows_match_rebuilt_panel(spark, out):
    history = [
        line("01-06", "01-06"),
        line("01-06", "01-06", spot=77) | {"vehicle_type": "van"},
    ]
    new_lines = [line("02-10", "02-11"), line("01-20", "01-20", spot=78)]
    new_lines = [row | {"source_file": "revenue_202302.csv"} for row in new_lines]
    # The stored panel includes a rental later deleted from the source, so some rows are zeroed out.
    deleted_line = line("01-30", "01-30", spot=77)
    stored_df = store.store_daily_panel(
        make_fleet(spark, [*history, deleted_line]), out
    )
    fleet = make_fleet(spark, history + new_lines)
    new_rentals_df = fleet.clean_rentals.filter("source_file = 'revenue_202302.csv'")
    upserts_df = refresh.compute_panel_upserts(
        stored_df, fleet.clean_rentals, new_rentals_df, fleet.period
    )
    upserts_df = materialize(upserts_df)

    old_rows = set(stored_df.collect())
    new_rows = set(fleet.panel.days().collect())
    assert set(upserts_df.drop("merge_action").collect()) == new_rows - old_rows
    assert (
        set(refresh.unchanged(stored_df, upserts_df, fleet.period).collect())
        == new_rows & old_rows
    )
    assert not upserts_df.filter(
        "merge_action = 'updated' AND inventory_est = 0"
    ).isEmpty()
