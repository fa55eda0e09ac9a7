from marketlens.jobs.history import PERIODS_TABLE, merge_status_changes, read_periods
from marketlens.sources.schema import STATUS_CHANGES
from marketlens.sources.tables import read_table
from tests.builders import after_start
from tests.support import collect_rows


def test_late_arriving_changes_split_and_merge_stored_periods(
    spark, marketplace, store
):
    def merge_batch(batch_id, *changes):
        rows = [
            {
                "change_id": change_id,
                "status": status,
                "status_changed_at": after_start(hours=hours),
            }
            for change_id, status, hours in changes
        ]
        changes_df = read_table(
            spark, marketplace(booking_status_changes=rows), STATUS_CHANGES
        )
        merge_status_changes(changes_df, store, batch_id)
        return collect_rows(
            read_periods(store), "period_no", "status", "valid_from", "valid_to"
        )

    initial_changes = [(1, "pending", 1), (2, "pending", 3), (3, None, 4)]
    single_period = [(1, "pending", after_start(hours=1), None)]
    assert merge_batch("a", *initial_changes) == single_period
    assert merge_batch("b", (4, "confirmed", 2)) == [
        (1, "pending", after_start(hours=1), after_start(hours=2)),
        (2, "confirmed", after_start(hours=2), after_start(hours=3)),
        (3, "pending", after_start(hours=3), None),
    ]
    assert merge_batch("c", (5, "pending", 2)) == single_period
    assert merge_batch("again", *initial_changes, (4, "confirmed", 2)) == single_period
    assert store.read_batch(PERIODS_TABLE, "again").count() == 0
    rejects_df = store["booking_status_changes_rejects"]
    assert collect_rows(rejects_df, "change_id", "reject_reason") == [
        (3, "null:status")
    ]
