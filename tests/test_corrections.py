"""Test quarantine replay, lot updates and reconciliation. All rows and failures are synthetic."""

from collections import Counter

import pytest

from platelot.analytics.preparation import analysis_data
from platelot.analytics.reconciliation import reconcile_visits
from platelot.plans.load import FeedLoader
from platelot.plans.lot_changes import RevisedAnalysis
from platelot.schemas import INSPECTION_FEED, INSPECTION_SCHEMA, LOT_SCHEMA
from platelot.sources.messages import repair_quarantined_messages
from tests.support import make_df, make_inspection, make_lot, messages, collect_tuples

CHANGE_COLUMNS = ["property_value", "copies_before", "copies_after"]


def test_quarantine_replay_nullifies_invalid_values_and_is_idempotent(spark, tmp_path):
    invalid_record = {
        "camis": "2",
        "bbl": "n/a",
        "score": "7",
        "inspection_date": "2024-02-30",
    }
    loader = FeedLoader(spark, INSPECTION_FEED, str(tmp_path))
    loader.topic.deliver(
        messages(spark, [{"camis": "1"}, invalid_record, invalid_record, "{cut"])
    )
    loader.ingest()
    table = loader.table
    # Simulate the files left by a replay that fails just before committing.
    uncommitted_path = f"{table.folder('replayed')}/v00000001-delta"
    repair_quarantined_messages(table.quarantine(), INSPECTION_FEED).write.parquet(
        uncommitted_path
    )
    assert (table.rows().count(), table.quarantine().count()) == (1, 3)

    assert [table.replay_quarantine(), table.replay_quarantine()] == [2, 0]
    assert collect_tuples(table.rows(), "camis", "score") == [
        ("1", None),
        ("2", 7),
        ("2", 7),
    ]
    assert (
        collect_tuples(table.replayed_rows(), "blanked_fields")
        == [("inspection_date,bbl",)] * 2
    )
    assert collect_tuples(table.quarantine(), "msg_offset", "msg_value") == [
        (3, b"{cut")
    ]
    table.reset()
    assert table.rows().isEmpty()


def test_lot_change_counts_include_identical_rows_from_unchanged_lots(spark, tmp_path):
    inspections_df = make_df(
        spark, INSPECTION_SCHEMA, [make_inspection(bbl=1), make_inspection(bbl=None)]
    )
    store = RevisedAnalysis(inspections_df, str(tmp_path), 2025)
    store.build(make_df(spark, LOT_SCHEMA, []))
    messages_df = messages(spark, [make_lot(assesstot=5.0), "{cut"])
    assert set(collect_tuples(store.apply(messages_df), *CHANGE_COLUMNS)) == {
        (None, 2, 1),
        (5.0, 0, 1),
    }

    versions = store.versions.live()
    assert store.apply(messages_df).isEmpty() and store.versions.live() == versions
    assert store.lots.quarantine.read().count() == 1


def test_next_lot_update_recovers_interrupted_update(spark, tmp_path):
    inspections_df = make_df(
        spark,
        INSPECTION_SCHEMA,
        [make_inspection(camis=str(n), bbl=n) for n in (1, 2, 3)],
    )
    store = RevisedAnalysis(inspections_df, str(tmp_path), 2025)
    store.build(
        make_df(
            spark,
            LOT_SCHEMA,
            [make_lot(assesstot=1.0), make_lot(assesstot=2.0), make_lot(bbl=3)],
        )
    )
    store.apply(
        messages(
            spark, [make_lot(bbl=2, assesstot=3.0), make_lot(bbl=3, assesstot=6.0)]
        )
    )
    store.lots.apply(messages(spark, [make_lot(assesstot=4.0)], 2))

    changes_df = store.apply(messages(spark, [make_lot(bbl=2, assesstot=0.0)], 3))
    expected_deletes = {(value, 1, 0) for value in (1.0, 2.0, 3.0)}
    assert set(collect_tuples(changes_df, *CHANGE_COLUMNS)) == expected_deletes | {
        (4.0, 0, 1),
        (None, 0, 1),
    }
    rebuilt_df = analysis_data(inspections_df, store.lots.table.read(), as_of_year=2025)
    assert collect_tuples(store.analysis()) == collect_tuples(rebuilt_df)


@pytest.mark.usefixtures("any_size")
def test_reconciliation_compares_full_rows_and_column_value_sets(spark):
    def make_input_df(*rows):
        return make_df(
            spark,
            INSPECTION_SCHEMA,
            [dict(zip(("camis", "score", "dba"), r)) for r in rows],
        )

    table_df = make_input_df(
        ("same", 1),
        ("same", 1),
        ("gone", 1),
        (None, 1, ""),
        ("x", 1, "a"),
        ("x", 2, "b"),
    )
    feed_df = make_input_df(
        ("same", 1), ("new", 1), (None, None, None), ("x", 1, "b"), ("x", 2, "a")
    )
    assert Counter(
        collect_tuples(reconcile_visits(table_df, feed_df).drop("inspection_date"))
    ) == {
        ("same", "same", 1, 1, 1, None): 1,
        ("gone", "table_only", 1, 0, 0, None): 1,
        ("new", "feed_only", 0, 1, 0, None): 1,
        (None, "changed", 1, 1, 0, "dba,score"): 1,
        ("x", "changed", 2, 2, 0, ""): 1,
    }
