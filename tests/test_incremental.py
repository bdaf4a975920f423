"""Tests for tables updated by incremental batch merges."""

import pytest

from feetrace.incremental.attempt_counts import AttemptCounts
from feetrace.incremental.cases import UnbilledCases
from feetrace.incremental.delivery_status import DeliveryStatuses
from tests.compare import values
from tests.tables import DAY, MONDAY, WEEK, make_dataframe, make_message, messages


@pytest.fixture
def batch(spark):
    return lambda *rows: make_dataframe(spark, "billing_transactions", list(rows))


def test_late_rows_are_counted_once_in_their_event_week(spark, tmp_path, batch):
    late_df = batch(
        make_message(MONDAY - DAY, dnstatus=None),
        make_message(MONDAY, msisdn=None),
        make_message(None),
    )
    AttemptCounts(spark, tmp_path).merge(batch(*messages(2, MONDAY - DAY)), 1)
    counts = AttemptCounts(spark, tmp_path)
    for batch_id, batch_df in (
        (3, late_df),
        (3, late_df),
        (2, batch(make_message(msisdn=None))),
        (4, batch()),
    ):
        counts.merge(batch_df, batch_id)

    columns = [
        "week_start",
        "msisdn",
        "total_transactions",
        "delivered_transactions",
        "last_batch",
    ]
    assert values(counts.read(), *columns) == [
        ((MONDAY - WEEK).date(), "100", 3, 2, 3),
        (MONDAY.date(), None, 2, 2, 3),
    ]


@pytest.mark.parametrize("order", [(0, 1, 2, 1), (2, 1, 0, 2)])
def test_status_comes_from_latest_load_regardless_of_batch_order(
    spark, tmp_path, batch, order
):
    def make_status_update(trx_id, day_offset, status):
        return make_message(
            trx_id=trx_id, loaded_at=MONDAY + day_offset * DAY, dnstatus=status
        )

    batches = [
        batch(
            make_status_update(1, 0, "Pending"),
            make_status_update(1, 0, "Pending"),
            make_status_update(2, 0, "Failed"),
            make_status_update(3, 1, None),
        ),
        batch(
            make_status_update(1, 2, "Rejected"),
            make_status_update(2, 1, None),
            make_status_update(3, 1, "delivered"),
        ),
        batch(
            make_status_update(1, 1, "Delivered"), make_status_update(3, 1, "Failed")
        ),
    ]
    statuses = DeliveryStatuses(spark, tmp_path)
    for batch_id in order:
        statuses.merge(batches[batch_id], batch_id)

    assert sorted(map(tuple, statuses.read().collect())) == [
        (1, "Rejected", MONDAY, MONDAY + 2 * DAY, 4),
        (2, None, MONDAY, MONDAY + DAY, 2),
        (3, "Failed", MONDAY + DAY, MONDAY + DAY, 3),
    ]


def test_unbilled_cases_open_extend_and_close(spark, tmp_path):
    attempts = {
        "twice": [0, 3, 0],
        "always": [0, 0, 0],
        "leaves": [0, 0],
        "fine": [1, 1, 1],
    }
    week_starts = [(MONDAY + n * WEEK).date() for n in range(5)]
    cases = UnbilledCases(spark, tmp_path)

    def merge_week(week):
        rows = [
            ("GR", "b", account_id, counts[week])
            for account_id, counts in attempts.items()
            if week < len(counts)
        ]
        schema = "country_code string, platform string, accountid string, total_transactions long"
        cases.merge(spark.createDataFrame(rows, schema), week_starts[week])

    for week in (0, 1, 1, 2, 0):
        merge_week(week)
    assert values(
        cases.read(), "accountid", "opened_week", "last_week", "weeks", "state"
    ) == [
        ("always", week_starts[0], week_starts[2], 3, "open"),
        ("leaves", week_starts[0], week_starts[1], 2, "left"),
        ("twice", week_starts[0], week_starts[0], 1, "billed"),
        ("twice", week_starts[2], week_starts[2], 1, "open"),
    ]
    with pytest.raises(ValueError, match=str(week_starts[3])):
        merge_week(4)
