"""Tests that triage accepts, quarantines or deduplicates every row of a dirty source."""

import json

import pytest

from starforge.operators.triage import triage
from starforge.schemas import Field, table
from starforge.session import session_settings
from tests.support.compare import assert_rows, create_local_df

SPEC = table("visits", Field("id", "bigint"), Field("day", "date"), Field("place"))
DDL = "id string, day string, place string, note string"
DAY = "2024-01-01"

# Synthetic test cases: (row, number of copies, expected rejection reason or None).
CASES = [
    (("1", DAY, "A", None), 1, None),
    (("2", None, "A", None), 3, None),
    (("3", DAY, "A", None), 2, "id: repeated_key"),
    (("3", DAY, "A", "differs"), 1, "id: repeated_key"),
    (("4", "soon", "A", None), 1, "id: repeated_key"),
    (("4", DAY, "A", None), 1, "id: repeated_key"),
    (("5", "soon", None, None), 1, "day: bad_date"),
    (("6", "", "A", None), 2, "day: bad_date"),
    (("7", DAY, None, None), 1, "place: missing"),
    ((None, DAY, "A", None), 1, "id: null_key"),
]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
@pytest.mark.parametrize(
    "cases", [CASES, CASES[:1], []], ids=["dirty", "clean", "empty"]
)
def test_every_row_is_accepted_quarantined_or_deduplicated(
    spark, cases, broadcast_limit
):
    input_rows = [row for row, copies, _ in cases for _ in range(copies)]
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        triaged = triage(
            create_local_df(spark, DDL, input_rows), SPEC, required=["place"]
        )
        quarantined_rows = triaged.quarantined.collect()
    assert triaged.source_rows == len(input_rows)
    assert_rows(
        triaged.accepted,
        [(int(row[0]), *row[1:3]) for row, _, reason in cases if not reason],
    )
    assert_rows(
        [(*json.loads(row.record).values(), row.reason) for row in quarantined_rows],
        [(*row, reason) for row, _, reason in cases if reason],
    )
