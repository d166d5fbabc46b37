"""Detect changes between consecutive club snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, struct, when

from starforge.operators.dedupe import least
from starforge.operators.frames import explode_variants
from starforge.operators.periods import collect_export_dates, get_next_date
from starforge.schemas import CLUB_ATTRIBUTES


def diff_club_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return clubs `added`, `removed` or `changed` since the prior snapshot, with changed columns.

    The first snapshot is the baseline. Duplicates per club and snapshot resolve to the row that
    sorts first. Each row is emitted as the new state of its own snapshot and the old state of the
    next, so a single aggregation can compare them.
    """
    dates = collect_export_dates(snapshots, "snapshot_date")
    snapshot_date = col("snapshot_date")
    state = struct(*CLUB_ATTRIBUTES)
    clubs = least(
        snapshots.dropna(subset="club_id"),
        ["club_id", "snapshot_date"],
        CLUB_ATTRIBUTES,
    )
    state_variants = explode_variants(
        {"snapshot_date": snapshot_date, "is_new": lit(True), "state": state},
        {
            "snapshot_date": get_next_date(snapshot_date, dates),
            "is_new": lit(False),
            "state": state,
        },
    )
    state_pairs = (
        clubs.select("club_id", state_variants)
        .filter(snapshot_date.isin(dates[1:]))
        .groupBy("snapshot_date", "club_id")
        .agg(
            F.max(when(~col("is_new"), col("state"))).alias("old"),
            F.max(when(col("is_new"), col("state"))).alias("new"),
        )
    )
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    changed_columns = (
        when(~old[name].eqNullSafe(new[name]), name) for name in CLUB_ATTRIBUTES
    )
    return state_pairs.filter(~old.eqNullSafe(new)).select(
        "snapshot_date",
        "club_id",
        change_type.alias("change"),
        when(change_type == "changed", concat_ws(",", *changed_columns)).alias(
            "changed_columns"
        ),
    )
