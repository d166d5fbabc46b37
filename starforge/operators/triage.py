"""Split source rows into accepted and quarantined rows based on key and type constraints."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from starforge.operators.conform import Conformance
from starforge.operators.dedupe import summarize_keys
from starforge.operators.frames import quoted
from starforge.operators.joins import null_safe_join
from starforge.schemas import TableSpec
from starforge.scratch import materialize, materialize_with_metrics

QUARANTINE_DDL = "source string, reason string, record string"


@dataclass(frozen=True)
class Triage:
    """Validation result. Each of the `source_rows` is accepted, quarantined or a duplicate."""

    accepted: DataFrame
    quarantined: DataFrame
    source_rows: int


def triage(
    rows: DataFrame,
    spec: TableSpec,
    required: Sequence[str] = (),
    store_accepted: bool = True,
) -> Triage:
    """Deduplicate identical rows and quarantine those that violate `spec`.

    A row is quarantined if its key is null or still duplicated, a value is invalid, or a
    `required` column is null. The few suspect rows are read in full from the source once and
    validated separately, so reading `quarantined` doesn't rescan the source.

    Callers that write `accepted` directly to a table can disable `store_accepted`. Those rows are
    then read from the source instead of being materialized in scratch space.
    """
    conformance = Conformance(rows, spec)
    suspect_keys_df, n_valid = _find_suspect_keys(conformance, spec.key, required)
    raw_suspect_df = null_safe_join(rows, suspect_keys_df, [spec.key], "left_semi")
    deduplicated_df = raw_suspect_df.groupBy(*map(quoted, rows.columns)).agg(
        count("*").alias("_copies")
    )
    materialized_df, metrics = materialize_with_metrics(
        deduplicated_df, n_doubtful=F.sum("_copies")
    )
    suspect_df = materialized_df.drop("_copies")
    validation_df = materialize(_validate_rows(suspect_df, spec, required))
    rejected_keys_df = validation_df.dropna(subset="reason").select(
        col("_key").alias(spec.key), "reason"
    )
    rejected_df = null_safe_join(suspect_df, rejected_keys_df, [spec.key], "inner")
    valid_df = null_safe_join(
        conformance.rows, suspect_keys_df, [spec.key], "left_anti"
    ).select(*conformance.columns)
    valid_suspect_df = validation_df.filter(isnull("reason")).select(*spec.columns)
    accepted_df = valid_df.unionByName(valid_suspect_df)
    return Triage(
        accepted=materialize(accepted_df) if store_accepted else accepted_df,
        quarantined=to_quarantine_records(rejected_df, spec.name),
        source_rows=n_valid + (metrics["n_doubtful"] or 0),
    )


def to_quarantine_records(rejected_df: DataFrame, source: str) -> DataFrame:
    """Convert rejected rows to the shared quarantine schema: source, reason and the row as JSON."""
    record = struct(*(name for name in rejected_df.columns if name != "reason"))
    return rejected_df.select(
        lit(source).alias("source"),
        "reason",
        to_json(record, {"ignoreNullFields": "false"}).alias("record"),
    )


def _find_suspect_keys(
    conformance: Conformance, key: str, required: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return keys that are null, duplicated or on an invalid row, and the count of other keys."""
    is_invalid = isnull(key) | _rejection_reason(conformance, required).isNotNull()
    # Count invalid rows twice so that one aggregate per key detects both errors and duplicates.
    counts_df = conformance.rows.groupBy(key).agg(
        F.sum(when(is_invalid, 2).otherwise(1)).alias("_count")
    )
    is_suspect = col("_count") > 1
    observation = Observation()
    observed_df = counts_df.observe(observation, count_if(~is_suspect).alias("sound"))
    return (
        materialize(observed_df.filter(is_suspect).select(key)),
        observation.get["sound"],
    )


def _validate_rows(
    rows: DataFrame, spec: TableSpec, required: Sequence[str]
) -> DataFrame:
    """Return each `_key` with its cast columns and its rejection `reason`, if any."""
    conformance = Conformance(summarize_keys(rows, [spec.key]), spec)
    reason = coalesce(
        when(isnull(spec.key), f"{spec.key}: null_key"),
        when(col("conflict"), f"{spec.key}: repeated_key"),
        _rejection_reason(conformance, required),
    )
    return conformance.rows.select(
        col(spec.key).alias("_key"), reason.alias("reason"), *conformance.columns
    )


def _rejection_reason(conformance: Conformance, required: Sequence[str]) -> Column:
    missing_reasons = (
        when(isnull(column), f"{column}: missing") for column in required
    )
    return coalesce(conformance.reason, *missing_reasons)
