"""Cast rows to a declared schema without rounding, overflow or truncation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    isnotnull,
    length,
    lit,
    raise_error,
    struct,
    to_json,
    when,
)

from starforge.functions.dates import to_day
from starforge.functions.numbers import whole_number, integer_rejection_reason
from starforge.functions.text import null_if_missing
from starforge.operators.frames import explode_variants, named, quoted
from starforge.schemas import Field, TableSpec


class Conformance:
    """Validate a DataFrame against a table spec. Columns match by name, and null is always valid.

    With `missing_tokens`, placeholders such as `N/A` are treated as null. `date_format` is a Spark
    datetime pattern for dates that don't start with yyyy-MM-dd.

    The `columns` and `reason` expressions must be selected from the `rows` attribute. `columns`
    holds the declared columns cast to their types, with null for invalid values. `reason` lists a
    row's validation errors, such as `date: bad_date`, and is null for valid rows.
    """

    def __init__(
        self,
        rows: DataFrame,
        spec: TableSpec,
        missing_tokens: bool = False,
        date_format: str | None = None,
    ):
        dtypes = dict(rows.dtypes)
        missing_columns = [name for name in spec.columns if name not in dtypes]
        if missing_columns:
            raise ValueError(
                f"{spec.name} lacks the columns {', '.join(missing_columns)}"
            )
        values, parsed, self._reasons = {}, {}, {}
        for field in spec.fields:
            name, raw = field.name, col(field.name)
            cleaned = (
                null_if_missing(raw)
                if missing_tokens and dtypes[name] == "string"
                else raw
            )
            if field.max_length is not None:
                values[name] = when(
                    length(raw) <= field.max_length, cleaned.cast("string")
                )
                self._reasons[name] = when(
                    cleaned.isNotNull() & values[name].isNull(), "too_long"
                )
            elif _is_safe_cast(dtypes[name], field.type):
                values[name] = cleaned.cast(field.type)
            else:
                parsed[f"_parsed_{name}"], reason = _parse(
                    raw.cast("string"), field, date_format
                )
                values[name] = col(f"_parsed_{name}")
                self._reasons[name] = when(
                    values[name].isNull() & cleaned.isNotNull(), reason
                )
        self._spec = spec
        self._source_columns = [quoted(name) for name in rows.columns]
        self.rows = self._filterable = rows
        if parsed:
            self.rows = rows.withColumns(parsed)
            # A generator blocks predicate pushdown, which would duplicate the parsing in filters.
            pushdown_barrier = explode_variants({name: col(name) for name in parsed})
            self._filterable = self.rows.select(*self._source_columns, pushdown_barrier)
        self.columns = named(values)
        self._unfit = isnotnull(coalesce(*self._reasons.values(), lit(None)))
        errors = (
            concat(lit(f"{name}: "), reason) for name, reason in self._reasons.items()
        )
        self.reason = when(self._unfit, concat_ws("; ", *errors))

    def accepted(self, *passthrough_columns: str, strict: bool = False) -> DataFrame:
        """Return passthrough and cast columns of valid rows. If `strict`, invalid rows raise."""
        is_valid = ~self._unfit
        if strict:
            record = to_json(struct(*passthrough_columns, *self._spec.columns))
            message = concat_ws(
                " ", lit(f"Unfit {self._spec.name} row,"), self.reason, record
            )
            # Use a filter so the check runs even if the caller selects none of the invalid columns.
            is_valid = when(
                self._unfit, raise_error(message).cast("boolean")
            ).otherwise(True)
        return self._filterable.filter(is_valid).select(
            *passthrough_columns, *self.columns
        )

    def refused(self) -> DataFrame:
        """Return invalid rows with their original values and the rejection `reason`."""
        invalid_df = self._filterable.filter(self._unfit)
        return invalid_df.select(*self._source_columns, self.reason.alias("reason"))

    def failures(self, *passthrough_columns: str) -> DataFrame:
        """Return passthrough columns, `column_name`, `raw_value` and `reason` per invalid value."""
        reasons = self._reasons or {self._spec.key: self.reason}
        error_records = (
            {
                "column_name": lit(name),
                "raw_value": col(name).cast("string"),
                "reason": reason,
            }
            for name, reason in reasons.items()
        )
        invalid_df = self._filterable.filter(self._unfit)
        return invalid_df.select(
            *passthrough_columns, explode_variants(*error_records)
        ).dropna(subset="reason")


def _is_safe_cast(source_type: str, declared_type: str) -> bool:
    is_widening = (source_type, declared_type) == ("int", "bigint")
    return is_widening or declared_type in (source_type, "string")


def _parse(
    text: Column, field: Field, date_format: str | None
) -> tuple[Column, Column]:
    """Return the parsed value and the rejection reason to report if it is null."""
    if field.type == "date":
        return to_day(text, date_format), lit("bad_date")
    if field.type in ("int", "bigint"):
        return whole_number(text, field.type), integer_rejection_reason(text)
    raise ValueError(f"{field.name} is declared with the unsupported type {field.type}")
