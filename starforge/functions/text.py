"""Column expressions for cleaning strings."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, concat, lit, raise_error, when

# Unicode whitespace characters, which do not include the zero-width space (U+200B).
WHITESPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Missing-value tokens used by spreadsheets and data tools.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def fail_if_unparsed(parsed: Column, text: Column, expected: str) -> Column:
    """Return `parsed`, failing the job if a non-null `text` was parsed to null."""
    error = raise_error(concat(lit(f"Not {expected}: "), text))
    return coalesce(parsed, when(text.isNotNull(), error))


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's `trim` removes only spaces."""
    return btrim(text, lit(WHITESPACE))


def null_if_missing(text: Column) -> Column:
    """Replace missing-value tokens with null."""
    return when(~text.isin(*MISSING_TOKENS), text)
