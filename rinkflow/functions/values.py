"""Column expressions that decide cell nulls and types and render typed values.

Null spellings, type votes and casts are ordinary Spark SQL expressions that
stay in whole-stage code generation. Only rendering a double as text uses an
Arrow-batched pandas function, for values that are written out as text.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell spellings read as missing values, matched exactly (case and spaces
# matter): the empty string plus the 18 tokens of the common CSV null list.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Shapes a column's non-null values must all have to get a type.
BOOLEAN_PATTERN = r"^(?i)(true|false)\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = (r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
                   r"|(?i)[+-]?(inf|infinity|nan))\z")

# Shapes a cell can have, in the order that a column widens; whole numbers beyond 64 bits count as decimals.
INTEGER_SHAPE, DECIMAL_SHAPE, BOOLEAN_SHAPE, OTHER_SHAPE = 1, 2, 3, 4

# Type names reported for CSV and sheet columns.
BOOLEAN, BIGINT, DOUBLE, STRING, TIMESTAMP = "boolean", "bigint", "double", "string", "timestamp"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_token(value) -> Column:
    """The value, or null when it is one of the null spellings."""
    v = _col(value)
    return F.when(~v.isin(*NULL_TOKENS), v)


def is_integer_text(value) -> Column:
    """Optional sign and ASCII digits that fit a signed 64-bit integer; null for null."""
    v = _col(value)
    return F.when(v.isNotNull(), v.rlike(INTEGER_PATTERN) & v.try_cast("bigint").isNotNull())


def as_double(value) -> Column:
    """A cell of a double column as a double; NaN may carry a sign, in any case."""
    v = _col(value)
    return F.when(v.rlike(r"^(?i)[+-]?nan\z"), F.lit(float("nan"))).otherwise(v.try_cast("double"))


def type_votes(value) -> list[Column]:
    """Aggregates over one column's non-null values, read by ``decided_type``.

    Each cell votes once, with the narrowest shape it has. Missing cells never vote.
    """
    v = _col(value)
    integer = F.when(v.try_cast("bigint").isNotNull(), F.lit(INTEGER_SHAPE)).otherwise(F.lit(DECIMAL_SHAPE))
    shape = F.when(v.isNotNull(), F.when(v.rlike(INTEGER_PATTERN), integer)
                   .when(v.rlike(DECIMAL_PATTERN), F.lit(DECIMAL_SHAPE))
                   .when(v.rlike(BOOLEAN_PATTERN), F.lit(BOOLEAN_SHAPE)).otherwise(F.lit(OTHER_SHAPE)))
    return [F.count(v).alias("non_null"), F.min(shape).alias("narrowest"), F.max(shape).alias("widest")]


def decided_type() -> Column:
    """Type from the votes: boolean, then bigint, then double, else string.

    A column without any non-null value is double, as an all-missing numeric
    column would be.
    """
    return (F.when(F.col("non_null") == 0, F.lit(DOUBLE))
            .when((F.col("narrowest") == BOOLEAN_SHAPE) & (F.col("widest") == BOOLEAN_SHAPE), F.lit(BOOLEAN))
            .when(F.col("widest") == INTEGER_SHAPE, F.lit(BIGINT))
            .when(F.col("widest") == DECIMAL_SHAPE, F.lit(DOUBLE))
            .otherwise(F.lit(STRING)))


def _float_repr(values: pd.Series) -> pd.Series:
    texts = pd.Series(None, index=values.index, dtype=object)
    present = values.notna()
    texts[present] = [repr(float(v)) for v in values[present]]
    return texts


_FLOAT_REPR_UDF = []


def _float_repr_udf():
    if not _FLOAT_REPR_UDF:
        _FLOAT_REPR_UDF.append(F.pandas_udf(_float_repr, "string"))
    return _FLOAT_REPR_UDF[0]


def python_float_text(d) -> Column:
    """A double as its shortest round-trip text in the common repr layout.

    Positional between 1e-4 and 1e16, scientific with a two-digit signed
    exponent outside ('1e+16', '1.5e-05'); 'inf', '-inf' and 'nan' for the
    special values. Rendered in Arrow batches by Python's float repr, which
    defines this layout; nulls stay null.
    """
    x = _col(d)
    return F.when(F.isnan(x), F.lit("nan")).otherwise(_float_repr_udf()(x))


def short_decimal_text(value) -> Column:
    """The text of a double whose cell is a plain decimal of up to 15 characters; null for any other cell.

    So few digits come back from a double unchanged, so the cell's own text needs only its zeros put right.
    Numbers below 0.0001, which are written with an exponent, are left out.
    """
    v = _col(value)
    whole = F.when(F.contains(v, F.lit(".")), v).otherwise(F.concat(v, F.lit(".0")))
    tidy = F.regexp_replace(whole, r"(\.[0-9]+?)0+\z", "$1")
    return F.when((F.length(v) <= 15) & v.rlike(r"^-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?\z") & ~v.rlike(r"^-?0\.0000"), tidy)


def typed_text(value, column_type) -> Column:
    """A null-normalized cell rendered as its typed value.

    bigint as decimal digits ('007' is '7'), double in shortest round-trip
    form, boolean as 'true'/'false', strings unchanged; null stays null.
    """
    v = _col(value)
    t = _col(column_type)
    short = short_decimal_text(v)
    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(t == BIGINT, v.try_cast("bigint").cast("string"))
            .when(t == DOUBLE, F.coalesce(short, python_float_text(F.when((t == DOUBLE) & short.isNull(), as_double(v)))))
            .when(t == BOOLEAN, F.lower(v))
            .otherwise(v))
