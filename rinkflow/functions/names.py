"""Column expressions that name files, datasets and tables."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Extensions the raw folder is scanned for; matching is case-sensitive.
CSV_SUFFIXES = (".csv",)
EXCEL_SUFFIXES = (".xlsx", ".xls", ".xlsm")
SUPPORTED_SUFFIXES = CSV_SUFFIXES + EXCEL_SUFFIXES


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(path) -> Column:
    """Last path segment."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def file_suffix(name) -> Column:
    """The last '.'-suffix with its dot; empty when there is none.

    A leading dot alone does not start a suffix ('.profile' has none).
    """
    return F.regexp_extract(_col(name), r"^.+(\.[^.]*)$", 1)


def file_stem(name) -> Column:
    """The name without its last suffix; inner dots, case and spaces stay."""
    c = _col(name)
    return c.substr(F.lit(1), F.length(c) - F.length(file_suffix(c)))


def sanitize_name(name) -> Column:
    """Keep Unicode letters, digits, '-' and '_', then lower-case.

    'Q1 Sales' gives 'q1sales'; a name of only punctuation gives ''.
    """
    return F.lower(F.regexp_replace(_col(name), r"[^\p{L}\p{N}_-]", ""))


def dataset_name(stem, sheet_name) -> Column:
    """The stem for a CSV file (null sheet), stem + '_' + sanitized sheet otherwise."""
    sheet = _col(sheet_name)
    return F.when(sheet.isNull(), _col(stem)).otherwise(
        F.concat(_col(stem), F.lit("_"), sanitize_name(sheet)))


def safe_table_name(dataset) -> Column:
    """Lower-case, then every character outside a-z, 0-9 and '_' becomes '_'.

    'book_2023-24' gives 'book_2023_24'; accented letters are replaced too.
    """
    return F.regexp_replace(F.lower(_col(dataset)), r"[^a-z0-9_]", "_")


def is_hidden_name(name) -> Column:
    """Names starting with '_' or '.' are hidden from Hadoop-style listings."""
    return _col(name).rlike(r"^[_.]")


def team_code(code) -> Column:
    """Team codes compare without outer spaces and in upper case."""
    return F.upper(F.trim(_col(code)))


def single_spaced(text) -> Column:
    """Text without outer spaces and with one space between words; case stays."""
    return F.trim(F.regexp_replace(_col(text), " +", " "))


def _decomposed(names: pd.Series) -> pd.Series:
    return names.map(lambda name: name and unicodedata.normalize("NFD", name))


def folded_name(name) -> Column:
    """A name as compared between sources: lower case, no accents, single spaces.

    Accents are the combining marks of the canonical decomposition, so 'É' equals 'e' while 'ø' is a letter
    of its own. Only names beyond ASCII go through Python.
    """
    lower = F.lower(_col(name))
    beyond = lower.rlike(r"[^\x00-\x7F]")
    apart = F.pandas_udf(_decomposed, "string")(F.when(beyond, lower))
    return single_spaced(F.regexp_replace(F.when(beyond, apart).otherwise(lower), r"\p{M}+", ""))
