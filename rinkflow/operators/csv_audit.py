"""Audits and typed cells of CSV files held as lines.

Built on ``rinkflow.sources.csv_records``. File-level facts (line counts,
encoding, headers, malformed records) are per-file aggregations with map-side
partial results; cells are exploded from records and typed per (file, column)
with one vote aggregation, then rendered with JVM expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkflow.functions.values import (NULL_TOKENS, decided_type, null_if_token, type_votes,
                                       typed_text)
from rinkflow.session import stored
from rinkflow.sources.csv_records import (BOM, LINES_PER_BUCKET, assemble_records, assign_records,
                                          count_fields, normalize_header, split_fields)

TOO_MANY_FIELDS, INVALID_UTF8, UNCLOSED_QUOTE = "too_many_fields", "invalid_utf8", "unclosed_quote"


def file_encoding_audit(lines: DataFrame) -> DataFrame:
    """Per file: lines, BOM on the first line, CRLF lines, invalid and blank lines."""
    line = F.col("line")
    n = F.octet_length(line)
    has_cr = (n > 0) & (F.substring(line, -1, 1) == F.lit(bytearray(b"\r")))
    blank = (n == 0) | ((n == 1) & has_cr)
    return lines.groupBy("file_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        F.min(F.struct("line_no", (F.substring(line, 1, 3) == F.lit(bytearray(BOM))).alias("b")))
        .getField("b").alias("bom"),
        F.count_if(has_cr).cast("bigint").alias("crlf_lines"),
        F.count_if(~F.is_valid_utf8(line.cast("string"))).cast("bigint").alias("invalid_utf8_lines"),
        F.count_if(blank).cast("bigint").alias("blank_lines"))


class CsvParse:
    """Lines of a set of CSV files, split once into records, fields and headers.

    With ``keep`` what the records are made from is stored first, see ``assign_records``.
    """

    def __init__(self, lines: DataFrame, keep: Callable[[DataFrame, str], DataFrame] | None = None):
        self.lines = lines
        self.records = assemble_records(assign_records(lines, keep=keep)) \
            .withColumn("fields", split_fields(F.col("text"))) \
            .withColumn("n_fields", F.size("fields"))

    def line_stats(self) -> DataFrame:
        """Per file: n_lines, blank_lines (skipped), n_records (data), valid_utf8.

        Every line that is not skipped belongs to exactly one record, so the
        skipped lines are the file's lines minus its records' lines; no second
        pass over the record assignment is needed.
        """
        per_file = self.lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_lines"))
        per_rec = self.records.groupBy("file_id").agg(
            F.count(F.lit(1)).alias("n_rec"), F.sum("n_lines").alias("rec_lines"),
            F.bool_and("valid_utf8").alias("valid"))
        j = per_file.join(per_rec, "file_id", "left")
        return j.select(
            "file_id", F.col("n_lines").cast("bigint"),
            (F.col("n_lines") - F.coalesce("rec_lines", F.lit(0))).cast("bigint").alias("blank_lines"),
            F.greatest(F.coalesce("n_rec", F.lit(0)) - 1, F.lit(0)).cast("bigint").alias("n_records"),
            F.coalesce("valid", F.lit(True)).alias("valid_utf8"))

    def headers(self) -> DataFrame:
        """Per file: raw header fields, final column names and width."""
        h = self.records.where(F.col("record_no") == 0)
        return h.select("file_id", F.col("fields").alias("raw_names"),
                        normalize_header(F.col("fields")).alias("names"),
                        F.col("n_fields").cast("int").alias("n_cols"),
                        F.col("valid_utf8").alias("header_valid"))

    def bad_records(self) -> DataFrame:
        """Records that make their file unreadable, one row per record and reason."""
        return bad_records(self.records)


def bad_records(records: DataFrame) -> DataFrame:
    """Records that make their file unreadable, one row per record and reason.

    ``records`` needs file_id, record_no, first_line_no, closed, valid_utf8 and n_fields, and is read once for all reasons.
    """
    widths = records.where(F.col("record_no") == 0).select("file_id", F.col("n_fields").alias("n_cols"))
    no_count = F.lit(None).cast("int")
    wide = (F.col("record_no") >= 1) & F.col("closed") & (F.col("n_fields") > F.col("n_cols"))
    reasons = [(wide, TOO_MANY_FIELDS, F.col("n_fields").cast("int")), (~F.col("valid_utf8"), INVALID_UTF8, no_count),
               (~F.col("closed"), UNCLOSED_QUOTE, no_count)]
    found = F.array_compact(F.array(*(
        F.when(holds, F.struct(F.lit(reason).alias("reason"), count.alias("n_fields"))) for holds, reason, count in reasons)))
    return records.join(widths, "file_id").select("file_id", "record_no", "first_line_no", F.inline(found))


def malformed_records(lines: DataFrame) -> DataFrame:
    """``bad_records`` of CSV files held as lines. Only flags and field counts are stored, no field is."""
    records = assemble_records(assign_records(lines)).select(
        "file_id", "record_no", "first_line_no", "closed", "valid_utf8", count_fields(F.col("text")).alias("n_fields"))
    return bad_records(stored(records, "record-flags"))


def header_rows(headers: DataFrame) -> DataFrame:
    """One row per header field: col_index, raw_name, column_name."""
    return headers.select("file_id", F.posexplode(F.arrays_zip(
        F.col("raw_names").alias("raw_name"), F.col("names").alias("column_name")))) \
        .select("file_id", F.col("pos").cast("int").alias("col_index"),
                F.col("col.raw_name").alias("raw_name"), F.col("col.column_name").alias("column_name"))


def cells(records: DataFrame, headers: DataFrame) -> DataFrame:
    """One row per data record and header column, before typing.

    raw is the field as read (null when the record is short), value the field
    after null spellings became null; token and padded tell why a cell is null.
    """
    heads = headers.select("file_id", "names", "n_cols")
    data = records.where(F.col("record_no") >= 1).join(heads, "file_id")
    slots = F.transform(F.sequence(F.lit(0), F.col("n_cols") - 1), lambda i: F.struct(
        i.alias("col_index"), F.col("names")[i].alias("column_name"),
        F.try_element_at(F.col("fields"), i + 1).alias("raw")))
    exploded = data.select("file_id", "record_no", F.inline(slots))
    return exploded.select(
        "file_id", "record_no", F.col("col_index").cast("int"), "column_name", "raw",
        null_if_token(F.col("raw")).alias("value"),
        (F.col("raw").isNotNull() & F.col("raw").isin(*NULL_TOKENS)).alias("token"),
        F.col("raw").isNull().alias("padded"))


def null_counts(cell_rows: DataFrame) -> DataFrame:
    """Per file and column: null cells, token cells and padded cells."""
    return cell_rows.groupBy("file_id", "col_index", "column_name").agg(
        F.count_if(F.col("value").isNull()).cast("bigint").alias("null_cells"),
        F.count_if(F.col("token")).cast("bigint").alias("token_cells"),
        F.count_if(F.col("padded")).cast("bigint").alias("padded_cells"))


def field_values(records: DataFrame) -> DataFrame:
    """One row per field of the data records: file_id, col_index and value, without the cells that short records lack.

    For files none of whose records is wider than the header.
    """
    fields = records.where(F.col("record_no") >= 1).select("file_id", F.posexplode("fields").alias("col_index", "raw"))
    return fields.select("file_id", "col_index", null_if_token(F.col("raw")).alias("value"))


def column_types(cell_rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Per file and column: the type all non-null values fit, and their count.

    ``cell_rows`` are ``cells`` or ``field_values``, as missing cells have no vote.
    Columns of files without data records get 'double' (no values).
    """
    votes = cell_rows.groupBy("file_id", "col_index").agg(*type_votes(F.col("value")))
    cols = header_rows(headers).select("file_id", "col_index", "column_name")
    joined = cols.join(votes, ["file_id", "col_index"], "left").fillna(0, subset=["non_null"])
    return joined.select("file_id", "col_index", "column_name",
                         decided_type().alias("column_type"),
                         F.col("non_null").cast("bigint").alias("non_null"))


def typed_cells(cell_rows: DataFrame, types: DataFrame) -> DataFrame:
    """Cells with their column's type and the typed value written as text."""
    t = types.select("file_id", "col_index", "column_type")
    return cell_rows.join(t, ["file_id", "col_index"]).select(
        "file_id", "record_no", "col_index", "column_name", "column_type",
        typed_text(F.col("value"), F.col("column_type")).alias("value"))


def record_values(records: DataFrame, headers: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Data records of the files in ``headers`` as arrays of header width: the fields with null spellings
    made null and short records padded, plus the ``keep`` columns of ``headers``. Types are applied when written."""
    widths = headers.select("file_id", "n_cols", *(keep or []))
    data = records.where(F.col("record_no") >= 1).join(widths, "file_id")
    missing = F.array_repeat(F.lit(None).cast("string"), F.greatest(F.col("n_cols") - F.size("fields"), F.lit(0)))
    values = F.transform(F.slice(F.concat("fields", missing), 1, F.col("n_cols")), null_if_token)
    return data.select("file_id", "record_no", values.alias("values"), *(keep or []))


def named_columns(records: DataFrame, headers: DataFrame, names: list[str], optional: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Data records of the files that have all columns in ``names``: file_id, record_no, these and ``optional`` ones, as text.

    Cells are null where missing, and everywhere if the file lacks an optional column.
    """
    wanted = [*names, *optional]
    places = headers.where(F.size(F.array_except(F.array(*map(F.lit, names)), "names")) == 0).select(
        "file_id", *(F.nullif(F.array_position("names", n).cast("int"), F.lit(0)).alias(f"_{i}") for i, n in enumerate(wanted)))
    return records.where(F.col("record_no") >= 1).join(places, "file_id").select(
        "file_id", "record_no", *(null_if_token(F.try_element_at("fields", F.col(f"_{i}"))).alias(n) for i, n in enumerate(wanted)))


# Expected-result SQL (DuckDB dialect) for the encoding audit over file_lines.
FILE_ENCODING_AUDIT_SQL = """
SELECT file_id, count(*)::BIGINT AS n_lines,
       starts_with(arg_min(hex(line), line_no), 'EFBBBF') AS bom,
       count_if(ends_with(hex(line), '0D'))::BIGINT AS crlf_lines,
       count_if(try(decode(line)) IS NULL)::BIGINT AS invalid_utf8_lines,
       count_if(hex(line) = '' OR hex(line) = '0D')::BIGINT AS blank_lines
FROM file_lines GROUP BY file_id
"""


def header_only(lines: DataFrame, lines_per_bucket: int = LINES_PER_BUCKET) -> DataFrame:
    """Header records of CSV files, parsing only the start of each file.

    Each file's first bucket of lines is parsed. The header found there is
    complete when a second record also starts in that bucket or the bucket
    holds the whole file; other files (a header spanning very many lines,
    or only blank lines at the start) are parsed in full. Output as
    ``CsvParse.headers``.
    """
    b = int(lines_per_bucket)
    bucket = F.expr(f"line_no div {b}")
    spans = lines.groupBy("file_id").agg(F.min(bucket).alias("first_bucket"), F.max(bucket).alias("last_bucket"))
    head_lines = lines.join(spans, "file_id").where(bucket == F.col("first_bucket")).drop("first_bucket", "last_bucket")
    parsed = CsvParse(head_lines)
    seen = parsed.records.groupBy("file_id").agg(F.max("record_no").alias("last_record"))
    exact = seen.join(spans, "file_id").where(
        (F.col("last_record") >= 1) | (F.col("first_bucket") == F.col("last_bucket"))).select("file_id")
    exact = stored(exact, "header-files")
    quick = parsed.headers().join(exact, "file_id", "left_semi")
    rest = lines.join(exact, "file_id", "left_anti")
    return quick.unionByName(CsvParse(rest).headers())


def file_validity(lines: DataFrame) -> DataFrame:
    """Per file: whether every line is valid UTF-8 (a plain scan, no parsing)."""
    return lines.groupBy("file_id").agg(F.bool_and(F.is_valid_utf8(F.col("line").cast("string"))).alias("valid_utf8"))
