"""CSV files stored as physical lines, split into records and fields.

A file arrives as rows (file_id, line_no, line bytes). Its text is the lines
in line_no order joined by LF. Fields are comma-separated; a double-quoted
field may hold commas, line breaks and doubled quotes. Blank lines outside
quotes are skipped, one CR before each line break is dropped, and a leading
byte-order mark is removed.

Which record a line belongs to depends on whether a quoted field is still open
from the lines before it. A quote inside plain text opens nothing, so counting
quotes isn't enough: for each line, two expressions tell whether it ends inside
quotes, if it begins outside and if it begins inside. One window per file would
chain these answers in one task, and one file can hold a large share of all lines.
Instead the chain is a two-level prefix scan:

1. lines are bucketed by (file_id, line_no div B); a window inside each bucket
   gives each line's state and the counts of record starts for both
   possible entering states;
2. a small per-bucket table (one row per B lines) is scanned per file to give
   each bucket its entering state and the number of records before it;
3. that table is joined back on (file_id, bucket), which the lines are
   already partitioned by.

Records spanning lines are then assembled by grouping only their own lines. A
quote that is never closed would make the rest of its file one record, so of such a
record only the first line is kept, and the record is marked as not closed.
Everything runs as JVM expressions; no Python touches the bytes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LINES_PER_BUCKET = 1 << 16

# One field: a quoted run (doubled quotes inside, trailing text kept as the
# common readers do) or an unquoted run up to the next comma. Possessive
# quantifiers keep the JVM regex engine from deep backtracking on long notes.
# A comma is put before the record, so every field, blank ones too, follows one.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"[^,]*+|[^,]*+)'
# Fields of which each one that opens a quote closes it.
CLOSED_PATTERN = r'^(?:,(?:"[^"]*+(?:""[^"]*+)*+"[^,]*+|(?!")[^,]*+))*+\z'
QUOTED_PREFIX = r'^"([^"]*+(?:""[^"]*+)*+)"'

BOM = bytes([0xEF, 0xBB, 0xBF])


def _bin(b: bytes) -> Column:
    return F.lit(bytearray(b))


def line_features(lines: DataFrame, lines_per_bucket: int = LINES_PER_BUCKET) -> DataFrame:
    """Per line: body without one trailing CR, place in its bucket, and whether it ends inside quotes.

    ``exit0`` holds for a line that begins outside quotes, ``exit1`` for one that begins inside.
    """
    line = F.col("line")
    n = F.octet_length(line)
    has_cr = (n > 0) & (F.substring(line, -1, 1) == _bin(b"\r"))
    body = F.when(has_cr, F.expr("substr(line, 1, octet_length(line) - 1)")).otherwise(line)
    place = F.row_number().over(Window.partitionBy("file_id", "bucket").orderBy("line_no"))
    out = lines.select("file_id", "line_no", body.alias("body"), has_cr.alias("has_cr"), n.alias("n_bytes"),
                       F.expr(f"line_no div {int(lines_per_bucket)}").alias("bucket")).withColumn("lnum", place)
    # a byte-order mark can only stand at the start of a file, which is the start of a bucket
    text = F.make_valid_utf8(_strip_bom(F.col("body"), F.col("lnum") == 1).cast("string"))
    quoted = F.instr(text, '"') > 0

    def open_after(prefix: str) -> Column:
        return (~F.concat(F.lit(prefix), text).rlike(CLOSED_PATTERN)).cast("int")

    return out.select(
        "*", F.when(quoted, open_after(",")).otherwise(0).alias("exit0"),
        F.when(quoted, open_after(',"')).otherwise(1).alias("exit1"),
        (F.octet_length("body") == 0).alias("blank"))


def _with_entering(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Add ``enter0`` and ``enter1``: each row's state before it, if the first row's is 0 or 1.

    A row keeps the state, swaps it or sets it. So the state is what the last setting row
    left, changed by the swaps since.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    before, upto = w.rowsBetween(Window.unboundedPreceding, -1), w.rowsBetween(Window.unboundedPreceding, 0)
    swaps = F.when((F.col("exit0") == 1) & (F.col("exit1") == 0), 1).otherwise(0)
    df = df.withColumn("swaps", F.sum(swaps).over(upto)) \
        .withColumn("swaps_before", F.coalesce(F.sum(swaps).over(before), F.lit(0)))
    settled = F.when(F.col("exit0") == F.col("exit1"), F.col("exit0") + F.col("swaps"))
    df = df.withColumn("settled", F.last(settled, ignorenulls=True).over(before))
    return df.withColumn("enter0", (F.coalesce("settled", F.lit(0)) + F.col("swaps_before")) % 2) \
        .withColumn("enter1", (F.coalesce("settled", F.lit(1)) + F.col("swaps_before")) % 2) \
        .drop("swaps", "swaps_before", "settled")


def _choose(state: str, if0: str, if1: str) -> Column:
    return F.when(F.col(state) == 0, F.col(if0)).otherwise(F.col(if1))


def assign_records(lines: DataFrame, lines_per_bucket: int = LINES_PER_BUCKET,
                   keep: Callable[[DataFrame, str], DataFrame] | None = None) -> DataFrame:
    """Attach to every line the record it belongs to.

    The states of all lines are read by several later steps. ``keep`` is given them, and those of the
    buckets, with a name for each, and returns a stored copy; without it each step works them out again.

    Output: file_id, line_no, body, has_cr, n_bytes, blank, skipped (a blank
    line outside quotes), record_no (0 for the header, data from 1),
starts (first line of its record), continues (its record goes on past
    this line), file_first (first line of the file) and closed (false for the
    lines of a record whose quote is still open at the end of the file).
    """
    local = _with_entering(line_features(lines, lines_per_bucket), ["file_id", "bucket"], "line_no")
    upto = Window.partitionBy("file_id", "bucket").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    for state in "01":
        local = local.withColumn(f"s{state}", (~F.col("blank") & (F.col(f"enter{state}") == 0)).cast("long")) \
            .withColumn(f"cum{state}", F.sum(f"s{state}").over(upto)) \
            .withColumn(f"leave{state}", _choose(f"enter{state}", "exit0", "exit1"))
    if keep:
        local = keep(local, "line-states")

    buckets = local.groupBy("file_id", "bucket").agg(
        F.max_by("leave0", "lnum").alias("exit0"), F.max_by("leave1", "lnum").alias("exit1"),
        F.sum("s0").alias("c0"), F.sum("s1").alias("c1"),
        F.max((F.col("lnum") == 1) & (F.col("body") == _bin(BOM))).alias("only_mark"))
    wb = Window.partitionBy("file_id").orderBy("bucket")
    bprev = wb.rowsBetween(Window.unboundedPreceding, -1)
    buckets = _with_entering(buckets, ["file_id"], "bucket").withColumn("first_bucket", F.row_number().over(wb) == 1)
    # a first line that holds only a byte-order mark is blank
    buckets = buckets.withColumn("marked", (F.col("first_bucket") & F.col("only_mark")).cast("long")) \
        .withColumn("chosen", _choose("enter0", "c0", "c1") - F.col("marked")) \
        .withColumn("records_before", F.coalesce(F.sum("chosen").over(bprev), F.lit(0))) \
        .withColumn("leave", _choose("enter0", "exit0", "exit1"))
    whole = wb.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    buckets = buckets.withColumn("open_record", F.when(F.last("leave").over(whole) == 1,
                                                       F.sum("chosen").over(whole) - 1))
    buckets = buckets.select("file_id", "bucket", F.col("enter0").alias("enter"), "first_bucket", "marked",
                             "records_before", "open_record")
    if keep:
        buckets = keep(buckets, "bucket-states")

    j = local.join(buckets, ["file_id", "bucket"]) \
        .withColumn("inside", _choose("enter", "enter0", "enter1") == 1) \
        .withColumn("file_first", F.col("first_bucket") & (F.col("lnum") == 1)) \
        .withColumn("blank", F.col("blank") | (F.col("file_first") & (F.col("marked") == 1)))
    ordinal = F.col("records_before") - F.col("marked") + _choose("enter", "cum0", "cum1")
    return j.select(
        "file_id", "line_no", "body", "has_cr", "n_bytes", "blank",
        (F.col("blank") & ~F.col("inside")).alias("skipped"),
        (ordinal - 1).alias("record_no"),
        (~F.col("blank") & ~F.col("inside")).alias("starts"),
        (F.when(F.col("inside"), F.col("exit1")).otherwise(F.col("exit0")) == 1).alias("continues"),
        "file_first", (~F.col("open_record").eqNullSafe(ordinal - 1)).alias("closed"))


def _strip_bom(body: Column, first: Column) -> Column:
    return F.when(first & (F.substring(body, 1, 3) == _bin(BOM)),
                  F.expr("substr(body, 4)")).otherwise(body)


def assemble_records(assigned: DataFrame) -> DataFrame:
    """One row per record: file_id, record_no, first_line_no, n_lines, text, closed, valid_utf8.

    ``text`` holds the record's raw bytes as a string (lines joined by LF,
    BOM removed); ``valid_utf8`` tells whether they decode.
    """
    kept = assigned.where(~F.col("skipped")).withColumn(
        "body", _strip_bom(F.col("body"), F.col("file_first")))
    single = kept.where(F.col("starts") & ~F.col("continues")).select(
        "file_id", "record_no", F.col("line_no").alias("first_line_no"),
        F.lit(1).cast("long").alias("n_lines"), F.col("body").cast("string").alias("text"),
        F.lit(True).alias("closed"), F.is_valid_utf8(F.col("body").cast("string")).alias("valid_utf8"))
    spans = kept.where(~(F.col("starts") & ~F.col("continues")))
    # collect_list leaves nulls out: of a record that never closes, all lines but the first
    piece = F.when(F.col("closed") | F.col("starts"), F.struct("line_no", F.col("body").cast("string").alias("t")))
    multi = spans.groupBy("file_id", "record_no").agg(
        F.min("line_no").alias("first_line_no"),
        F.count(F.lit(1)).alias("n_lines"),
        F.array_join(F.transform(F.array_sort(F.collect_list(piece)), lambda s: s["t"]), "\n").alias("text"),
        F.bool_and("closed").alias("closed"),
        F.bool_and(F.is_valid_utf8(F.col("body").cast("string"))).alias("valid_utf8"))
    return single.unionByName(multi)


def split_fields(text: Column) -> Column:
    """The record's fields, unquoted: doubled quotes become one quote."""
    valid = F.make_valid_utf8(text)
    quoted = F.regexp_extract_all(F.concat(F.lit(","), valid), F.lit(FIELD_PATTERN), 1)
    unquoted = F.transform(quoted, lambda f: F.when(
        f.startswith('"'),
        F.concat(F.replace(F.regexp_extract(f, QUOTED_PREFIX, 1), F.lit('""'), F.lit('"')),
                 F.regexp_replace(f, QUOTED_PREFIX, ""))).otherwise(f))
    # Most records hold no quote at all, so each comma ends a field.
    return F.when(F.instr(valid, '"') > 0, unquoted).otherwise(F.split(valid, ",", -1))


def count_fields(text: Column) -> Column:
    """The number of fields that ``split_fields`` gives, without cutting them out."""
    return F.regexp_count(F.concat(F.lit(","), F.make_valid_utf8(text)), F.lit(FIELD_PATTERN))


def parse_lines(lines: DataFrame, lines_per_bucket: int = LINES_PER_BUCKET) -> DataFrame:
    """Records with their fields: adds ``fields`` (array of strings) and ``n_fields``."""
    records = assemble_records(assign_records(lines, lines_per_bucket))
    return records.withColumn("fields", split_fields(F.col("text"))) \
        .withColumn("n_fields", F.size("fields"))


def normalize_header(raw_names: Column) -> Column:
    """Final column names from raw header fields.

    A blank name at position i becomes 'Unnamed: i'; then, left to right, a
    name equal (ignoring case) to an earlier final name gets '.k' with the
    smallest k >= 1 that makes it unique ignoring case. Case is preserved.
    """
    named = F.transform(raw_names, lambda n, i: F.when(n == "", F.concat(F.lit("Unnamed: "), i.cast("string")))
                        .otherwise(n))
    start = F.struct(F.array().cast("array<string>").alias("names"),
                     F.array().cast("array<string>").alias("lowered"))

    def step(acc, n):
        taken = F.array_contains(acc["lowered"], F.lower(n))
        k = F.filter(F.sequence(F.lit(1), F.size(acc["names"]) + 1),
                     lambda k: ~F.array_contains(acc["lowered"], F.lower(F.concat(n, F.lit("."), k.cast("string")))))[0]
        final = F.when(taken, F.concat(n, F.lit("."), k.cast("string"))).otherwise(n)
        return F.struct(F.array_append(acc["names"], final).alias("names"),
                        F.array_append(acc["lowered"], F.lower(final)).alias("lowered"))

    return F.aggregate(named, start, step, lambda acc: acc["names"])
