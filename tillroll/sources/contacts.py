"""Parsing the CRM contact export from its text lines.

The export is quoted, ``;``-separated text with a byte-order mark, repeated
header names and a trailing separator; a quoted value may hold a line break, so
one record can span several lines. The table holds one row per text line
(``file_name, line_no, line``).

A line ends a record exactly when the number of quote characters from the start
of the file through that line is even. That running count is a prefix sum over
the file, computed in two levels so no task ever holds a whole file: per-chunk
totals first (a small table), then running sums inside each fixed-size chunk.
Record numbers are a second prefix sum of the record ends, done the same way.
Only the lines of one record are ever gathered together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Lines per chunk of the two-level prefix sums.
CHUNK_LINES = 4096
# A ';' outside quotes: followed by an even number of quote characters.
SEPARATOR_OUTSIDE_QUOTES = r';(?=(?:[^"]*"[^"]*")*[^"]*$)'
QUOTED = r'^"[\s\S]*"$'


def prefix_sum(df: DataFrame, part: str, order: str, value: str, out: str, chunk: int = CHUNK_LINES) -> DataFrame:
    """Add ``out``: the running sum of ``value`` over ``order`` within ``part``, inclusive.

    ``order`` is a 1-based position (such as a line number). Chunks of ``chunk``
    consecutive positions are summed first; each row then adds the totals of the
    earlier chunks of its partition to its running sum inside its own chunk.
    """
    chunked = df.withColumn("__chunk", F.floor((F.col(order) - 1) / chunk))
    totals = chunked.groupBy(part, "__chunk").agg(F.sum(value).alias("__total"))
    before = Window.partitionBy(part).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(part, "__chunk", F.coalesce(F.sum("__total").over(before), F.lit(0)).alias("__offset"))
    inside = Window.partitionBy(part, "__chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return (chunked.join(offsets, [part, "__chunk"])
            .withColumn(out, F.col("__offset") + F.sum(value).over(inside))
            .drop("__chunk", "__offset"))


def _quote_count(line: Column) -> Column:
    return F.length(line) - F.length(F.regexp_replace(line, '"', ""))


def _unquote(field: Column) -> Column:
    inner = F.regexp_replace(F.expr("substring(f, 2, length(f) - 2)"), '""', '"')
    return F.when(field.rlike(QUOTED), inner).otherwise(field)


def contact_records(lines: DataFrame) -> DataFrame:
    """One row per record: ``file_name, rec`` (0 for the header) and its text."""
    text = F.when(F.col("line_no") == 1, F.regexp_replace("line", "^\ufeff", "")).otherwise(F.col("line"))
    base = lines.select("file_name", "line_no", text.alias("line")).withColumn("__q", _quote_count(F.col("line")))
    with_quotes = prefix_sum(base, "file_name", "line_no", "__q", "__quotes")
    ends = with_quotes.withColumn("__end", (F.col("__quotes") % 2 == 0).cast("long"))
    numbered = prefix_sum(ends, "file_name", "line_no", "__end", "__ends")
    rec = (F.col("__ends") - F.col("__end")).alias("rec")
    parts = numbered.select("file_name", rec, "line_no", "line")
    grouped = parts.groupBy("file_name", "rec").agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("ls"))
    return grouped.select("file_name", "rec", F.array_join(F.col("ls.line"), "\n").alias("text"))


def parse_contact_lines(lines: DataFrame) -> DataFrame:
    """One row per data record and field: ``file_name, record_no, field_no, header, value``.

    Fields split at ``;`` outside quotes; a quoted field loses its quotes and
    ``""`` becomes ``"``; the empty field after a final ``;`` is not a field. The
    first record is the header; repeated header names are kept as written.
    """
    records = contact_records(lines)
    split = F.split(F.col("text"), SEPARATOR_OUTSIDE_QUOTES, -1)
    trimmed = F.when(F.element_at(split, -1) == "", F.slice(split, 1, F.size(split) - 1)).otherwise(split)
    fields = records.select("file_name", "rec", F.posexplode(trimmed).alias("pos", "f"))
    values = fields.select("file_name", "rec", (F.col("pos") + 1).cast("int").alias("field_no"),
                           _unquote(F.col("f")).alias("value"))
    header = values.where(F.col("rec") == 0).select("file_name", "field_no", F.col("value").alias("header"))
    data = values.where(F.col("rec") > 0)
    return data.join(header, ["file_name", "field_no"], "left").select(
        "file_name", F.col("rec").cast("bigint").alias("record_no"), "field_no", "header", "value")
