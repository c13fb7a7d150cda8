"""Parsing landed JSON-lines billing files.

Each landed line should hold one billing line item. Parsing runs on the
executors with ``from_json`` against the declared schema in permissive mode, so
a bad line does not fail the job: the parser puts its raw text in a corrupt
record column, and the line goes to quarantine. A line is bad when it is not one
JSON object (truncated text, an HTML error page, a bare literal) or when a field
that is present does not fit its declared type (a quoted number where a number
is declared, a timestamp that does not parse). Unknown fields are ignored and
absent fields or JSON ``null`` give NULL. Blank lines are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costlens.functions.binding import let
from costlens.functions.dates import utc_date
from costlens.sources.schema import BILLING_FIELDS, BILLING_SCHEMA
from costlens.sources.tables import scratch

_CORRUPT = "_corrupt_record"
_TIMES = [f.name for f in BILLING_SCHEMA.fields if isinstance(f.dataType, T.TimestampType)]
# Times are read as text first, since the JSON reader also takes numbers and partial times.
_LINE = T.StructType([T.StructField(f.name, T.StringType() if f.name in _TIMES else f.dataType) for f in BILLING_SCHEMA.fields])
_PARSE_SCHEMA = T.StructType([T.StructField("lines", T.ArrayType(_LINE)), T.StructField(_CORRUPT, T.StringType())])
_PARSE_OPTIONS = {
    "mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
}
_INSTANT = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d{1,9})?)?(Z|[+-]\d\d:\d\d)$"


def _as_sent(t: T.DataType) -> str | None:
    """The declared type with its text fields left as they were sent, and without
    fields that hold no text."""
    if isinstance(t, T.ArrayType):
        inner = _as_sent(t.elementType)
        return inner and f"array<{inner}>"
    if isinstance(t, T.StructType):
        fields = {f.name: _as_sent(f.dataType) for f in t.fields}
        return f"struct<{', '.join(f'{name}: {kind}' for name, kind in fields.items() if kind)}>"
    return "variant" if isinstance(t, T.StringType) else None


def _not_text(sent: Column, t: T.DataType) -> Column:
    """Whether a declared text field that is present holds something else. The JSON
    reader alone would turn numbers and objects into text."""
    if isinstance(t, T.ArrayType):
        return F.coalesce(F.exists(sent, lambda x: _not_text(x, t.elementType)), F.lit(False))
    if isinstance(t, T.StructType):
        return reduce(or_, [_not_text(sent[f.name], f.dataType) for f in t.fields if _as_sent(f.dataType)])
    return F.coalesce(~F.schema_of_variant(sent).isin("STRING", "VOID"), F.lit(False))


def _read_line(body: Column) -> Column:
    """``line_status`` and the billing fields of one landed line, as a struct."""
    # Inside an array, text after the object or a second object no longer goes unseen.
    parsed = F.from_json(F.concat(F.lit('{"lines":['), body, F.lit("]}")), _PARSE_SCHEMA, _PARSE_OPTIONS)
    sent = F.try_variant_get(F.try_parse_json(body), "$", _as_sent(BILLING_SCHEMA))
    nothing = [F.lit(None).cast(f.dataType).alias(f.name) for f in BILLING_SCHEMA.fields]
    empty = lambda status: F.struct(F.lit(status).alias("line_status"), *nothing)

    def judge(line: Column) -> Column:
        parsed, record = line["parsed"], F.get(line["parsed"]["lines"], F.lit(0))
        times_fit = reduce(and_, [
            record[t].isNull() | (record[t].rlike(_INSTANT) & F.try_to_timestamp(record[t]).isNotNull()) for t in _TIMES
        ])
        one_object = parsed[_CORRUPT].isNull() & (F.size(parsed["lines"]) == 1) & record.isNotNull()
        good = F.coalesce(one_object, F.lit(False)) & times_fit & ~_not_text(line["sent"], BILLING_SCHEMA)
        values = [(F.try_to_timestamp(record[name]) if name in _TIMES else record[name]).alias(name) for name in BILLING_FIELDS]
        return F.when(good, F.struct(F.lit("good").alias("line_status"), *values)).otherwise(empty("bad"))

    blank = body.isNull() | body.rlike(r"^\s*$")
    return F.when(blank, empty("blank")).otherwise(
        let(F.struct(parsed.alias("parsed"), sent.alias("sent")), judge)
    )


def parse_landing_lines(lines: DataFrame) -> DataFrame:
    """Landed lines with their parse outcome.

    Adds ``line_status`` (``good``, ``bad`` or ``blank``), the thirteen billing
    fields (NULL unless good) and ``usage_date``, the UTC date of the usage start.
    """
    out = lines.withColumn("_line", _read_line(F.col("body"))).select(*lines.columns, "_line.*")
    return out.withColumn("usage_date", utc_date("usage_start_time"))


@contextmanager
def parsed_once(lines: DataFrame) -> Iterator[DataFrame]:
    """:func:`parse_landing_lines` for several steps, which share one parse until the block ends.

    The outcome is stored in columns, not cached: a step then reads only the fields it
    needs, and a large file of lines doesn't become one many times larger block in
    memory. Only bad lines keep their ``body``; of others the fields say all.
    """
    parsed = parse_landing_lines(lines)
    with scratch() as kept:
        yield kept(parsed.withColumn("body", F.when(F.col("line_status") == "bad", F.col("body"))), "parsed-lines")


def good_lines(parsed: DataFrame) -> DataFrame:
    """Good landed lines as billing rows: ``line_id``, the thirteen fields and ``usage_date``."""
    return parsed.where(F.col("line_status") == "good").select("line_id", *BILLING_FIELDS, "usage_date")


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Quarantined landed lines, their landing columns unchanged."""
    return parsed.where(F.col("line_status") == "bad").select("line_id", "file_name", "line_no", "arrived_at", "body")


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """Only the lines of the latest delivery of each landed file.

    A delivery is the set of lines sharing ``file_name`` and ``arrived_at``; a
    redelivered file replaces its earlier copies entirely. The latest arrival of
    each file is aggregated first, one small row a file, and lines are kept by a
    semi-join with those, so no task sorts or buffers the bodies of a file.
    """
    latest = lines.groupBy(F.col("file_name").alias("_file")).agg(F.max("arrived_at").alias("_latest"))
    return lines.join(latest, F.col("file_name").eqNullSafe(F.col("_file")) & (F.col("arrived_at") == F.col("_latest")), "left_semi")
