"""The call-log CSV line parser as column expressions.

A line ``sid,call_out,call_in,call_type,call_time,duration`` is split on commas with no quoting. A line is
accepted when it has at least six fields (fields past the sixth are ignored) and, after stripping leading and
trailing characters U+0000-U+0020 from each of the first six, ``sid`` is non-empty and ``call_time`` and
``duration`` are optionally signed decimal integers within bigint. Nothing else is removed, so a byte-order mark
stays part of ``sid``. Accepted lines give the six stripped fields and status ``ok``; any other line gives
nulls and status ``rejected``.

Trailing empty fields are removed by the JVM split rule; as ``duration`` must be a non-empty integer, counting
all fields with ``split(.., -1)`` accepts exactly the same lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from eventflow.schemas import CALL_FIELDS

# The characters the JVM's String.trim removes from both ends: U+0000 to U+0020.
_CONTROL_AND_SPACE = "".join(chr(i) for i in range(0x21))
_INTEGER = r"^[+-]?[0-9]+$"


def strip_control(c: Column) -> Column:
    """Strip leading and trailing characters U+0000-U+0020 (the JVM ``trim`` rule, tabs included)."""
    return F.btrim(c, F.lit(_CONTROL_AND_SPACE))


def parsed_call_columns(value: Column) -> dict[str, Column]:
    """Column expressions of the parse: the six typed fields (null when rejected) and ``status``."""
    parts = F.split(value, ",", -1)
    fields = {name: strip_control(F.get(parts, i)) for i, name in enumerate(CALL_FIELDS)}
    call_time = F.when(fields["call_time"].rlike(_INTEGER), fields["call_time"].try_cast("bigint"))
    duration = F.when(fields["duration"].rlike(_INTEGER), fields["duration"].try_cast("bigint"))
    ok = (value.isNotNull() & (F.size(parts) >= 6) & (F.length(fields["sid"]) > 0)
          & call_time.isNotNull() & duration.isNotNull())
    out = {
        "sid": F.when(ok, fields["sid"]),
        "call_out": F.when(ok, fields["call_out"]),
        "call_in": F.when(ok, fields["call_in"]),
        "call_type": F.when(ok, fields["call_type"]),
        "call_time": F.when(ok, call_time),
        "duration": F.when(ok, duration),
        "status": F.when(ok, F.lit("ok")).otherwise(F.lit("rejected")),
    }
    return out


def parse_call_lines(df: DataFrame, value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Parse a column of call-log lines; ``keep`` lists input columns carried to the output (default all but
    the value)."""
    keep = [c for c in df.columns if c != value_col] if keep is None else keep
    cols = parsed_call_columns(F.col(value_col))
    return df.select(*keep, *[c.alias(n) for n, c in cols.items()])
