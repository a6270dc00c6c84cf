"""Wire records: one JSON object per line with the 12 record keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postflow.functions.time import format_wire_time, hour_key, parse_post_time
from postflow.schemas import RECORD_FIELDS, WIRE_RECORD


def parse_record(value: Column) -> list[Column]:
    """The 12 record columns of a JSON line, plus the hour key.

    Parsing is permissive: a field missing or unreadable as its type (a count
    beyond INT, a time such as ``bad``) is NULL while the others are kept; a
    line that is not one complete JSON object gives NULL in every column.
    Extra keys are ignored.
    """
    rec = F.from_json(value, WIRE_RECORD, {"mode": "PERMISSIVE"})
    cols = []
    for name in RECORD_FIELDS:
        field = rec.getField(name)
        if name == "created_at":
            field = parse_post_time(field)
        cols.append(field.alias(name))
    created = parse_post_time(rec.getField("created_at"))
    return cols + hour_key(created)


def encode_record(prefix: str | None = None) -> Column:
    """The record columns serialized as one JSON object, NULLs kept as null.

    ``created_at`` is written as ``yyyy-MM-dd HH:mm:ss.SSS`` in UTC, so a
    parse with :func:`parse_record` gives back the same values.
    """
    def c(name: str) -> Column:
        return F.col(f"{prefix}.{name}" if prefix else name)

    fields = [
        (format_wire_time(c(n)) if n == "created_at" else c(n)).alias(n) for n in RECORD_FIELDS
    ]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
