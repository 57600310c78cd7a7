"""Event documents stored as XML text in a column.

Goal and card columns hold ``<goals><event>..</event>..</goals>`` documents.
They are parsed on the JVM with Spark's built-in ``from_xml``; each event's
children are read as text and cast with ``try_cast`` so a missing child or a
non-integer value becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def event_array(doc: Column, fields: tuple[str, ...]) -> Column:
    """Array of event structs (all children as strings) from an XML document."""
    inner = ", ".join(f"`{f}` STRING" for f in fields)
    schema = f"event ARRAY<STRUCT<{inner}>>"
    return F.from_xml(doc, schema, {"mode": "PERMISSIVE"}).getField("event")


def as_long(text: Column) -> Column:
    """Integer value of a child element, NULL when missing or not an integer."""
    return text.try_cast("bigint")
