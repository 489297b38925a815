"""Moves values that documents keep under other field names to the declared names.

Values are moved as text, so numbers keep all their digits and strings their escapes.
"""

from __future__ import annotations

import json
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Runs in Python workers: ship these functions with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Other names and the declared ones, at top level and inside the object event.
TOP_NAMES = {"mtime": "m_time", "Response": "response"}
EVENT_NAMES = {"event_id": "eventID", "event_name": "eventName", "event_url": "eventURL"}
# Text that may hold one of the other names as a key, written with escapes or without.
SUSPECT = '"(' + "|".join([*TOP_NAMES, *EVENT_NAMES]) + r')"|\\u00'

GAP = re.compile(r"[ \t\n\r]*[{,:}]?[ \t\n\r]*")


def members(text: str) -> dict[str, str]:
    """The keys of a JSON object and the text of their values; of a repeated key, the last."""
    # Numbers stay text here: only where a value ends matters, and very long ones are allowed.
    read = json.JSONDecoder(parse_int=str, parse_float=str, strict=False).raw_decode
    found, at = {}, GAP.match(text).end()
    while at < len(text) and text[at] == '"':
        key, at = read(text, at)
        start = GAP.match(text, at).end()
        at = read(text, start)[1]
        found[key] = text[start:at]
        at = GAP.match(text, at).end()
    return found


def _move(fields: dict[str, str], names: dict[str, str]) -> bool:
    moved = [(other, name) for other, name in names.items() if other in fields and fields.get(name, "null") == "null"]
    for other, name in moved:
        fields[name] = fields.pop(other)
    return bool(moved)


def _object(fields: dict[str, str]) -> str:
    return "{" + ",".join(f"{json.dumps(k)}:{v}" for k, v in fields.items()) + "}"


def with_declared_names(doc: str) -> str | None:
    """`doc` with its values under the declared names, or None if nothing has to move."""
    fields = members(doc)
    changed = _move(fields, TOP_NAMES)
    if fields.get("event", "").startswith("{"):
        event = members(fields["event"])
        if _move(event, EVENT_NAMES):
            fields["event"], changed = _object(event), True
    return _object(fields) if changed else None


@F.pandas_udf(StringType())
def _renamed(docs: pd.Series) -> pd.Series:
    return docs.map(with_declared_names, na_action="ignore").astype(object)


def renamed_document(doc: Column) -> Column:
    """`with_declared_names` of a column; only documents that may need it leave the JVM."""
    return _renamed(F.when(doc.rlike(SUSPECT), doc))
