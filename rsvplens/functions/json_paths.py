"""Leaf paths of JSON documents, for schema inference.

Spark has no built-in that walks a document of unknown depth, and a recursive
query is capped in rows, so each document is walked in a vectorised pandas UDF:
one parse per document, an explicit stack instead of recursion, and one entry
per distinct leaf path with a bit mask of the JSON kinds seen there. Spark then
explodes and aggregates the entries.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F

# Runs in Python workers: ship these functions with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bit per JSON kind of a leaf value.
NULL, INTEGRAL, FRACTION, STRING, BOOLEAN = 1, 2, 4, 8, 16

LEAVES_TYPE = "array<struct<path:string,mask:int>>"


def leaf_masks(doc: str) -> dict[str, int]:
    """{path: kinds} for every leaf (non-object, non-array value) of `doc`.
    Keys join with '.', each step into an array adds '[]'."""
    masks: dict[str, int] = {}
    stack = [("", json.loads(doc))]
    while stack:
        path, value = stack.pop()
        if isinstance(value, dict):
            for k, v in value.items():
                stack.append((k if path == "" else f"{path}.{k}", v))
        elif isinstance(value, list):
            for v in value:
                stack.append((path + "[]", v))
        else:
            if value is None:
                bit = NULL
            elif isinstance(value, bool):
                bit = BOOLEAN
            elif isinstance(value, int):
                bit = INTEGRAL
            elif isinstance(value, float):
                bit = FRACTION
            else:
                bit = STRING
            masks[path] = masks.get(path, 0) | bit
    return masks


def _leaves(docs: pd.Series) -> pd.Series:
    return pd.Series([[{"path": p, "mask": m} for p, m in leaf_masks(d).items()] if d is not None else []
                      for d in docs])


leaf_paths = F.pandas_udf(_leaves, LEAVES_TYPE)
