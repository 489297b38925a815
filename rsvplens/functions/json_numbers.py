"""One spelling for every JSON number, so that equal values compare equal as text.

Spark's JSON values keep plain numbers of up to 38 digits exactly. Numbers with an
exponent, or with more digits, would become doubles there: equal ones could differ and
different ones meet. Documents that may hold such numbers get them rewritten first.
"""

from __future__ import annotations

import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Runs in Python workers: ship these functions with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Text that may be such a number; strings may match too, which only costs time.
UNUSUAL = r"[0-9][eE][+-]?[0-9]|[0-9.]{36}"
TOKEN = re.compile(r'"(?:[^"\\]|\\.)*"|(-?)([0-9]+)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))?', re.DOTALL)
EXACT_DIGITS = 38


def _plain(token: re.Match) -> str:
    sign, whole, fraction, power = token.groups()
    if whole is None:  # a string
        return token[0]
    digits = (whole + (fraction or "")).lstrip("0")
    shift = int(power or 0) - len(fraction or "") + len(digits)
    digits = digits.rstrip("0")
    if not digits:
        return "0"
    shift -= len(digits)  # the value is digits times ten to this power
    if shift >= 0 and len(digits) + shift <= EXACT_DIGITS:
        return sign + digits + "0" * shift
    if shift < 0 and max(len(digits), 1 - shift) <= EXACT_DIGITS:
        digits = digits.rjust(1 - shift, "0")
        return f"{sign}{digits[:shift]}.{digits[shift:]}"
    return f'"\\u0000number:{sign}{digits}e{shift}"'


def plain_numbers(doc: str) -> str:
    """`doc` with every number written without exponent or needless zeros, or as a marked
    string if it has too many digits for that."""
    return TOKEN.sub(_plain, doc)


@F.pandas_udf(StringType())
def _rewritten(docs: pd.Series) -> pd.Series:
    return docs.map(plain_numbers, na_action="ignore")


def with_plain_numbers(doc: Column) -> Column:
    """`plain_numbers` of a column; only documents that may need it leave the JVM."""
    return F.coalesce(_rewritten(F.when(doc.rlike(UNUSUAL), doc)), doc)
