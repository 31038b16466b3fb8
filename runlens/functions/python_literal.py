"""What a text becomes when it is pasted into a Python script between double quotes.

Python itself evaluates the literal, in one small Arrow-batched Pandas UDF.
"""

from __future__ import annotations

import ast
import re
import sys
import warnings

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDF so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# One literal: no quote or line break without a backslash before it.
ONE_LITERAL = re.compile(r'"(?:[^"\\\r\n]|\\(?:\r\n|[\s\S]))*"')


def pasted_value(text: str | None) -> str | None:
    """The value of ``text`` between double quotes, with a backslash put before
    each double quote; None if that is no valid literal or no valid Unicode."""
    if text is None:
        return None
    literal = '"' + text.replace('"', '\\"') + '"'
    if not ONE_LITERAL.fullmatch(literal):
        return None
    try:
        with warnings.catch_warnings():
            warnings.simplefilter("ignore")  # unknown escapes keep their backslash
            value = ast.literal_eval(literal)
        value.encode("utf-8")
    except (SyntaxError, ValueError):
        return None
    return value


@F.pandas_udf(T.StringType())
def pasted(texts: pd.Series) -> pd.Series:
    return texts.map(pasted_value)
