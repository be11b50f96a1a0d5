"""Python functions that SQL can call, run over Arrow batches on the executors.

They are for what Spark has no expression for; lookups by code run faster as ``functions/labels.py`` registers them.
"""

from __future__ import annotations

import inspect
import sys
import unicodedata
from collections.abc import Callable
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

#: Leading consonants of Hangul syllables, in the order of the syllables' code points.
LEADING_CONSONANTS = "ㄱㄲㄴㄷㄸㄹㅁㅂㅃㅅㅆㅇㅈㅉㅊㅋㅌㅍㅎ"
#: Syllables in a row that have the same leading consonant.
SYLLABLES_EACH = 588


def register_function(spark: SparkSession, name: str, function: Callable[..., Any], returns: str) -> str:
    """Make ``name(...)`` callable from SQL for a Python function of one value or more.

    If an argument is null, the result is null and the function is not called. The code of the function's module
    travels with it, so executors need not have the module.
    """
    if inspect.isfunction(function) and function.__module__ != "__main__":
        cloudpickle.register_pickle_by_value(sys.modules[function.__module__])

    def unless_null(*values):
        return None if any(v is None for v in values) else function(*values)

    spark.udf.register(name, F.udf(unless_null, returns, useArrow=True))
    return name


def composed_text(text: str) -> str:
    """``text`` in Unicode form NFC, in which a Hangul syllable is one character."""
    return unicodedata.normalize("NFC", text)


def consonant_key(text: str) -> str:
    """``text`` with each Hangul syllable replaced by its leading consonant, as in 국밥 to ㄱㅂ."""
    return "".join(LEADING_CONSONANTS[(ord(c) - ord("가")) // SYLLABLES_EACH] if "가" <= c <= "힣" else c for c in text)


def register_text_functions(spark: SparkSession) -> None:
    """Register ``composed_text`` and ``consonant_key`` as SQL functions."""
    register_function(spark, "composed_text", composed_text, "string")
    register_function(spark, "consonant_key", consonant_key, "string")
