"""Code-to-label lookups, as map expressions or registered SQL functions."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Payment codes of the meter records and their labels.
PAYMENT_LABELS = {
    1: "Credit Card",
    2: "Cash",
    3: "No Charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided Trip",
}


def decode_label(col: Column, mapping: dict) -> Column:
    """Look a value up in a literal map; null for a null or unlisted value, never an error."""
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.try_element_at(F.create_map(*pairs), col)


def payment_label(code: Column) -> Column:
    """Label of a payment code, null for codes outside 1 to 6."""
    return decode_label(code, PAYMENT_LABELS)


def register_lookup_function(spark: SparkSession, name: str, mapping: dict,
                             key_type: str = "INT", value_type: str = "STRING") -> str:
    """Register ``name(code)`` as a temporary SQL function backed by a CASE expression.

    The body is plain SQL, so Spark inlines it into each query that calls it: the lookup
    runs inside generated code, with no Python worker and no per-row serialisation.
    """
    def literal(v):
        if isinstance(v, str):
            return "'" + v.replace("'", "''") + "'"
        return repr(v)

    cases = " ".join(f"WHEN {literal(k)} THEN {literal(v)}" for k, v in mapping.items())
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(code {key_type}) RETURNS {value_type} "
        f"RETURN CASE code {cases} ELSE NULL END"
    )
    return name


def register_payment_label(spark: SparkSession, name: str = "payment_label") -> str:
    """Register the payment-code lookup as a SQL function."""
    return register_lookup_function(spark, name, PAYMENT_LABELS)
