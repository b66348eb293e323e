"""Query planning helpers that avoid repeated expression evaluation."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, from_json, lit


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal from a single JSON string that Spark parses once during planning."""
    return from_json(lit(json.dumps(value)), data_type)


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive ``withColumn`` expression so downstream filters do not recompute it.

    Predicate pushdown inlines a projected expression into the filter once per reference.
    Wrapping the expression in a generator prevents this.
    """
    return explode(array(expr))
