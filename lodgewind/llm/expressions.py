"""Helpers for building column expressions over arrays."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, from_json, lit, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark would otherwise re-evaluate it for every element when it is used inside a lambda.
    """
    return transform(array(value), body)[0]


def array_literal(values: list, sql_type: str) -> Column:
    """Encode a long list as one literal, which plans much faster than an expression per element."""
    return from_json(lit(json.dumps(values)), sql_type)
