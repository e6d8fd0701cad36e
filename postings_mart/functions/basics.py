"""Helpers for composing column expressions."""

import json
from collections.abc import Callable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, regardless of how often `body` references it.

    Spark does not eliminate common subexpressions inside conditionals and array functions, so it would otherwise
    rescan a long string for every reference.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def first_matching_label(
    conditions: Mapping[Any, Column], default: Any = None
) -> Column:
    """Return the first label whose condition is true, or `default`. Later conditions are not evaluated."""
    case_expr = reduce(
        lambda acc, label: acc.when(conditions[label], label),
        conditions,
        F.when(F.lit(False), None),
    )
    return case_expr.otherwise(default)


def first_matching_rule(rules: Mapping[Any, Column]) -> Column:
    """Return a (`rule`, `value`) struct for the first non-null rule, or null. Later rules are not evaluated."""

    def tag_with_rule(rule: Any) -> Callable[[Column], Column]:
        return lambda value: F.when(
            value.isNotNull(), F.struct(F.lit(rule).alias("rule"), value.alias("value"))
        )

    return F.coalesce(
        *(let(value, tag_with_rule(rule)) for rule, value in rules.items())
    )


def nested_literal(value: Any, kind: str) -> Column:
    """Build a nested literal of SQL type `kind` from a single JSON string that the optimizer constant-folds."""
    return F.from_json(F.lit(json.dumps(value)), kind)
