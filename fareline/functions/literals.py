"""Helpers for embedding fitted parameters in a query plan as literals."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal, which may be empty or nested. ``lit`` would make one JVM call per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
