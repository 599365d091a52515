"""Recover rejected lines that are complete trip records in a different CSV dialect."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, get, lit, struct, when

from fareline.functions.csv_fields import (
    count_fields,
    semicolons_to_commas,
    split_fields,
)
from fareline.operators.cleaning import RECORD_WIDTH, clean_trips
from fareline.operators.columns import with_pushdown_barrier


def recover_trips(rejects: DataFrame) -> DataFrame:
    """Recover trip records from quarantined lines, with a ``repair`` column naming the fix applied.

    Spreadsheet exports may delimit fields with ``semicolons``, or emit a line ``wrapped`` in quotes as a single field.
    A repair is accepted only if it yields exactly the expected number of fields, so truncated lines stay rejected.
    """
    line = col("line")
    repair_candidates = {
        "semicolons": when(
            count_fields(line, ";") == RECORD_WIDTH, semicolons_to_commas(line)
        ),
        "wrapped": when(col("n_fields") == 1, get(split_fields(line), 0)),
    }
    valid_repairs = [
        when(
            count_fields(text) == RECORD_WIDTH,
            struct(lit(name).alias("repair"), text.alias("line")),
        )
        for name, text in repair_candidates.items()
    ]
    repaired_df = with_pushdown_barrier(
        rejects, success=coalesce(*valid_repairs)
    ).filter(col("success").isNotNull())
    return clean_trips(
        repaired_df.select(
            *rejects.drop("line", "n_fields", "reason").columns, "success.*"
        )
    )
