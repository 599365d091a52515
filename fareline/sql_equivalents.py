"""Reference DuckDB SQL for each query, used to verify the Spark results independently.

Each package keeps these statements in its ``sql`` directory. A statement declares its dependencies in a ``-- uses:``
line and can call the macros defined below, for example ``@amount(total_amount)``.
"""

import re
from pathlib import Path

SQL_MACROS = {
    "wall_clock": (
        r"CASE WHEN regexp_full_match(#, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?') "
        "AND NOT starts_with(#, '0000') THEN TRY_CAST(# AS TIMESTAMP) END"
    ),
    "amount": "CASE WHEN abs(#) < 1e16 THEN round(CAST(CAST(# AS VARCHAR) AS DECIMAL(38, 20)), 2) END",
    "valid_point": "(abs(#longitude) <= 180 AND abs(#latitude) <= 90 AND NOT (#longitude = 0 AND #latitude = 0))",
    "day_type": "CASE WHEN isodow(#) >= 6 THEN 'weekend' ELSE 'weekday' END",
    "label": "coalesce(payment_labels.payment_label, CASE WHEN # IS NULL THEN 'Unknown' ELSE 'Other' END)",
}

_PACKAGE_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_MACRO_PATTERN = re.compile(r"@(\w+)\((\w*)\)")


def list_sql_names() -> set[str]:
    return {path.stem for path in _PACKAGE_DIR.glob("*/sql/*.sql")}


def load_sql(name: str) -> str:
    """Load the SQL file ``name`` and expand it into a self-contained statement."""
    matching_paths = list(_PACKAGE_DIR.glob(f"*/sql/{name}.sql"))
    if len(matching_paths) != 1:
        raise KeyError(
            f"Expected one SQL file named {name}, found {len(matching_paths)}"
        )
    return expand_sql(matching_paths[0].read_text(encoding="utf-8"))


def expand_sql(statement: str) -> str:
    """Expand the macros in ``statement`` and prepend its dependencies as CTEs."""
    statement = _MACRO_PATTERN.sub(
        lambda match: SQL_MACROS[match[1]].replace("#", match[2]), statement
    )
    uses_match = _USES_PATTERN.search(statement)
    if uses_match is None:
        return statement
    ctes = ",\n".join(
        f"{name} AS (\n{load_sql(name)})" for name in uses_match[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})\n"
