"""Reference SQL implementations of the reports, used to validate their output with DuckDB.

Each report's query is in ``sql/<function name>.sql`` next to its module. The queries are written
for readability and small datasets, and are independent of the Spark code. They may use the CTEs
defined in ``shared/`` and the macros below.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

# In each macro, @ is the placeholder for the argument.
_SQL_MACROS = {
    "as_text": "nullif(nullif(trim(@, ' '), ''), 'null')",
    "as_integer": r"TRY_CAST(regexp_extract(@, '^\s*([+-]?\d+)\s*$', 1) AS INTEGER)",
    "as_date": r"TRY_CAST(regexp_extract(@, '^\s*(\d{4}-\d\d-\d\d)([T ]\d.*)?\s*$', 1) AS DATE)",
    "as_flag": r"""CASE WHEN regexp_full_match(lower(@), '\s*(t|true|y|yes|1)\s*') THEN true
        WHEN regexp_full_match(lower(@), '\s*(f|false|n|no|0)\s*') THEN false END""",
    "as_time": r"""CASE WHEN regexp_full_match(
            @, '\s*\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?\s*')
        THEN TRY_CAST(regexp_extract(@, '\d{4}-\d\d-\d\d([T ][\d:.]+)?') AS TIMESTAMP) - coalesce(
            TRY_CAST(ltrim(regexp_extract(@, '[+-]\d\d:\d\d'), '+') || ':00' AS INTERVAL),
            INTERVAL 0 SECOND) END""",
    "digits_of": "nullif(regexp_replace(@, '[^0-9]', '', 'g'), '')",
    "at_home": "timezone('Asia/Jakarta', timezone('UTC', @))",
    "in_title_case": """array_to_string(list_transform(
        string_split(lower(@), ' '), lambda word: upper(word[1]) || word[2:]), ' ')""",
}
_SHARED_CTE_NAMES = ("cleaning", "audit", "entities", "feed")


def get_report_sql(report: Callable) -> str | None:
    """Return a report's full query, if any. It reads the raw tables by their export names."""
    path = Path(inspect.getfile(report)).parent / "sql" / f"{report.__name__}.sql"
    return with_shared_ctes(path.read_text()) if path.exists() else None


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs, substitute them for any ``{shared}``, and expand the macros."""
    shared_dir = Path(__file__).parent / "shared"
    shared = ",\n".join(
        (shared_dir / f"{name}.sql").read_text().strip() for name in _SHARED_CTE_NAMES
    )
    query = (
        f"WITH audit_day AS (SELECT DATE '2024-06-01' AS day),\n{shared}\n"
        f"SELECT * FROM (\n{statement.replace('{shared}', shared)})"
    )
    macro_pattern = re.compile(rf"\b({'|'.join(_SQL_MACROS)})\(([\w.]+)\)")
    return macro_pattern.sub(
        lambda match: _SQL_MACROS[match[1]].replace("@", match[2]), query
    )
