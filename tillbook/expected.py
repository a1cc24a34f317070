"""Reference SQL for each query's expected result, used to verify the Spark jobs with DuckDB.

Each statement is stored in the `expected` folder next to its query. Statements favour clarity over
performance and read the raw exports and other statements' results. A macro call in braces, such as
`{percent(profit; revenue)}`, expands to the matching entry in `SQL_MACROS`. Prefixing a statement's
name with `updated_` makes it depend on `updated_clean_orders` instead of `clean_orders`.
"""

import re
from functools import cache
from pathlib import Path

_UPDATED_PREFIX = "updated_"
_TABLE_REF_PATTERN = re.compile(r"\b(FROM|JOIN)\s+(\w+)")
_WHITESPACE_PATTERN = r"[\p{{Z}}\t-\r\x{{85}}]+"
_CASED_CHARS = r"\p{{Lu}}\p{{Ll}}\p{{Lt}}"
_TRIM_SQL = f"nullif(regexp_replace({{0}}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g'), '')"


def _rounded_quotient_sql(decimals: int) -> str:
    """Return SQL for an integer quotient scaled by 10^decimals, as DuckDB divides decimals as doubles."""
    dividend, divisor = (
        f"(({{{index}}})::DECIMAL(30, 2) * 100)::HUGEINT" for index in (0, 1)
    )
    return f"(round({dividend} * {10 ** (decimals + 1)} // nullif({divisor}, 0), -1) // 10)"


SQL_MACROS = {
    "trim": _TRIM_SQL,
    "label": (
        f"array_to_string(list_transform(regexp_extract_all({_TRIM_SQL}, '[{_CASED_CHARS}]+|[^{_CASED_CHARS}]+'), "
        "lambda run: upper(run[1]) || lower(run[2:])), '')"
    ),
    "date": (
        "CASE WHEN regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {0} >= '0001' "
        "THEN try_cast({0} AS DATE) END"
    ),
    "cents": f"({_rounded_quotient_sql(2)}::DECIMAL(30, 0) * 0.01)::DECIMAL(18, 2)",
    "ratio1": f"({_rounded_quotient_sql(1)} / 10)",
    "ratio": f"({_rounded_quotient_sql(2)} / 100)",
    "ratio4": f"({_rounded_quotient_sql(4)} / 10000)",
    "percent": f"({_rounded_quotient_sql(4)} / 100)",
}


def list_statement_names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(_find_sql_files())


def expected_sql(name: str) -> str:
    """Return a self-contained DuckDB query over views named after the raw exports."""
    return inline_dependencies(_load_statement(name))


def inline_dependencies(sql: str) -> str:
    """Make `sql` self-contained by prepending the statements it depends on as CTEs."""
    cte_bodies: dict[str, str] = {}

    def collect_dependencies(query: str) -> None:
        for _, name in _TABLE_REF_PATTERN.findall(query):
            if (
                name.removeprefix(_UPDATED_PREFIX) in _find_sql_files()
                and name not in cte_bodies
            ):
                statement = _load_statement(name)
                collect_dependencies(statement)
                cte_bodies[name] = statement

    collect_dependencies(sql)
    cte_bodies["result"] = sql
    ctes = [
        f"{name} AS (\n{_expand_macros(body)}\n)" for name, body in cte_bodies.items()
    ]
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM result"


def _load_statement(name: str) -> str:
    if name in _find_sql_files():
        return _find_sql_files()[name].read_text("utf-8")
    return _TABLE_REF_PATTERN.sub(
        lambda match: (
            f"{match[1]} {_UPDATED_PREFIX}{match[2]}"
            if match[2] in _find_sql_files()
            else match[0]
        ),
        _load_statement(name.removeprefix(_UPDATED_PREFIX)),
    )


def _expand_macros(sql: str) -> str:
    return re.sub(
        r"\{(\w+)\(([^{}]*)\)\}",
        lambda match: SQL_MACROS[match[1]].format(*match[2].split(";")),
        sql,
    )


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/expected/*.sql")}
