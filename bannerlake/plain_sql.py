"""Reference queries in plain DuckDB SQL, used to verify results independently and not designed to scale.

Each query's SQL is in `sql/<name>.sql` within its own package. It may use the shared CTEs in
`plans/sql/loaded_tables.sql` and `sources/sql/export_tables.sql`, and the macros below.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_COMMON_CTE_FILES = ("plans/sql/loaded_tables.sql", "sources/sql/export_tables.sql")

# Expression macros. Arguments must be plain identifiers or numbers, and are substituted for $1, $2 and $3.
SQL_MACROS = {
    "READ_TIME": r"""list_transform(
        [regexp_extract($1,
            '^\s*(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[ T](\d\d?)(?::(\d\d?)(?::(\d\d?)'
            || '(?:\.(\d+))?(?:Z|([+-])(\d\d):(\d\d))?)?)?)?)?)?\s*$',
            ['y', 'mo', 'd', 'h', 'mi', 's', 'fraction', 'sign', 'zh', 'zm'])],
        lambda p: CASE WHEN p.y > '0000' AND lpad(p.h, 2, '0') < '24' AND lpad(p.s, 2, '0') < '60' THEN
            try_cast(p.y || '-' || coalesce(nullif(p.mo, ''), '1') || '-' || coalesce(nullif(p.d, ''), '1')
                || ' ' || lpad(p.h, 2, '0') || ':' || lpad(p.mi, 2, '0') || ':' || lpad(p.s, 2, '0')
                || '.' || rpad(p.fraction, 6, '0') AS TIMESTAMP)
            - to_minutes(coalesce(try_cast(p.sign || p.zh AS INT) * 60 + try_cast(p.sign || p.zm AS INT), 0))
        END)[1]""",
    "READ_FLAG": r"""CASE WHEN regexp_full_match($1, '\s*[+-]?(\d+\.?\d*|\.\d+)\s*')
        THEN try_cast(trunc(try_cast($1 AS DOUBLE)) AS INTEGER) END""",
    "READ_MONEY": r"""CASE WHEN regexp_full_match($1, '\s*[+-]?(\d+[.,]?\d*|[.,]\d+)([eE][+-]?\d+)?\s*')
        THEN try_cast(replace($1, ',', '.') AS DECIMAL(30, 6)) END""",
    "READ_DOTTED_DATE": r"""CASE WHEN regexp_full_match($1, '\d\d\.\d\d\.\d{4}')
        THEN try_strptime($1, '%d.%m.%Y')::DATE END""",
    "LABELS": """list_filter(
        list_transform(regexp_split_to_array($1, '[;,]'), lambda piece: lower(trim(piece, ' '))),
        lambda piece: piece <> '')""",
    "TOO_LONG": "coalesce(length(rtrim($1, ' ')) > $2, false)",
    "CENTS": "CASE WHEN abs(round($1, 2)) < 10000000000000 THEN round($1, 2)::DECIMAL(15, 2) END",
    "UNIT_COST": """try_cast(CASE WHEN $2 > 0
        THEN (sign($1) * (((abs($1) * 1000000)::HUGEINT * $3 * 2 + $2 * 10000) // ($2 * 20000)))::DECIMAL(30, 0) * 0.01
        ELSE 0 END AS DECIMAL(15, 2))""",
}


def _expand_macro(call: re.Match) -> str:
    arguments = [argument.strip() for argument in call[2].split(",")]
    return (
        "("
        + re.sub(
            r"\$(\d)",
            lambda placeholder: arguments[int(placeholder[1]) - 1],
            SQL_MACROS[call[1]],
        )
        + ")"
    )


def render_sql(statement: str) -> str:
    """Make a statement self-contained by prepending the shared CTEs and expanding macros."""
    ctes = [(_PACKAGE_DIR / name).read_text("utf-8") for name in _COMMON_CTE_FILES]
    query = "WITH\n" + ",\n".join(ctes) + f"SELECT * FROM (\n{statement}\n)"
    return re.sub(rf"\b({'|'.join(SQL_MACROS)})\(([\w., ]+)\)", _expand_macro, query)


def plain_sql(name: str) -> str | None:
    """Return a query's rendered SQL, which reads views named after the input tables, or None if it has no SQL file."""
    path = next(_PACKAGE_DIR.glob(f"*/sql/{name}.sql"), None)
    return render_sql(path.read_text("utf-8")) if path else None
