"""DuckDB reference queries that the tests compare job output against.

The queries implement the definitions directly, using the full wide join with no optimizations,
and read the exports as views named after their files. A file declares its dependencies with a
``-- uses: a, b`` line.
"""

import re
from pathlib import Path

FOLDER = Path(__file__).parent

# SQL macros and their expansions; @ is the placeholder for the column argument.
_MACROS = {
    # DuckDB may evaluate isnan using Parquet statistics, which exclude NaN.
    "nan_to_null": "if(@::VARCHAR LIKE '%nan', NULL, @)",
    "parse_time": r"""CASE
        WHEN regexp_full_match(@, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        AND @ NOT LIKE '0000%' THEN try_strptime(@, '%Y-%m-%d %H:%M:%S') END""",
    "title_case": r"""array_to_string(list_transform(
        regexp_extract_all(@, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]*'),
        lambda run: upper(run[1]) || lower(run[2:])), '')""",
}


def load_statement(name: str, sql_dir: Path = FOLDER) -> str:
    """Load ``<name>.sql`` as one statement, inlining dependencies as CTEs and expanding macros."""
    ctes: dict[str, str] = {}

    def read_with_dependencies(path: Path) -> str:
        sql = path.read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                if dependency not in ctes:
                    ctes[dependency] = read_with_dependencies(
                        FOLDER / f"{dependency}.sql"
                    )
        return sql

    main_query = read_with_dependencies(sql_dir / f"{name}.sql")
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in (ctes | {"result": main_query}).items()
    )
    return re.sub(
        rf"\b({'|'.join(_MACROS)})\((\w+)\)",
        lambda match: _MACROS[match[1]].replace("@", match[2]),
        f"WITH {cte_definitions}\nSELECT * FROM result",
    )
