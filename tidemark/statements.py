"""What the queries return, said a second time in plain DuckDB SQL, which the tests compare them with.

Each statement is a file in the ``sql`` folder beside the query's code. It selects from the input tables
and from other statements by name. The statements favour being obviously right over being fast.
"""

import re
from functools import cache
from importlib.resources import files


@cache
def _load_sql_files() -> dict[str, str]:
    folders = [
        package / "sql"
        for package in files("tidemark").iterdir()
        if (package / "sql").is_dir()
    ]
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for folder in folders
        for file in folder.iterdir()
    }


def list_statement_names() -> list[str]:
    return sorted(_load_sql_files())


def get_statement(name: str) -> str:
    """The named statement as one query over the input tables."""
    return inline_dependencies(_load_sql_files()[name])


def inline_dependencies(sql: str) -> str:
    """Make ``sql`` self-contained by spelling out the statements that it selects from.

    They are expanded in place, so a ``WITH`` clause that redefines an input table or a statement applies
    inside them too.
    """
    return _expand_references(sql, frozenset())


def _expand_references(sql: str, redefined: frozenset[str]) -> str:
    def spelt_out(match: re.Match) -> str:
        keyword, name = match.groups()
        in_scope = redefined | set(re.findall(r"(\w+) AS \(", sql[: match.start()]))
        if name in in_scope or name not in _load_sql_files():
            return match[0]
        return f"{keyword} (\n{_expand_references(_load_sql_files()[name], in_scope)})"

    return re.sub(r"\b(FROM|JOIN) (\w+)", spelt_out, sql)
