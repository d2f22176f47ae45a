"""String normalization and SQL quoting helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(text: Column | str) -> Column:
    """Strip surrounding Unicode space separators, such as no-break spaces. Tabs and line breaks are preserved."""
    return F.regexp_replace(text, r"\A\p{Zs}+|\p{Zs}+\z", "")


def capitalize(text: Column | str) -> Column:
    """Upper-case the first character and lower-case the rest; ``initcap`` would do so for every word."""
    return F.concat(F.upper(F.substring(text, 1, 1)), F.lower(F.substr(text, F.lit(2))))


def snake_case(key: str) -> str:
    """Convert a JSON key to a column name: ``waterTypeId`` to ``water_type_id``, ``siteURL`` to ``site_url``."""
    return "".join(
        (
            f"_{char}"
            if char.isupper() and (prev_char.islower() or prev_char.isdigit())
            else char
        )
        for prev_char, char in zip(f" {key}", key)
    ).lower()


def quote_name(name: str) -> str:
    """Quote an arbitrary name, such as a JSON key, as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_text(text: str) -> str:
    """Return a SQL expression for any string. Hex encoding avoids quote escaping and variable substitution."""
    return f"string(X'{text.encode().hex()}')"
