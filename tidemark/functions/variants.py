"""Helpers for schemaless JSON values stored as variants. A JSON object is a map from keys to variants."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

JSON_OBJECT = "map<string, variant>"
JSON_LIST = "array<variant>"

_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_JSON_NUMBER = r"-?\d[\d.eE+-]*+"

# Uses a Unicode noncharacter, reserved for internal use, so that the tag cannot collide with real text.
_NUMBER_TAG = "\ufdd0number\ufdd0"


def get_json_path(json_object: Column | str, path: Sequence[str]) -> Column:
    """Return the value at a key path, or null if a key is missing or an intermediate value is not an object."""
    value = F.try_element_at(json_object, F.lit(path[0]))
    return get_json_path(value.try_cast(JSON_OBJECT), path[1:]) if path[1:] else value


def quote_json_numbers(json_text: Column) -> Column:
    """Rewrite the numbers in a JSON document as tagged strings, because parsing normalizes ``1.50`` to ``1.5``.

    Returns null in the common case where all numbers are plain integers, which need no quoting.
    """
    needs_quoting = json_text.rlike(r"[:,\[]\s*+(?:-0|-?\d++[.eE]|-?\d{19})")
    prefix_pattern = rf'\G((?:[^"\d-]++|{_JSON_STRING})*+)'
    tagged = F.regexp_replace(
        json_text, f"{prefix_pattern}({_JSON_NUMBER})", f'$1"{_NUMBER_TAG}$2"'
    )
    return F.when(needs_quoting, tagged)


def scalar_to_raw_text(value: Column) -> Column:
    """Convert a JSON scalar to a string. Numbers tagged by ``quote_json_numbers`` keep their original formatting."""
    return F.replace(value.cast("string"), F.lit(_NUMBER_TAG))


def object_to_canonical_json(value: Column) -> Column:
    """Serialize an object as compact JSON with sorted keys and no null members. Tagged numbers keep their formatting."""
    null_member_pattern = f",{_JSON_STRING}:null|{_JSON_STRING}:null,?"
    return F.regexp_replace(
        value.cast("string"),
        f'{null_member_pattern}|"{_NUMBER_TAG}([^"]*)"|({_JSON_STRING})',
        "$1$2",
    )
