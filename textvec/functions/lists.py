"""List columns held in strings: bracket lists ``[a,b]`` and JSON arrays.

All functions return native Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from textvec.functions._col import as_col


def parse_bracket_list(col: Column | str) -> Column:
    """Delete every ``[`` and ``]``, then split on the ASCII comma.

    Nothing is trimmed, unquoted or dropped: ``'[]'`` and ``''`` give
    ``[""]``, ``'[a,,b,]'`` gives ``["a", "", "b", ""]``, ``'[p[q]]'`` gives
    ``["pq"]``. A full-width comma does not split. NULL stays NULL. Joining the
    items with ``,`` gives back the text with its brackets deleted.
    """
    return F.split(F.translate(as_col(col), "[]", ""), ",", -1)


def filter_list_items(col: Column | str, drop_empty: bool = False) -> Column:
    """Parse a bracket list and filter its items.

    By default nothing is dropped: a filter of "not null or non-empty" keeps
    every item ``split`` can produce, which is what the tag cleaning does.
    ``drop_empty=True`` drops zero-length items, its apparent intent; items
    made only of spaces are kept either way.
    """
    items = parse_bracket_list(col)
    return F.array_remove(items, "") if drop_empty else items


def parse_json_list(col: Column | str) -> Column:
    """Parse a JSON array into an array of strings.

    Strings give their value, JSON null gives NULL, numbers, booleans, arrays
    and objects give their JSON text. Malformed text, the empty string and any
    top-level value that is not an array give NULL; ``[]`` gives ``[]``.
    """
    text = as_col(col)
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    inside = lambda begin, end, kind: F.from_json(F.concat(F.lit('{"a":' + begin), text, F.lit(end + "}")), f"a {kind}", strict)["a"]
    # The parser stops after the value it was asked for. As one element of an outer list,
    # and as the last of an object, the text can hold nothing else.
    valid = text.rlike(r"^\s*\[") & (F.size(inside("[", "]", "array<array<string>>")) == 1) & inside("", "", "array<string>").isNotNull()
    # The parser would write numbers its own way (1e5 as 100000.0), so they pass it as marked strings.
    items = F.from_json(F.regexp_replace(text, _NUMBER, f'$1"{_MARK}$2"'), "array<string>", strict)
    plain = lambda x: F.regexp_replace(F.regexp_replace(x, f'"{_MARK}([^"]*)"', "$1"), f"^{_MARK}", "")
    return F.when(valid, F.transform(items, plain))


#: A number outside of strings, after all that stands between it and the one before.
_NUMBER = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)'
_MARK = "textvec-number:"


def clean_tag_items(col: Column | str) -> Column:
    """Tags of a bracket list: trim white space and one pair of surrounding single
    quotes from each item, then drop empty items. Case is kept."""
    items = F.transform(parse_bracket_list(col), _clean_item)
    return F.array_remove(items, "")


def _clean_item(x: Column) -> Column:
    trimmed = lambda c: F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
    return trimmed(F.regexp_replace(trimmed(x), r"^'([\s\S]*)'$", "$1"))
