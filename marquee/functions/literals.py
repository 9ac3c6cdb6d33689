"""Decode and encode Python-style list literals as Spark column expressions.

The catalog and search exports store multi-valued attributes as the text
Python prints for a list: ``['Drama', 'Family']`` or
``[{'id': 18, 'name': 'Drama'}, {'id': 35, 'name': 'Comedy'}]``.  Such text
is almost JSON: Spark's JSON reader already accepts single-quoted strings and
``\\'`` escapes, so two regular-expression rewrites are enough to make it
parse with ``from_json``:

* a bare ``None`` outside any quoted string becomes ``null``;
* a ``\\xNN`` escape becomes the JSON escape ``\\u00NN``.

Everything stays inside the JVM: no Python worker, whole-stage codegen is
kept, and a malformed cell simply decodes to NULL instead of failing a task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A bare None token that stands outside quoted strings.  The match is anchored
# with \G to the end of the previous match, and group 1 swallows, possessively,
# whole quoted strings (with their escapes) and runs of other characters, so a
# None inside a name such as 'None But Us' is never touched.
_BARE_NONE = (
    r"(?s)\G((?:'[^'\\]*+(?:\\.[^'\\]*+)*+'"
    r'|"[^"\\]*+(?:\\.[^"\\]*+)*+"'
    r"|[^'\"N]++|N(?!one\b))*+)\bNone\b"
)
# A \xNN escape not preceded by an escaped backslash.
_HEX_ESCAPE = r"(?<!\\)((?:\\\\)*)\\x([0-9a-fA-F]{2})"

# Characters that only the JSON reader treats rightly, and what stands between two names.
_NEEDS_READER = r'["\\\x00-\x1f]'
_BETWEEN = "', '"

_LAST = "after the list"

_STRING_LIST = T.ArrayType(T.StringType())


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _once(c: Column, use: Callable[[Column], Column]) -> Column:
    """``use(c)`` as a lambda: ``c`` is worked out once, however often ``use`` names it.

    It also keeps the long code of ``use`` out of the generated loop over rows.
    """
    return F.transform(F.array(c), use)[0]


def normalize_literals(c: str | Column) -> Column:
    """Rewrite a Python literal so that Spark's JSON reader accepts it."""

    def unescaped(text: Column) -> Column:
        return F.when(text.contains("\\x"), F.regexp_replace(text, _HEX_ESCAPE, "$1\\\\u00$2")).otherwise(text)

    return _once(F.regexp_replace(_col(c), _BARE_NONE, "$1null"), unescaped)


def trimmed(c: str | Column) -> Column:
    """Text without surrounding white space, tabs and line breaks included."""
    return F.btrim(_col(c), F.lit(" \t\n\x0b\f\r"))


def is_list_literal(c: str | Column) -> Column:
    """True when the trimmed text is bracketed like a complete list."""
    t = trimmed(c)
    return t.startswith("[") & t.endswith("]")


def _parse(c: str | Column, schema: T.DataType) -> Column:
    """The cell as one list and nothing else.

    The JSON reader stops after the first value it can read, so the cell is put
    into an enclosing list of an enclosing object, which another field follows.  Text
    after the list then breaks the object, makes a second element or, where it closes
    the object itself, hides the field that follows; all three give NULL.
    """
    cell = _col(c)
    whole = F.concat(F.lit('{"v":['), normalize_literals(cell), F.lit(f'],"{_LAST}":1}}'))
    fields = [T.StructField("v", T.ArrayType(schema)), T.StructField(_LAST, T.IntegerType())]
    parsed = F.from_json(whole, T.StructType(fields))
    return F.when(is_list_literal(cell), _once(parsed, lambda p: F.when(p[_LAST].isNotNull() & (F.size(p["v"]) == 1), p["v"][0])))


def decode_list(c: str | Column) -> Column:
    """``['a', "b's"]`` text to ``array<string>``.

    ``[]`` gives an empty array; NULL or malformed text gives NULL.  Elements
    are kept unchanged and in order, duplicates included.

    Nearly all cells are empty or hold single-quoted names without escapes.  These
    are cut at their commas, which takes a fraction of the JSON reader's time.
    """
    cell = _col(c)
    body = F.substring(cell, F.lit(3), F.length(cell) - 4)
    quoted = cell.startswith("['") & cell.endswith("']") & (F.length(cell) >= 4) & ~cell.rlike(_NEEDS_READER)
    # Only the quotes between two names may be left inside the outer ones.
    plain = quoted & ~F.replace(body, F.lit(_BETWEEN), F.lit("")).contains("'")
    return (
        F.when(cell == "[]", F.array().cast(_STRING_LIST))
        .when(plain, F.split(body, _BETWEEN))
        .otherwise(_once(cell, lambda x: _parse(x, _STRING_LIST)))
    )


def decode_record_field(c: str | Column, field: str = "name") -> Column:
    """List of records to the array of one field of each record, in order."""
    schema = T.ArrayType(T.StructType([T.StructField(field, T.StringType())]))
    return F.transform(_parse(c, schema), lambda r: r[field])


def decode_records_where(
    c: str | Column, field: str, key: str, value: str
) -> Column:
    """Field of the records whose ``key`` equals ``value`` exactly, in order."""
    schema = T.ArrayType(
        T.StructType(
            [T.StructField(key, T.StringType()), T.StructField(field, T.StringType())]
        )
    )
    kept = F.filter(_parse(c, schema), lambda r: r[key] == F.lit(value))
    return F.transform(kept, lambda r: r[field])


def parse_bigint(c: str | Column) -> Column:
    """Trimmed text as a 64-bit integer; anything else (``1.5e6``, ``tt01``) is NULL."""
    t = trimmed(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))


def extract_year(c: str | Column) -> Column:
    """Year of mixed date text: first four characters when the text holds a
    ``-`` (``1995-10-30``), else the last four (``30/10/1995``, ``1995``).
    Only four digits make a year; ``soon``, ``1`` or ``05-13`` give NULL."""
    d = _col(c)
    four = F.when(d.contains("-"), F.substring(d, 1, 4)).otherwise(
        F.substring(d, -4, 4)
    )
    return F.when(four.rlike(r"^[0-9]{4}$"), four.cast("int"))


def first_as_int(c: str | Column) -> Column:
    """First element of a list literal such as ``[1990]`` as an int, else NULL."""
    cell = _col(c)

    def read(text: Column) -> Column:
        first = trimmed(F.get(_parse(text, _STRING_LIST), 0))
        return F.when(first.rlike(r"^[+-]?[0-9]+$"), first.try_cast("int"))

    single = cell.rlike(r"^\[[1-9][0-9]{0,8}\]\z")
    return F.when(single, F.substring(cell, F.lit(2), F.length(cell) - 2).try_cast("int")).otherwise(_once(cell, read))


# Control characters and how a Python list literal writes them.
_NAMED_CONTROLS = {"\t": "\\t", "\n": "\\n", "\r": "\\r"}
_CONTROL_CODES = list(range(0x20)) + [0x7F]


def _escape(e: Column) -> Column:
    escaped = F.replace(e, F.lit("\\"), F.lit("\\\\"))
    controls = escaped
    for code in _CONTROL_CODES:
        ch = chr(code)
        controls = F.replace(
            controls, F.lit(ch), F.lit(_NAMED_CONTROLS.get(ch, f"\\x{code:02x}"))
        )
    return F.when(e.rlike("[\\x00-\\x1f\\x7f]"), controls).otherwise(escaped)


def _quote(e: Column) -> Column:
    body = _escape(e)
    double = e.contains("'") & ~e.contains('"')
    return F.when(double, F.concat(F.lit('"'), body, F.lit('"'))).otherwise(
        F.concat(F.lit("'"), F.replace(body, F.lit("'"), F.lit("\\'")), F.lit("'"))
    )


def encode_list(c: str | Column) -> Column:
    """``array<string>`` to Python list-literal text; the inverse of ``decode_list``.

    Elements are single-quoted, or double-quoted when they hold an apostrophe
    and no double quote; backslashes and control characters are escaped, and
    a NULL element is written as ``None``.  NULL stays NULL, ``[]`` is ``[]``.
    """
    arr = _col(c)
    body = F.array_join(F.transform(arr, _quote), ", ", "None")
    return F.when(arr.isNotNull(), F.concat(F.lit("["), body, F.lit("]")))
