"""Checks on raw JSON text lines, evaluated inside the JVM.

A feed line is a record only if, apart from surrounding white space, it is exactly one JSON
value.  Spark's JSON functions read the first value of a text and ignore whatever follows, so
``{"a":1}{"a":2}`` would pass a plain parse.  Here the line becomes the first element of an array
that ends with a hash of the line.  The hash is found there only if the parser took the whole
line as one element, as no line can hold its own hash.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Spark also reads single-quoted text and NaN by default, which JSON does not allow.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def evaluated_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), 0)


def is_single_json_value(text: Column) -> Column:
    """True when ``text`` is exactly one JSON value (white space aside)."""
    mark = F.xxhash64(text).cast("string")
    whole = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')), "array<string>", STRICT_JSON)
    return F.coalesce(evaluated_once(whole, lambda a: (F.size(a) == 2) & (F.get(a, 1) == mark)), F.lit(False))


def top_level_keys(text: Column) -> Column:
    """Keys of the JSON object that ``text`` is, null when it is anything else."""
    mark = F.xxhash64(text).cast("string")
    whole = F.concat(F.lit("["), text, F.lit(',{"end":"'), mark, F.lit('"}]'))
    parsed = F.from_json(whole, "array<map<string,string>>", STRICT_JSON)
    return evaluated_once(parsed, lambda a: F.when((F.size(a) == 2) & (F.get(a, 1)["end"] == mark), F.map_keys(F.get(a, 0))))
