"""Two renderings of the small expression vocabulary the field rules use.

Every field rule is written once against these primitives and can be built
either as a PySpark ``Column`` (:data:`COLUMNS`) or as Spark SQL text
(:data:`SQL`), which backs the SQL functions of
:func:`hirelake.functions.fields.register_sql_functions`.  Both renderings
call the same built-in Spark functions, so they evaluate identically.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelake.functions import text as tx


class ColumnOps:
    """Primitives as PySpark Columns."""

    def lit(self, v):
        return F.lit(v)

    def capture(self, t, pattern: str, group: int = 1) -> Column:
        return tx.capture(t, pattern, group)

    def last_capture(self, t, pattern: str):
        return tx.last_capture(t, pattern)

    def strip(self, t):
        return tx.strip(t)

    def trim_chars(self, t, chars: str):
        return F.btrim(t, F.lit(chars))

    def replace(self, t, pattern: str, repl: str):
        return F.regexp_replace(t, pattern, repl)

    def extract(self, t, pattern: str, group: int):
        return F.regexp_extract(t, pattern, group)

    def lower(self, t):
        return F.lower(t)

    def upper(self, t):
        return F.upper(t)

    def concat(self, *xs):
        return F.concat(*xs)

    def coalesce(self, *xs):
        return F.coalesce(*xs)

    def when(self, cond, value):
        return F.when(cond, value)

    def not_null(self, x):
        return x.isNotNull()

    def first_line(self, t):
        return tx.first_line(t)

    def lines(self, t, n: int):
        return tx.lines(t, n)

    def filter(self, arr, predicate):
        return F.filter(arr, predicate)

    def first(self, arr):
        return F.get(arr, 0)

    def length(self, x):
        return F.length(x)

    def between(self, x, lo: int, hi: int):
        return x.between(lo, hi)

    def rlike(self, x, pattern: str):
        return x.rlike(pattern)

    def and_(self, a, b):
        return a & b

    def gt(self, a, b):
        return a > b

    def ge(self, a, b):
        return a >= b

    def substring(self, x, pos: int, n: int):
        return F.substring(x, pos, n)

    def format_string(self, fmt: str, *xs):
        return F.format_string(fmt, *xs)

    def try_to_date(self, s, fmt: str):
        return F.try_to_date(s, fmt)

    def split_item(self, s, delim: str, i: int):
        return F.get(F.split(s, delim, -1), i)

    def cast(self, x, to: str):
        return x.cast(to)

    def try_cast(self, x, to: str):
        return x.try_cast(to)

    def index_in(self, values: list[str], x):
        return F.array_position(F.array(*[F.lit(v) for v in values]), x)

    def struct(self, **fields):
        return F.struct(*[v.alias(k) for k, v in fields.items()])


def sql_literal(value) -> str:
    """A Spark SQL literal for a string or an integer."""
    if isinstance(value, int):
        return str(value)
    out = []
    for ch in value:
        if ch == "\\":
            out.append("\\\\")
        elif ch == "'":
            out.append("\\'")
        elif " " <= ch <= "~":
            out.append(ch)
        else:
            out.append(f"\\u{ord(ch):04x}")
    return "'" + "".join(out) + "'"


class SqlOps:
    """Primitives as Spark SQL text."""

    def __init__(self):
        self._names = itertools.count()

    def lit(self, v):
        return sql_literal(v)

    def capture(self, t, pattern: str, group: int = 1):
        return f"get(regexp_extract_all({t}, {sql_literal(pattern + tx.REST)}, {group}), 0)"

    def last_capture(self, t, pattern: str):
        return f"nullif(try_element_at(regexp_extract_all({t}, {sql_literal(pattern)}, 1), -1), '')"

    def strip(self, t):
        return self.trim_chars(t, tx.PY_WHITESPACE)

    def trim_chars(self, t, chars: str):
        return f"btrim({t}, {sql_literal(chars)})"

    def replace(self, t, pattern: str, repl: str):
        return f"regexp_replace({t}, {sql_literal(pattern)}, {sql_literal(repl)})"

    def extract(self, t, pattern: str, group: int):
        return f"regexp_extract({t}, {sql_literal(pattern)}, {group})"

    def lower(self, t):
        return f"lower({t})"

    def upper(self, t):
        return f"upper({t})"

    def concat(self, *xs):
        return f"concat({', '.join(xs)})"

    def coalesce(self, *xs):
        return f"coalesce({', '.join(xs)})"

    def when(self, cond, value):
        return f"CASE WHEN {cond} THEN {value} END"

    def not_null(self, x):
        return f"({x} IS NOT NULL)"

    def first_line(self, t):
        return f"substring_index({t}, {sql_literal(chr(10))}, 1)"

    def lines(self, t, n: int):
        return f"slice(split({t}, {sql_literal(chr(10))}, -1), 1, {n})"

    def filter(self, arr, predicate):
        name = f"item{next(self._names)}"
        return f"filter({arr}, {name} -> {predicate(name)})"

    def first(self, arr):
        return f"get({arr}, 0)"

    def length(self, x):
        return f"length({x})"

    def between(self, x, lo: int, hi: int):
        return f"({x} BETWEEN {lo} AND {hi})"

    def rlike(self, x, pattern: str):
        return f"({x} RLIKE {sql_literal(pattern)})"

    def and_(self, a, b):
        return f"({a} AND {b})"

    def gt(self, a, b):
        return f"({a} > {b})"

    def ge(self, a, b):
        return f"({a} >= {b})"

    def substring(self, x, pos: int, n: int):
        return f"substring({x}, {pos}, {n})"

    def format_string(self, fmt: str, *xs):
        return f"format_string({sql_literal(fmt)}, {', '.join(xs)})"

    def try_to_date(self, s, fmt: str):
        return f"try_to_date({s}, {sql_literal(fmt)})"

    def split_item(self, s, delim: str, i: int):
        return f"get(split({s}, {sql_literal(delim)}, -1), {i})"

    def cast(self, x, to: str):
        return f"CAST({x} AS {to})"

    def try_cast(self, x, to: str):
        return f"TRY_CAST({x} AS {to})"

    def index_in(self, values: list[str], x):
        return f"array_position(array({', '.join(sql_literal(v) for v in values)}), {x})"

    def struct(self, **fields):
        return f"named_struct({', '.join(f'{sql_literal(k)}, {v}' for k, v in fields.items())})"


COLUMNS = ColumnOps()
SQL = SqlOps()
