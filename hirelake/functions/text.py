"""String helpers shared by every field extractor.

Posting rules are written in the vocabulary of Python's ``re`` module
(Unicode classes, ``.`` stops only at ``\\n``).  Spark evaluates regular
expressions with ``java.util.regex``, so this module is the single place that
maps one dialect onto the other:

* every pattern starts with ``(?dU)``: ``d`` (UNIX_LINES) makes ``\\n`` the only
  line terminator for ``.``, ``^`` and ``$``; ``U`` (UNICODE_CHARACTER_CLASS)
  makes ``\\d``, ``\\s`` and case folding Unicode-aware;
* Python's ``\\s`` also matches U+001C..U+001F, which Java's does not, so
  whitespace is spelled ``[\\s\\x{1c}-\\x{1f}]``;
* Python's ``\\w`` is letters, numbers and ``_`` (Java's Unicode ``\\w`` also
  takes combining marks), so word characters are spelled ``[\\p{L}\\p{N}_]``;
* under case-insensitive matching Python's ``[A-Z]`` also takes letters whose
  lower case falls in ``a-z`` (dotted capital I, Kelvin sign), while Java
  tests each range on its own, so such classes are spelled ``[A-Za-z]``.

All helpers return native Column expressions, so extraction stays inside
whole-stage code generation with no Python worker in the plan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters for which Python's str.isspace() is true: what str.strip() removes.
PY_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Regex fragments in Java syntax with Python meaning.
WS = r"[\s\x{1c}-\x{1f}]"
WORD_CHARS = r"\p{L}\p{N}_"
WS_CHARS = r"\s\x{1c}-\x{1f}"
# All that follows, without giving any of it back.
REST = "(?s:.*+)"


def rx(pattern: str, flags: str = "") -> str:
    """Prefix a pattern with the dialect flags plus extra ones ('i', 'm', 's')."""
    return f"(?dU{flags}){pattern}"


def capture(text: Column, pattern: str, group: int = 1) -> Column:
    """Group ``group`` of the leftmost match: NULL when nothing matches and ''
    when the group matched empty text (``regexp_extract`` cannot tell the two
    apart).  The first match takes the rest of the text, so none is looked for
    after it."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern + REST), group), 0)


def last_capture(text: Column, pattern: str, group: int = 1) -> Column:
    """Group ``group`` of the last match; NULL when nothing matches or the
    group is empty."""
    found = F.regexp_extract_all(text, F.lit(pattern), group)
    return F.nullif(F.try_element_at(found, F.lit(-1)), F.lit(""))


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace as Python's str.strip() does."""
    return F.btrim(text, F.lit(PY_WHITESPACE))


def collapse_ws(text: Column) -> Column:
    """Replace every whitespace run by one space."""
    return F.regexp_replace(text, rx(WS + "+"), " ")


def first_line(text: Column) -> Column:
    """Text up to the first ``\\n`` (the whole text when there is none)."""
    return F.substring_index(text, "\n", 1)


def lines(text: Column, limit: int) -> Column:
    """The first ``limit`` parts of ``text`` split on ``\\n``."""
    return F.slice(F.split(text, "\n", -1), 1, limit)


def normalize_title(text: Column) -> Column:
    """Grouping key for titles: outer whitespace removed, inner runs collapsed to
    one space, upper-cased; NULL or '' gives NULL."""
    key = F.upper(collapse_ws(strip(text)))
    return F.when(key != "", key)
