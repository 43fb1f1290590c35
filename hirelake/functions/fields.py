"""Posting field extractors: each is a ``Column -> Column`` function.

They turn the text of a job posting (a whole text file, decoded PDF or OCR
output) into the typed fields of a posting row.  Every rule is a native Spark
expression, so a projection of all twelve fields compiles into one generated
code block; no Python runs per row.

Rules follow the posting layouts seen in practice:

* a *labelled* layout (``File Name:``, ``Position:``, ``Class Code:``,
  ``Start Date:``, ``Key Responsibilities`` ...), tried first;
* an *outline* layout with upper-case headings (``ESSENTIAL DUTIES AND
  RESPONSIBILITIES:``, ``REQUIRED QUALIFICATIONS:`` ...), tried second;
* free prose, where the fallbacks look at the first lines.

Labels match anywhere in the text, even inside words, and whitespace after a
label may span lines.  Matching ignores case unless a rule says otherwise.
A NULL text gives NULL fields.

Each rule is written once over the primitives of
:mod:`hirelake.functions.expr` (``o`` below) and is available both as a
``Column -> Column`` function and, through :func:`register_sql_functions`, as
a Spark SQL function.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, SparkSession

from hirelake.functions.expr import COLUMNS, SQL
from hirelake.functions.text import REST, WORD_CHARS, WS, WS_CHARS, rx

# Nouns that end a job title in prose (position rule 2).
TITLE_NOUNS = [
    "Engineer", "Manager", "Analyst", "Developer", "Architect",
    "Designer", "Scientist", "Administrator", "Coordinator",
]
# Words that make an early line look like a title (position rule 3).
TITLE_HINTS = [
    "engineer", "manager", "analyst", "developer", "architect", "designer",
    "scientist", "administrator", "coordinator", "specialist", "director",
    "lead", "senior", "junior",
]
# Seniority words dropped from generated file names.
LEVEL_WORDS = ["senior", "level", "junior", "mid", "entry"]
# Extensions cut from a labelled file name.
NAME_EXTENSIONS = ["txt", "pdf", "jpeg", "jpg", "png"]
# Full English month names, in calendar order.
MONTHS = [
    "january", "february", "march", "april", "may", "june", "july",
    "august", "september", "october", "november", "december",
]
# Section boundaries: (start, stops) for the labelled layout (any case), then
# for the outline layout (exact case).  Starts and stops are regex fragments.
REQUIREMENTS_SECTION = (("Requirements", ["Benefits", "Selection", "Key Responsibilities"]),
                        ("REQUIRED QUALIFICATIONS:", ["PREFERRED", "TECHNICAL"]))
BENEFITS_SECTION = ((f"Benefits{WS}*&{WS}*Perks", ["Selection", "Application"]),
                    ("BENEFITS:", ["COMPANY"]))
DUTIES_SECTION = (("Key Responsibilities", ["Requirements", "Benefits"]),
                  ("ESSENTIAL DUTIES AND RESPONSIBILITIES:", ["REQUIRED"]))
SELECTION_SECTION = (("Selection Process", ["Application Location"]),
                     ("APPLICATION INSTRUCTIONS:", ["CONTACT"]))
SELECTION_MAX_CHARS = 500

_CLASS_CODE = rx(f"(?:Class Code|Classcode):{WS}*(\\d+)", "i")
_POSITION_LABEL = rx(f"(?:Position|Job Title|Role):{WS}*(.+?)(?:\\n|$)", "im")


def _clean_title(o, s):
    """Collapse whitespace, then drop everything but word characters,
    whitespace, '&' and '-'.  Nothing is stripped afterwards."""
    collapsed = o.replace(s, rx(WS + "+"), " ")
    return o.replace(collapsed, rx(f"[^{WORD_CHARS}{WS_CHARS}&-]"), "")


def _section(o, t, start: str, stops: list[str], ignore_case: bool):
    """Stripped text between the first ``start`` and the nearest following
    stop (or the end): NULL when ``start`` is absent, '' when empty."""
    alternatives = "|".join(stops) + "|$"
    pattern = rx(f"{start}(.*?)(?:{alternatives})", "si" if ignore_case else "s")
    return o.strip(o.capture(t, pattern))


def _two_rule_section(o, t, rules):
    """Labelled section if its start occurs (an empty one gives ''), else the
    outline section, else NULL."""
    (start1, stops1), (start2, stops2) = rules
    return o.coalesce(_section(o, t, start1, stops1, True), _section(o, t, start2, stops2, False))


def class_code_rule(o, t):
    """Digits after ``Class Code:`` or ``Classcode:``, leading zeros kept."""
    return o.capture(t, _CLASS_CODE)


def file_name_rule(o, text):
    """A labelled ``File Name:`` (extension cut), else a slug of the first line
    with seniority words dropped, plus ``_`` and the class code or ``unknown``."""
    t = o.strip(text)
    exts = "|".join(f"\\.{e}" for e in NAME_EXTENSIONS)
    labelled = o.capture(t, rx(f"File Name:{WS}*(.+?)(?:\\n|{exts}|$)", "i"))
    labelled = o.replace(o.strip(labelled), rx(f"\\.(?:{'|'.join(NAME_EXTENSIONS)})\\z", "i"), "")
    slug = o.replace(o.lower(o.first_line(t)), rx(f"[{WS_CHARS}\\-]+"), "_")
    slug = o.replace(slug, rx(f"_(?:{'|'.join(LEVEL_WORDS)})_?"), "_")
    slug = o.trim_chars(o.replace(slug, "_+", "_"), "_")
    generated = o.concat(slug, o.lit("_"), o.coalesce(class_code_rule(o, t), o.lit("unknown")))
    return o.when(o.not_null(text), o.coalesce(labelled, generated))


def position_rule(o, text):
    """Job title: a ``Position:``/``Job Title:``/``Role:`` label; else the
    longest letter run from a line start that ends in a title noun; else the
    first title-like line among the first ten; else the first line (100 chars)."""
    t = o.strip(text)
    labelled = _clean_title(o, o.strip(o.capture(t, _POSITION_LABEL)))
    nouns = "|".join(TITLE_NOUNS)
    # Under case-insensitive matching Python's [A-Z] also takes letters whose
    # lower case is in a-z (dotted capital I, Kelvin sign); Java checks each
    # range on its own, so the a-z range is spelled out.
    letters = f"[A-Za-z{WS_CHARS}&-]"
    # A letter run without a title noun has none from its later lines either,
    # so it is passed over as a whole; the first one with a noun ends the search.
    titled = f"([A-Za-z]{letters}+(?:{nouns})){REST}"
    run = _clean_title(o, o.strip(o.last_capture(t, rx(f"^(?:{titled}|[A-Za-z]{letters}*+)", "im"))))
    hints = "|".join(TITLE_HINTS)
    candidates = o.filter(o.lines(t, 10), lambda line: o.and_(
        o.between(o.length(o.strip(line)), 6, 99), o.rlike(o.lower(o.strip(line)), hints)))
    early = _clean_title(o, o.strip(o.first(candidates)))
    head = o.substring(o.strip(o.first_line(t)), 1, 100)
    return o.when(o.not_null(text), o.coalesce(labelled, run, early, head))


def _date_from_parts(o, year, month, day):
    """A real calendar date in years 1..9999, else NULL."""
    iso = o.format_string("%04d-%02d-%02d", year, month, day)
    return o.when(o.ge(year, o.lit(1)), o.try_to_date(iso, "yyyy-MM-dd"))


def _numeric_date(o, s):
    """``MM/dd/yyyy`` with exactly 2, 2 and 4 ASCII digits."""
    def part(i):
        return o.cast(o.split_item(s, "/", i), "int")
    return _date_from_parts(o, part(2), part(0), part(1))


def _named_month_date(o, s):
    """``<full month name> d, yyyy``, month name in any case."""
    m = rx(f"^([A-Za-z]+){WS}+([0-9]{{1,2}}),{WS}+([0-9]{{4}})$", "i")
    month = o.index_in(MONTHS, o.lower(o.extract(s, m, 1)))
    return o.when(o.gt(month, o.lit(0)), _date_from_parts(
        o, o.cast(o.extract(s, m, 3), "int"), o.cast(month, "int"), o.cast(o.extract(s, m, 2), "int")))


def start_date_rule(o, text):
    """First date form that matches and parses: ``Start Date: March 5, 2021``;
    ``Start Date: 03/05/2021``; ``Posted: 03/05/2021`` (label case-sensitive)."""
    numeric = "([0-9]{2}/[0-9]{2}/[0-9]{4})"
    named = o.capture(text, rx(f"Start Date:{WS}*([A-Za-z]+{WS}+[0-9]{{1,2}},{WS}+[0-9]{{4}})", "i"))
    start = o.capture(text, rx(f"Start Date:{WS}*{numeric}", "i"))
    posted = o.capture(text, rx(f"Posted:{WS}*{numeric}"))
    return o.coalesce(_named_month_date(o, named), _numeric_date(o, start), _numeric_date(o, posted))


def salary_rule(o, text):
    """``struct(salary_start, salary_end)`` from ``Salary Range: $low - $high``;
    ASCII digits and commas only, bounds not reordered, NULLs on no match."""
    p = rx(f"Salary Range:{WS}*\\$?([0-9,]+){WS}*-{WS}*\\$?([0-9,]+)", "i")

    def bound(group):
        return o.try_cast(o.replace(o.capture(text, p, group), ",", ""), "double")
    return o.struct(salary_start=bound(1), salary_end=bound(2))


def requirements_rule(o, text):
    return _two_rule_section(o, text, REQUIREMENTS_SECTION)


def benefits_rule(o, text):
    return _two_rule_section(o, text, BENEFITS_SECTION)


def duties_rule(o, text):
    return _two_rule_section(o, text, DUTIES_SECTION)


def selection_rule(o, text):
    return o.substring(_two_rule_section(o, text, SELECTION_SECTION), 1, SELECTION_MAX_CHARS)


def experience_rule(o, text):
    """``N years`` from ``N+ years of ... experience`` on one line."""
    years = o.capture(text, rx(f"(\\d+)\\+?{WS}*years?{WS}+of.*?experience", "i"))
    return o.concat(years, o.lit(" years"))


def education_rule(o, text):
    """First degree phrase, as written (ASCII apostrophe only)."""
    return o.capture(text, rx(f"(Bachelor's{WS}+degree|Master's{WS}+degree|PhD{WS}+degree)", "i"))


def location_rule(o, text):
    """``Application Location:`` line, else the rest of an ``Email:`` line
    (label case-sensitive); values are not validated."""
    labelled = o.capture(text, rx(f"Application Location:{WS}*(.+?)(?:\\n|$)", "i"))
    email = o.capture(text, rx(f"Email:{WS}*(.+)"))
    return o.strip(o.coalesce(labelled, email))


# Looser rules for decoded PDF text.  They do not strip the text first and
# return a sentinel instead of NULL.

def text_or_empty_rule(o, text):
    """The text, or '' when it is missing."""
    return o.coalesce(text, o.lit(""))


def loose_heading_rule(o, text):
    """Upper-cased first line of length 6..99 among the first five, keeping
    word characters, whitespace and '-'; else ``UNKNOWN_PDF``."""
    candidates = o.filter(o.lines(text, 5), lambda line: o.between(o.length(o.strip(line)), 6, 99))
    kept = o.replace(o.strip(o.first(candidates)), rx(f"[^{WORD_CHARS}{WS_CHARS}-]"), "")
    return o.coalesce(o.upper(o.strip(kept)), o.lit("UNKNOWN_PDF"))


def loose_position_rule(o, text):
    """Label rule (not cleaned); else a line up to and past a title noun that is
    followed by a newline or ``Job``; else the first line over 10 characters
    among the first ten (cut to 100); else ``Position Not Found``."""
    labelled = o.strip(o.capture(text, _POSITION_LABEL))
    nouns = "|".join(TITLE_NOUNS[:7])
    run = o.strip(o.capture(text, rx(f"^(.+?(?:{nouns}).*?)(?:\\n|Job)", "im")))
    candidates = o.filter(o.lines(text, 10), lambda line: o.gt(o.length(o.strip(line)), o.lit(10)))
    early = o.substring(o.strip(o.first(candidates)), 1, 100)
    return o.coalesce(labelled, run, early, o.lit("Position Not Found"))


def loose_class_code_rule(o, text):
    """Digits after ``Class Code:``, ``Job Code:``, ``Position Code:`` or
    ``ID:``; else 4 to 6 digits after ``Code`` or ``ID``; else ``0000``."""
    labelled = o.capture(text, rx(f"(?:Class Code|Job Code|Position Code|ID):{WS}*(\\d+)", "i"))
    near = o.capture(text, rx(f"(?:Code|ID){WS}*[:#]?{WS}*(\\d{{4,6}})", "i"))
    return o.coalesce(labelled, near, o.lit("0000"))


def _as_column(rule):
    def build(text: Column) -> Column:
        return rule(COLUMNS, text)
    build.__name__ = rule.__name__.removesuffix("_rule")
    build.__doc__ = rule.__doc__
    return build


file_name = _as_column(file_name_rule)
position = _as_column(position_rule)
class_code = _as_column(class_code_rule)
start_date = _as_column(start_date_rule)
salary = _as_column(salary_rule)
requirements = _as_column(requirements_rule)
benefits = _as_column(benefits_rule)
duties = _as_column(duties_rule)
selection = _as_column(selection_rule)
experience = _as_column(experience_rule)
education = _as_column(education_rule)
location = _as_column(location_rule)
text_or_empty = _as_column(text_or_empty_rule)
loose_heading = _as_column(loose_heading_rule)
loose_position = _as_column(loose_position_rule)
loose_class_code = _as_column(loose_class_code_rule)


# The field registry: posting column -> extractor.  Callers may pass their own
# mapping to swap, drop or add fields.
FieldExtractor = Callable[[Column], Column]

FIELDS: dict[str, FieldExtractor] = {
    "file_name": file_name,
    "position": position,
    "classcode": class_code,
    "start_date": start_date,
    "salary": salary,
    "req": requirements,
    "benefits": benefits,
    "duties": duties,
    "selection": selection,
    "experience_length": experience,
    "education_length": education,
    "application_location": location,
}

LOOSE_FIELDS: dict[str, FieldExtractor] = {
    "text_or_empty": text_or_empty,
    "heading": loose_heading,
    "position": loose_position,
    "classcode": loose_class_code,
}

# SQL function name suffix -> (rule, SQL result type).
SQL_FUNCTIONS = {
    "file_name": (file_name_rule, "STRING"),
    "position": (position_rule, "STRING"),
    "class_code": (class_code_rule, "STRING"),
    "start_date": (start_date_rule, "DATE"),
    "salary": (salary_rule, "STRUCT<salary_start: DOUBLE, salary_end: DOUBLE>"),
    "requirements": (requirements_rule, "STRING"),
    "benefits": (benefits_rule, "STRING"),
    "duties": (duties_rule, "STRING"),
    "selection": (selection_rule, "STRING"),
    "experience": (experience_rule, "STRING"),
    "education": (education_rule, "STRING"),
    "location": (location_rule, "STRING"),
    "text_or_empty": (text_or_empty_rule, "STRING"),
    "loose_heading": (loose_heading_rule, "STRING"),
    "loose_position": (loose_position_rule, "STRING"),
    "loose_class_code": (loose_class_code_rule, "STRING"),
}


def sql_function_bodies(param: str = "doc") -> dict[str, tuple[str, str]]:
    """SQL expression text and result type of every rule, over ``param``."""
    return {name: (rule(SQL, param), rtype) for name, (rule, rtype) in SQL_FUNCTIONS.items()}


# Posting column -> SQL function suffix that fills it.
POSTING_SQL_FIELDS = {
    "file_name": "file_name", "position": "position", "classcode": "class_code",
    "salary_start": "salary", "salary_end": "salary", "start_date": "start_date", "req": "requirements",
    "benefits": "benefits", "duties": "duties", "selection": "selection",
    "experience_length": "experience", "education_length": "education",
    "application_location": "location",
}
POSTING_SQL_TYPE = ("STRUCT<file_name: STRING, position: STRING, classcode: STRING, salary_start: DOUBLE, "
                    "salary_end: DOUBLE, start_date: DATE, req: STRING, benefits: STRING, duties: STRING, "
                    "selection: STRING, experience_length: STRING, education_length: STRING, "
                    "application_location: STRING>")


def register_sql_functions(spark: SparkSession, prefix: str = "posting_") -> list[str]:
    """Register every rule as a temporary SQL function ``<prefix><name>(doc)``
    (for example ``posting_position(value)``), plus ``<prefix>fields(doc)``
    returning the whole posting row as a struct, so SQL users get the same
    extraction (``SELECT p.* FROM (SELECT posting_fields(value) AS p FROM
    texts)``).  Spark
    inlines the bodies, so they run as native expressions.  Returns the
    per-field function names."""
    bodies = sql_function_bodies()
    names = []
    for name, (body, rtype) in bodies.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {prefix}{name}(doc STRING) "
                  f"RETURNS {rtype} RETURN {body}")
        names.append(prefix + name)
    parts = []
    for column, name in POSTING_SQL_FIELDS.items():
        value = bodies[name][0]
        parts.append(f"'{column}', ({value}).{column}" if name == "salary" else f"'{column}', {value}")
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {prefix}fields(doc STRING) "
              f"RETURNS {POSTING_SQL_TYPE} RETURN named_struct({', '.join(parts)})")
    return names
