"""Invoice date reading and week labels.

Invoice dates arrive as text in several layouts.  The project's rule tries six
layouts in a fixed order and keeps the first that reads the whole text as a real
calendar date, so day-first wins whenever both readings are valid
('03/04/2022' is 3 April) and month-first applies only when the second field
cannot be a month.

Each layout is guarded by a regular expression before the date parser runs.
The guard enforces the exact shape (one or two digit day and month, four digit
year, no surrounding spaces or time of day) that the parser alone would relax,
and it skips the parser for texts that cannot match, which is most of the cost
on mixed columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six accepted invoice date layouts, in the order they are tried:
# (Spark datetime pattern, regular expression the whole text must match).
DATE_LAYOUTS = (
    ("d MMMM yyyy", r"^[0-9]{1,2} [A-Za-z]+ [0-9]{4}$"),
    ("yyyy-M-d", r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"),
    ("d/M/yyyy", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"),
    ("M/d/yyyy", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"),
    ("d-M-yyyy", r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"),
    ("M-d-yyyy", r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"),
)

# The single layout the SQL summary's weekly chart reads.
SUMMARY_DATE_LAYOUT = "d-M-yyyy"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def read_layout(text: Column | str, pattern: str, shape: str) -> Column:
    """Date of ``text`` under one layout, null unless the whole text fits it."""
    text = _as_col(text)
    return F.when(text.rlike(shape), F.try_to_date(text, pattern))


def parse_date_multi(text: Column | str, layouts=DATE_LAYOUTS) -> Column:
    """First layout that reads ``text`` as a real date; null when none does."""
    return F.coalesce(*[read_layout(text, p, s) for p, s in layouts])


def date_layout_index(text: Column | str, layouts=DATE_LAYOUTS) -> Column:
    """Zero-based index of the layout that wins for ``text``; null when none."""
    return F.coalesce(*[
        F.when(read_layout(text, p, s).isNotNull(), F.lit(i)) for i, (p, s) in enumerate(layouts)
    ]).cast("int")


def layout_shape(pattern: str) -> str:
    """Regular expression for a numeric layout such as 'd-M-yyyy'."""
    parts = {"d": "[0-9]{1,2}", "M": "[0-9]{1,2}", "yyyy": "[0-9]{4}"}
    out, token = "", ""
    for ch in pattern:
        if ch.isalpha():
            token += ch
            continue
        if token:
            out += parts[token]
            token = ""
        out += "\\" + ch if ch in "./-" else ch
    if token:
        out += parts[token]
    return f"^{out}$"


def parse_date_strict(text: Column | str, pattern: str = SUMMARY_DATE_LAYOUT) -> Column:
    """Date of ``text`` read in one numeric layout only; anything else is null."""
    return read_layout(text, pattern, layout_shape(pattern))


def week_ending(date: Column | str) -> Column:
    """Sunday that ends the Monday-to-Sunday week of ``date`` (a Sunday labels itself)."""
    return F.next_day(F.date_sub(_as_col(date), 1), "Sun")
