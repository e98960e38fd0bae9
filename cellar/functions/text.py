"""Text helpers: list unwrapping, digit checks and the training-text format.

Training text follows the Vowpal Wabbit style used by the store's consumers. The
bytes are fixed, including every space:

    feature = "| " + name + " " + value + " "
    group   = the group's features joined by " "      (an empty group is "")
    example = label + " " + the example's groups joined by " "

An empty group still contributes its separator. Nothing is escaped or trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unwrap_list(c: ColumnOrName) -> Column:
    """Drop the first and last character of a bracketed list: ``'[7 8]'`` gives ``'7 8'``.

    ``'[]'``, a one-character value and ``''`` give ``''``; null stays null. Lengths count
    Unicode code points.
    """
    col = _col(c)
    return F.when(F.length(col) >= 2, col.substr(F.lit(2), F.length(col) - 2)).when(
        col.isNotNull(), F.lit("")
    )


def is_digits(c: ColumnOrName) -> Column:
    """True when the text is one or more ASCII digits."""
    return F.coalesce(_col(c).rlike("^[0-9]+$"), F.lit(False))


def feature_text(feature: Column) -> Column:
    """One ``struct<name, value>`` feature as ``'| name value '``."""
    return F.concat(F.lit("| "), feature["name"], F.lit(" "), feature["value"], F.lit(" "))


def group_text(features: ColumnOrName) -> Column:
    """A feature group (``array<struct<name, value>>``) as its features joined by one space."""
    return F.array_join(F.transform(_col(features), feature_text), " ")


def example_text(label: ColumnOrName, groups: ColumnOrName) -> Column:
    """An example line: the label, a space, then the group texts joined by one space."""
    rendered = F.transform(F.coalesce(_col(groups), F.array()), group_text)
    return F.concat(_col(label).cast("string"), F.lit(" "), F.array_join(rendered, " "))
