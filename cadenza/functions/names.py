"""Name and title equality.

Catalog names compare the way a case- and accent-insensitive Unicode collation compares them: case and
accents are ignored, canonically equal Unicode forms (composed or decomposed) are equal, and spaces,
including leading and trailing ones, count. Spark's ``UNICODE_CI_AI`` collation gives exactly that for
equality, grouping and join keys, computed JVM-side inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NAME_COLLATION = "UNICODE_CI_AI"


def name_key(col: Column | str) -> Column:
    """Grouping/join key under which equal names collide."""
    c = F.col(col) if isinstance(col, str) else col
    return F.collate(c, NAME_COLLATION)


def plain(col: Column) -> Column:
    """Back to an ordinary binary-collated string (for output and exact comparisons)."""
    return F.collate(col, "UTF8_BINARY")
