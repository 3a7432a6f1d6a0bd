"""Text column functions: punctuation cleaning and splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 11 characters the topic job replaces by spaces: ( ) . | ? , : ; ! > <
PUNCTUATION = "().|?,:;!><"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_punctuation(c: Column | str) -> Column:
    """Replaces each punctuation character by one space; length is unchanged."""
    return F.translate(_col(c), PUNCTUATION, " " * len(PUNCTUATION))


def split_spaces(c: Column | str) -> Column:
    """Cuts at every single space, keeping empty pieces, trailing ones included."""
    return F.split(_col(c), " ", -1)
