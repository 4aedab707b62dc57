"""Text cleaning functions. All of them preserve nulls."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, regexp_replace, replace, translate, trim


def normalize(text: Column | str) -> Column:
    """Trim leading and trailing spaces (U+0020 only) and apply Unicode lowercasing."""
    return lower(trim(text))


def remove_chars(text: Column | str, chars: str) -> Column:
    """Remove every occurrence of each character in ``chars``, keeping surrounding spaces."""
    return translate(text, chars, "")


def hyphens_to_spaces(text: Column | str) -> Column:
    return replace(text, lit("-"), lit(" "))


def strip_final_word(text: Column | str, word: str) -> Column:
    """Remove one occurrence of ``word`` and its preceding whitespace from the end of the text."""
    # The lookbehind keeps matching linear-time on long runs of whitespace.
    return regexp_replace(text, rf"(?<!\s)\s++{re.escape(word)}\z", "")
