"""Text helpers."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A to Z only. Unicode case folding would merge strings that publishers treat as distinct."""
    # Fast path: for ASCII input, lower gives the same result as translate and is many times faster.
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
