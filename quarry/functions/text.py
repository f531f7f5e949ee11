"""Text expressions: space tokens, body hashtags and character bigrams.

All of them are built-in Spark expressions, so they run inside the JVM next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions._cols import as_col


def split_tokens(col: str | Column) -> Column:
    """Tokens of a line split at every single space, as a line-oriented word counter splits.

    Trailing empty tokens are dropped, so ``"a b  "`` gives ``[a, b]``; an empty line gives
    one empty token and a line of only spaces gives none. Inner and leading empty tokens
    stay (``" a"`` gives ``["", a]``). Tabs and other white space are ordinary characters.
    """
    c = as_col(col)
    trimmed = F.rtrim(c)  # strips trailing U+0020 only
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " "))
    )


def body_hashtags(col: str | Column) -> Column:
    """Array of the hashtags written in a body: non-empty space tokens that start with ``#``.

    Tags are kept unchanged, so ``#a``, ``#a,`` and ``#A`` differ and a lone ``#`` counts.
    """
    return F.filter(F.split(as_col(col), " "), lambda t: t.startswith("#"))


def char_bigrams(col: str | Column) -> Column:
    """Overlapping two-code-point grams of a text, spaces and punctuation included.

    A one-code-point text gives one gram equal to itself and an empty text gives none.
    Splitting on the empty pattern yields code points, so emoji stay whole.
    """
    text = as_col(col)
    chars = F.split(text, "")
    n = F.size(chars)
    pairs = F.zip_with(
        F.slice(chars, 1, n - 1),
        F.slice(chars, 2, n - 1),
        lambda a, b: F.concat(a, b),
    )
    return (
        F.when(F.length(text) == 0, F.array().cast("array<string>"))
        .when(n == 1, chars)
        .otherwise(pairs)
    )
