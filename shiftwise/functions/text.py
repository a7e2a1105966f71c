"""Text helpers: HTML-style escaping of submitted names and descriptions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that form input escapes as &#N; besides the control characters below U+0020.
_SPECIAL = "&\"'<>"
_NEEDS_ESCAPE = "[&\"'<>\\x00-\\x1f]"


def escape_special(col: Column) -> Column:
    """Replace &, ", ', <, > and characters below U+0020 by ``&#N;`` with the decimal code.

    Text without such characters is passed through untouched; the per-character
    rewrite only runs on the rows that need it.
    """
    chars = F.split(col, "")
    rewritten = F.array_join(
        F.transform(
            chars,
            lambda c: F.when(
                (F.ascii(c) < 32) | c.isin(*_SPECIAL),
                F.concat(F.lit("&#"), F.ascii(c).cast("string"), F.lit(";")),
            ).otherwise(c),
        ),
        "",
    )
    return F.when(col.rlike(_NEEDS_ESCAPE), rewritten).otherwise(col)
