"""Text expressions: trimming, null tokens and workbook text cleaning."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.strip() removes: the white-space set of the
# Unicode database (str.isspace), built from the rule rather than listed.
WHITESPACE = "".join(chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace())

# Texts that CSV extracts and workbooks use for a missing value.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove all leading and trailing white space (tabs, newlines, no-break
    spaces, ...), as Python's ``str.strip`` does. NULL stays NULL."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def rstrip_blanks(c: Column | str) -> Column:
    """Remove trailing blanks only. Fixed-width character columns compare
    equal regardless of trailing blanks, so codes are normalised with this."""
    return F.rtrim(_col(c))


def compared_by(c: Column | str, collation: str | None) -> Column:
    """The text as a Spark collation compares it, such as ``UTF8_LCASE_RTRIM``,
    for which case and trailing blanks don't count. None compares bytes."""
    return _col(c) if collation is None else F.collate(_col(c), collation)


def nullify_tokens(c: Column | str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Map the exact missing-value tokens to NULL; other text is kept as is."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


def clean_workbook_text(c: Column | str) -> Column:
    """Workbook text cleaning, in this order: each line feed becomes carriage
    return + line feed, the ``_x000D_`` escape is removed, then every double
    quote. Not idempotent: an existing CR LF gains a second CR."""
    c = _col(c)
    c = F.replace(c, F.lit("\n"), F.lit("\r\n"))
    c = F.replace(c, F.lit("_x000D_"), F.lit(""))
    return F.replace(c, F.lit('"'), F.lit(""))


def underscored(c: Column | str) -> Column:
    """Column-name normalisation: every space becomes an underscore."""
    return F.replace(_col(c), F.lit(" "), F.lit("_"))
