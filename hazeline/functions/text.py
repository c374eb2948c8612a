"""Text helpers: Unicode white-space trimming and case folding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters, as a regular-expression class that both
# Java and RE2 accept: tab to carriage return, space, next line, no-break
# space, ogham space, the en quad to hair space range, line and paragraph
# separators, narrow no-break space, medium mathematical space and the
# ideographic space.
WHITE_SPACE_CLASS = (
    r"[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def strip_white_space(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (Spark's trim only removes spaces)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$", "")


def normalise_question(c: Column | str) -> Column:
    """Question text trimmed of Unicode white space and lower-cased."""
    return F.lower(strip_white_space(c))
