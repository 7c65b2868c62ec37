"""Text cleaning expressions shared by every staging step.

All helpers return Catalyst expressions, so they stay inside whole-stage
codegen and push no Python into the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode space separators (general category Zs): space, no-break space,
# ogham space mark, en quad through hair space, narrow no-break space, medium
# mathematical space and ideographic space. Tabs and line breaks are not in
# the category and are kept.
SPACE_SEPARATORS = [0x0020, 0x00A0, 0x1680, 0x2000, 0x2001, 0x2002, 0x2003, 0x2004, 0x2005, 0x2006,
                    0x2007, 0x2008, 0x2009, 0x200A, 0x202F, 0x205F, 0x3000]
_SPACE_CHARS = "".join(chr(c) for c in SPACE_SEPARATORS)
# The same set as a pattern, for engines without a character-set trim.
EDGE_SPACES = r"\A\p{Zs}+|\p{Zs}+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing space separators; a blank value becomes ''.
    A character-set trim, not a regular expression, so it stays cheap."""
    return F.btrim(_col(c), F.lit(_SPACE_CHARS))


def normalize_code(c: Column | str) -> Column:
    """Identifier or code: stripped and upper-cased. NULL stays NULL."""
    return F.upper(strip_spaces(c))


def clean_text(c: Column | str) -> Column:
    """Free text: stripped, case kept."""
    return strip_spaces(c)


def text_with_fallback(c: Column | str, other: Column | str) -> Column:
    """Text that falls back to another column only when it is NULL (an empty
    value stays empty), then stripped."""
    return strip_spaces(F.coalesce(_col(c), _col(other)))


def is_blank(c: Column | str) -> Column:
    """True for '' or an all-space value, NULL for NULL."""
    return strip_spaces(c) == ""


def extend_path(path: Column | str, name: Column | str, sep: str = " > ") -> Column:
    """Append a node name to a hierarchy path. A NULL on either side gives NULL
    (concat, not concat_ws)."""
    return F.concat(_col(path), F.lit(sep), _col(name))


def like_any(c: Column | str, patterns: list[str]) -> Column:
    """True when the value matches any SQL pattern '%p%' (case-sensitive; '_'
    matches any one character). NULL never matches."""
    col = _col(c)
    cond = F.lit(False)
    for p in patterns:
        cond = cond | col.like(f"%{p}%")
    return F.coalesce(cond, F.lit(False))
