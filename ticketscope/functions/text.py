"""Text helpers that build Spark column expressions (all JVM-side)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode space separators stripped by `space_trim`: U+0020, U+00A0, U+1680,
# U+2000-U+200A, U+202F, U+205F and U+3000.  Tabs and newlines are kept.
SPACE_SEPARATORS = (
    "\u0020\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_trim(c: Column | str) -> Column:
    """Strip leading and trailing Unicode space separators (not tabs)."""
    return F.btrim(_col(c), F.lit(SPACE_SEPARATORS))


def norm(c: Column | str) -> Column:
    """Match key: Unicode default lower case of the space-trimmed text."""
    return F.lower(space_trim(c))


def email_domain(email: Column | str) -> Column:
    """Text after the last '@'; null when there is none."""
    e = _col(email)
    return F.when(F.instr(e, "@") > 0, F.substring_index(e, "@", -1))


def is_staff_email(email: Column | str, domains: Iterable[str]) -> Column:
    """True when the (normalised) email ends in '@' plus one of `domains`.

    Null when the email is null, like SQL LIKE; callers wrap it in coalesce
    where a definite answer is needed.
    """
    e = _col(email)
    cond = None
    for d in domains:
        term = e.endswith("@" + d)
        cond = term if cond is None else (cond | term)
    if cond is None:
        return F.when(e.isNotNull(), F.lit(False))
    return cond


def split_literal(c: Column | str, sep: str) -> Column:
    """Split on a literal separator, keeping empty pieces."""
    import re

    return F.split(_col(c), re.escape(sep), -1)


def tag_list(tags: Column | str) -> Column:
    """Comma-separated tags as an array of space-trimmed pieces, empties kept."""
    return F.transform(split_literal(tags, ","), lambda t: space_trim(t))
