"""Text rules shared by the operators, as JVM-side column expressions.

Registry text arrives padded, in mixed case and with accents.  These helpers
express the cleaning rules once, so every operator applies them the same way
and the whole plan stays inside whole-stage code generation.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: Unicode White_Space plus the
# ASCII file/group/record/unit separators.
_WS = r"[\s\x1c-\x1f]"
_STRIP_RE = rf"(?U)^{_WS}+|{_WS}+$"
_RUNS_RE = rf"(?U){_WS}+"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove surrounding white space (all Unicode white space, not just ' ')."""
    return F.regexp_replace(col_(c), _STRIP_RE, "")


def upper_strip(c) -> Column:
    """upper(strip(c)) with NULL read as ''."""
    return F.upper(strip(F.coalesce(col_(c), F.lit(""))))


def norm(c) -> Column:
    """Strip, upper-case and collapse white-space runs to one space; NULL as ''."""
    return F.regexp_replace(upper_strip(c), _RUNS_RE, " ")


def digits(c) -> Column:
    """Only the ASCII digits of c; NULL as ''."""
    return F.regexp_replace(F.coalesce(col_(c), F.lit("")), r"[^0-9]", "")


def nonempty(c) -> Column:
    """True when c is neither NULL nor ''."""
    c = col_(c)
    return c.isNotNull() & (c != F.lit(""))


def empty_to_null(c) -> Column:
    c = col_(c)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def lpad_keep(c, width: int) -> Column:
    """Left-pad with zeros to ``width`` without ever truncating longer text."""
    c = col_(c)
    return F.lpad(c, F.greatest(F.length(c), F.lit(width)), "0")


def cnpj_from_parts(root, branch, check) -> Column:
    """14-digit key from root, branch and check digits (padded 8, 4, 2)."""
    return F.concat(lpad_keep(digits(root), 8), lpad_keep(digits(branch), 4),
                    lpad_keep(digits(check), 2))


def _fold_table() -> tuple[str, str]:
    """Accented Latin letters and the base letter each decomposes to.

    Built from Unicode canonical decomposition over all blocks of precomposed
    Latin letters, so no table is written by hand.
    """
    src, dst = [], []
    for cp in (*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)):
        ch = chr(cp)
        nfd = unicodedata.normalize("NFD", ch)
        base = "".join(x for x in nfd if not unicodedata.combining(x))
        if nfd != ch and len(base) == 1:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_FOLD_SRC, _FOLD_DST = _fold_table()


def drop_accents(c) -> Column:
    """Decompose and drop combining marks (Latin letters)."""
    return F.regexp_replace(F.translate(col_(c), _FOLD_SRC, _FOLD_DST), r"\p{M}", "")


def fold(c) -> Column:
    """Accent-free, stripped, upper-cased text: the city and term key."""
    return F.upper(strip(drop_accents(col_(c))))


def cut_term(c) -> Column:
    """An activity term as typed: cut at the first ' - ' and stripped."""
    return strip(F.substring_index(col_(c), " - ", 1))


def join_nonempty(sep: str, *parts) -> Column:
    """Join the parts that are neither NULL nor '' with ``sep``."""
    return F.concat_ws(sep, *[F.nullif(col_(p), F.lit("")) for p in parts])


def json_string(c) -> Column:
    """c as a JSON string literal (quotes included); NULL becomes null."""
    c = col_(c)
    esc = F.regexp_replace(c, r"\\", r"\\\\")
    esc = F.regexp_replace(esc, '"', r'\\"')
    esc = F.regexp_replace(esc, "\n", r"\\n")
    esc = F.regexp_replace(esc, "\r", r"\\r")
    esc = F.regexp_replace(esc, "\t", r"\\t")
    esc = F.regexp_replace(esc, "\x08", r"\\b")
    esc = F.regexp_replace(esc, "\x0c", r"\\f")
    return F.when(c.isNull(), F.lit("null")).otherwise(F.concat(F.lit('"'), esc, F.lit('"')))


def is_number_text(c) -> Column:
    """Plain decimal number text (no exponent words such as NaN or 1d)."""
    return col_(c).rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")


def clean_field(c) -> Column:
    """Stripped text with '' turned into NULL, as stored in the registry."""
    return empty_to_null(strip(col_(c)))
