"""String column functions: missing tokens, Unicode trimming, accent folding, city canonicalisation.

Everything here builds JVM-side ``Column`` expressions, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that a listings export writes for a missing value; a cell equal to one of
# these (exactly, case and spaces included) is null. These are pandas' default
# NA markers, which is how exports are read.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# White space trimmed from labels: every character Python's str.isspace accepts
# (the Unicode White_Space property plus the ASCII separators 0x1C-0x1F).
WHITE_SPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())


def null_missing(c: Column | str, tokens: list[str] | None = None) -> Column:
    """Null a cell that equals one of the missing tokens; keep any other text byte for byte."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isin(tokens if tokens is not None else MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def strip_unicode(c: Column | str) -> Column:
    """Trim Unicode white space (no-break space included) at both ends; inner spaces stay."""
    c = F.col(c) if isinstance(c, str) else c
    return F.btrim(c, F.lit(WHITE_SPACE))


def normalize_label(c: Column | str) -> Column:
    """Lower-case and trim a label."""
    c = F.col(c) if isinstance(c, str) else c
    return strip_unicode(F.lower(c))


@lru_cache(maxsize=1)
def _fold_table() -> tuple[str, str]:
    """One-to-one accent folds for the Basic Multilingual Plane, built by rule.

    A character is folded when its canonical decomposition (NFD) is one base
    character followed only by combining marks (category Mn); it maps to that
    base. Stray combining marks are removed separately.
    """
    src, dst = [], []
    for cp in range(0x00C0, 0x10000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        decomposed = unicodedata.normalize("NFD", ch)
        if decomposed == ch:
            continue
        base = "".join(x for x in decomposed if unicodedata.category(x) != "Mn")
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


def fold_accents(c: Column | str) -> Column:
    """Decompose canonically and drop combining marks: ``fès`` becomes ``fes``. Null passes through."""
    c = F.col(c) if isinstance(c, str) else c
    src, dst = _fold_table()
    return F.regexp_replace(F.translate(c, src, dst), r"\p{Mn}", "")


# City spellings that are exact aliases of a canonical city, after lower-casing,
# trimming and accent folding.
CITY_ALIASES = {"casa": "casablanca"}
# Any city that still contains this text is that canonical city.
CITY_CONTAINS = {"casa": "casablanca"}


def canonical_city(c: Column | str, aliases: dict | None = None, contains: dict | None = None) -> Column:
    """Canonical city: lower case, trimmed, accents removed, aliases and containment rules applied."""
    aliases = CITY_ALIASES if aliases is None else aliases
    contains = CITY_CONTAINS if contains is None else contains
    v = fold_accents(normalize_label(c))
    out = v
    for alias, target in aliases.items():
        out = F.when(v == F.lit(alias), F.lit(target)).otherwise(out)
    for needle, target in contains.items():
        out = F.when(out.contains(needle), F.lit(target)).otherwise(out)
    return out
