"""Text cleaning expressions: accent folding, name normalisation, column names."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _build_fold_table() -> tuple[str, str, dict[str, str]]:
    """Accent folding derived from Unicode decomposition (NFKD).

    Every Latin letter from U+00C0 to U+024F whose compatibility decomposition
    starts with ASCII letters maps to those letters. Letters folding to one
    character go to ``translate``; the few folding to two (``Ĳ``) are replaced.
    """
    src, dst, multi = [], [], {}
    for code in range(0x00C0, 0x0250):
        ch = chr(code)
        folded = unicodedata.normalize("NFKD", ch).encode("ascii", "ignore").decode("ascii")
        if not folded or folded == ch or not folded.isalpha():
            continue
        if len(folded) == 1:
            src.append(ch)
            dst.append(folded)
        else:
            multi[ch] = folded
    return "".join(src), "".join(dst), multi


_FOLD_SRC, _FOLD_DST, _FOLD_MULTI = _build_fold_table()


def fold_accents(col: Column | str) -> Column:
    """Remove diacritics from Latin letters (``é`` -> ``e``, ``Ç`` -> ``C``)."""
    out = F.translate(F.col(col) if isinstance(col, str) else col, _FOLD_SRC, _FOLD_DST)
    for ch, rep in _FOLD_MULTI.items():
        out = F.replace(out, F.lit(ch), F.lit(rep))
    return out


def normalize_name(col: Column | str, trim: bool = False) -> Column:
    """Place-name matching key: accents removed, upper case, ``-`` and apostrophes to spaces."""
    out = F.upper(F.translate(fold_accents(col), "-'’", "   "))
    return F.trim(out) if trim else out


def sanitize_name(col: Column | str, max_len: int = 63) -> Column:
    """Column-name cleaning applied to a header cell.

    Folds to ASCII, turns spaces into ``_``, removes other non-word characters,
    trims ``_``, prefixes ``col_`` unless the name starts with a letter,
    lowercases and keeps the first ``max_len`` characters. An empty result is
    returned as ``''`` so callers can drop the column.
    """
    # one chain with no branch, so the cleaning appears once in the plan;
    # removing every non-word character also removes what folding left non-ASCII
    c = F.translate(fold_accents(col), " ¹²³", "_123")
    c = F.regexp_replace(c, r"[^A-Za-z0-9_]", "")
    c = F.regexp_replace(c, r"^_+|_+$", "")
    c = F.regexp_replace(c, r"^(?=[^A-Za-z])", "col_")
    return F.substring(F.lower(c), 1, max_len)


def composite_key(cols: list[Column | str], sep: str = ",") -> Column:
    """Readable id joining parts with ``sep``; a NULL part is written as ''."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in cols]
    return F.concat_ws(sep, *parts)
