"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accent folding for city names, as the shop's own reports apply it: lower-case
# letters only, each character mapped to the one beside it, and '£' (a broken
# character in the export) removed.  Note ç -> s and ô -> i.
CITY_ACCENT_FOLD = {
    "ã": "a", "á": "a", "â": "a",
    "é": "e", "ê": "e",
    "í": "i",
    "õ": "o", "ó": "o",
    "ú": "u",
    "ç": "s",
    "ô": "i",
    "£": "",
}

# The usual Portuguese folding, for callers that want ç -> c and ô -> o.
CONVENTIONAL_ACCENT_FOLD = {**CITY_ACCENT_FOLD, "ç": "c", "ô": "o"}


def fold_accents(c: Column | str, mapping: dict[str, str] | None = None) -> Column:
    """Replace characters by ``mapping`` in one ``translate`` call.

    Characters mapped to the empty string are deleted.  NULL stays NULL.
    """
    mapping = CITY_ACCENT_FOLD if mapping is None else mapping
    kept = [(k, v) for k, v in mapping.items() if v]
    dropped = [k for k, v in mapping.items() if not v]
    source = "".join(k for k, _ in kept) + "".join(dropped)
    target = "".join(v for _, v in kept)
    c = F.col(c) if isinstance(c, str) else c
    return F.translate(c, source, target)


def pad_zip(c: Column | str, width: int = 5) -> Column:
    """Left-pad a zip prefix with zeros to ``width``; longer text is unchanged."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.length(c) < width, F.lpad(c, width, "0")).otherwise(c)
