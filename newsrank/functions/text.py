"""Text matching on columns.

All matching stays inside the JVM: ``lower`` / ``replace`` / ``length`` for
literal counts and ``regexp_count`` / ``regexp_replace`` / ``regexp_substr``
with Java regular expressions for the rest, so every function here runs in
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsrank import config

# A word character: a Unicode letter, a Unicode digit or an underscore.
WORD_CHAR = r"[\p{L}\p{N}_]"
NOT_AFTER_WORD = rf"(?<!{WORD_CHAR})"
NOT_BEFORE_WORD = rf"(?!{WORD_CHAR})"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quote_regex(text: str) -> str:
    """Quote ``text`` so a Java regex matches it literally."""
    return r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E"


def normalize_company_name(name, legal_forms: Sequence[str] = config.LEGAL_FORMS) -> Column:
    """Lower-case a company name and delete legal-form words.

    Every whitespace character directly followed by one of ``legal_forms``
    that is not itself followed by a word character is removed together with
    that word. Nothing else changes: no trimming, ``s.a.`` and ``sas`` stay.
    A null name stays null.
    """
    forms = "|".join(quote_regex(f) for f in sorted(legal_forms, key=len, reverse=True))
    pattern = rf"(?U)\s(?:{forms}){NOT_BEFORE_WORD}"
    return F.regexp_replace(F.lower(_col(name)), F.lit(pattern), F.lit(""))


def literal_count(text, term, lowered: bool = False) -> Column:
    """Non-overlapping, case-insensitive occurrences of ``term`` in ``text``.

    The term is a literal substring (no word boundaries, no metacharacters).
    Both sides are lower-cased and the count is the bytes that removing every
    occurrence takes away, divided by the term's bytes: no regex is compiled
    per row, and unlike characters, bytes need no pass over the text to count. A null or empty term, or a null text, counts 0.
    Pass ``lowered=True`` when both columns are already lower-cased.
    """
    t = _col(text) if lowered else F.lower(_col(text))
    w = _col(term) if lowered else F.lower(_col(term))
    removed = F.octet_length(t) - F.octet_length(F.replace(t, w, F.lit("")))
    hits = F.try_divide(removed, F.octet_length(w)).cast("int")
    return F.when(w.isNull() | (F.length(w) == 0) | t.isNull(), F.lit(0)).otherwise(hits)


def term_alternation(
    terms: Iterable[str],
    plural_endings: Sequence[str] | None = config.PLURAL_ENDINGS,
    ignore_case: bool = True,
) -> str:
    """One whole-word Java regex for a list of terms.

    Terms are literal and keep their order, so at each position the earliest
    term that yields a whole-word match wins and matches never overlap. Each
    term may be followed by one of ``plural_endings``. Whole word means no
    letter, digit or underscore directly before or after the match. With
    ``ignore_case=False`` the pattern is for text and terms that are both
    already lower-cased, which is faster than Unicode case folding.
    """
    alternatives = "|".join(quote_regex(t) for t in terms if t)
    if not alternatives:
        # Matches nothing: a topic without terms counts 0 everywhere.
        return r"(?!)"
    endings = ""
    if plural_endings:
        endings = "(?:" + "|".join(quote_regex(e) for e in plural_endings) + ")?"
    flags = "(?iu)" if ignore_case else ""
    return rf"{flags}{NOT_AFTER_WORD}(?:{alternatives}){endings}{NOT_BEFORE_WORD}"


def regex_count(text, pattern: str) -> Column:
    """Non-overlapping matches of a constant Java regex; 0 for null text."""
    return F.coalesce(F.regexp_count(_col(text), F.lit(pattern)), F.lit(0))


# Source of an article: scheme, '://', and everything up to the next '/'.
SOURCE_PATTERN = r"(?is)https?://.+?/"


def url_source(url) -> Column:
    """The first ``http(s)://host/`` prefix found in a URL, scheme and case
    kept; null when the URL is null or has no '/' after the host."""
    found = F.regexp_substr(_col(url), F.lit(SOURCE_PATTERN))
    return F.when(found != "", found)
