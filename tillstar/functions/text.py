"""String normalisation. Trimming removes leading and trailing spaces only; tabs and line breaks are preserved."""

from __future__ import annotations

from tillstar.functions.casts import literal

# Word delimiters other than the space: ASCII whitespace and all ASCII punctuation except the apostrophe.
WORD_DELIMITER_PATTERN = r"[\t-\r\p{Punct}&&[^']]"
TITLE_CASE_PATTERN = r"\A[A-Z][a-z]*+(?:[ -][A-Z][a-z]*+)?\z"


def trimmed(text: str) -> str:
    """Trim only, for free text and ids."""
    return f"trim({text})"


def upper_case(text: str) -> str:
    """Trim and upper-case, for codes."""
    return f"upper(trim({text}))"


def lower_case(text: str) -> str:
    """Trim and lower-case, for addresses and tags."""
    return f"lower(trim({text}))"


def title_case(text: str) -> str:
    """Trim and capitalise each word: ``" mary-JANE o'neil"`` becomes ``"Mary-Jane O'neil"``.

    ``initcap`` splits words on spaces only, so a temporary space is inserted after the other delimiters.
    Unlike mapping over an array of words, this stays within whole-stage codegen. Most names are already
    in title case and take a fast path after one cheap regex check.
    """
    spaced = (
        f"regexp_replace(trim({text}), {literal(f'({WORD_DELIMITER_PATTERN})')}, '$1 ')"
    )
    title_cased = f"regexp_replace(initcap({spaced}), {literal(f'({WORD_DELIMITER_PATTERN}) ')}, '$1')"
    return f"coalesce(CASE WHEN regexp_like({text}, {literal(TITLE_CASE_PATTERN)}) THEN {text} END, {title_cased})"


def row_hash(*columns: str) -> str:
    """Compute the MD5 of the columns as strings joined by ``|``. Nulls become empty strings to preserve positions."""
    parts = ", ".join(f"coalesce(string({name}), '')" for name in columns)
    return f"md5(concat_ws('|', {parts}))"
