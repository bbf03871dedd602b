"""Cleaning, word counting and tokenization for review text. All functions propagate nulls."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed during cleaning: all ASCII punctuation except the backtick.
PUNCTUATION = string.punctuation.replace("`", "")


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.when(text != "", text)


def has_non_ascii(text: Column) -> Column:
    """Return whether the text contains a multi-byte character (above U+007F)."""
    return F.octet_length(text) > F.length(text)


def strip_non_ascii(text: Column) -> Column:
    """Remove all characters above U+007F, such as emoji and accented letters.

    Empty input returns null, while input with only non-ASCII characters returns an empty string.
    """
    stripped = F.regexp_replace(text, r"\P{ASCII}", "")
    return F.when(has_non_ascii(text), stripped).otherwise(empty_to_null(text))


def strip_punctuation(text: Column) -> Column:
    """Remove punctuation without inserting a space, so ``so-so`` becomes ``soso``."""
    return F.translate(text, PUNCTUATION, "")


def clean_text(text: Column) -> Column:
    """Remove non-ASCII characters and punctuation, and lowercase the result."""
    ascii_text = strip_non_ascii(text)
    return F.translate(
        ascii_text, string.ascii_uppercase + PUNCTUATION, string.ascii_lowercase
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column) -> Column:
    """Count words as spaces plus one. Empty text counts as 1 and newlines are not delimiters."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "))) + 1


def tokenize(text: Column, pattern: str = r"\w+") -> Column:
    """Lowercase the text and return all matches of the pattern, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(pattern), 0)


def clean_tokens(text: Column) -> Column:
    """Compute ``tokenize(clean_text(text))`` without the cost of a regex match per token.

    After cleaning, the only delimiters are spaces, backticks and control characters, so the
    latter two are replaced with spaces and the text is split on spaces.
    """
    printable = F.regexp_replace(strip_non_ascii(text), r"\p{Cntrl}", " ")
    normalized = F.translate(
        F.when(text.rlike(r"\P{Print}"), printable).otherwise(empty_to_null(text)),
        f"{string.ascii_uppercase}`{PUNCTUATION}",
        f"{string.ascii_lowercase} ",
    )
    return F.array_remove(F.split(normalized, " "), "")
