"""Normalize and tokenize free-text descriptions. No function truncates its input."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words that do not help distinguish visit reasons.
_STOP_WORDS = ["an", "and", "for", "of", "or", "the"]

# Words that make token order significant: a transfer "from ward to ICU" differs from one "from ICU to ward".
_ORDER_SENSITIVE_WORDS = [
    "after",
    "before",
    "from",
    "into",
    "no",
    "not",
    "to",
    "with",
    "without",
]

# Maps accented Latin letters to their unaccented base letters.
_ACCENT_FOLDING_MAP = {
    letter: plain
    for letter in map(chr, range(0xE0, 0x180))
    if (plain := unicodedata.normalize("NFD", letter)[0]) != letter
}


def normalize_whitespace(description: Column | str = "description") -> Column:
    """Collapse each run of whitespace to a single space and trim the result."""
    return F.trim(F.regexp_replace(description, r"[\s\h]+", " "))


def split_segments(description: Column | str = "description") -> Column:
    """Normalize whitespace, then split before each semicolon and each dash surrounded by spaces."""
    return F.split(normalize_whitespace(description), "(?=;| [-–—] )")


def extract_keywords(description: Column | str = "description") -> Column:
    """Tokenize the description into lowercase words, removing accents, punctuation and stop words."""
    unaccented = F.translate(
        F.lower(description),
        "".join(_ACCENT_FOLDING_MAP),
        "".join(_ACCENT_FOLDING_MAP.values()),
    )
    tokens = F.regexp_extract_all(
        F.regexp_replace(unaccented, r"\p{M}", ""), F.lit(r"[\p{L}\p{N}]+"), 0
    )
    return F.filter(tokens, lambda token: ~token.isin(_STOP_WORDS))


def word_key(keywords: Column) -> Column:
    """Build a matching key from `extract_keywords` output, deduplicated and sorted unless word order matters."""
    is_order_sensitive = F.arrays_overlap(keywords, F.lit(_ORDER_SENSITIVE_WORDS))
    return F.array_join(
        F.when(is_order_sensitive, keywords).otherwise(
            F.sort_array(F.array_distinct(keywords))
        ),
        " ",
    )


def segment_keys(description: Column | str = "description") -> Column:
    """Return the `word_key` of each segment from `split_segments`; a segment with no keywords gets an empty key."""
    segment_keywords = F.transform(
        split_segments(description), lambda segment: extract_keywords(segment)
    )
    return F.transform(segment_keywords, lambda keywords: word_key(keywords))
