"""Expressions for HTML stripping, tokenization and token normalization."""

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagtide.defaults import SYNONYMS
from tagtide.functions.arrays import bind_once

# Maps a text column to an array of tokens. Can be a native expression or a pandas UDF.
Analyzer = Callable[[Column], Column]

# Matches script and style elements (including their content), comments and tags.
MARKUP_PATTERN = r"(?is)<(?:(script|style)[\s/>].*?</\1\s*>|!--.*?-->|/?[a-z!][^>]*+>)"

# Entities to decode. The ampersand must come last to avoid double decoding.
HTML_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&nbsp;": "\N{NO-BREAK SPACE}",
    "&amp;": "&",
}

# Matches runs of word characters joined by single separators. Possessive quantifiers prevent
# recursion in the regex engine, so long tokens cannot overflow the stack.
TOKEN_PATTERN = r"[\p{L}\p{N}_]++(?:[-.=/][\p{L}\p{N}_]++)*+"

MIN_TOKEN_LENGTH = 4

ERROR_CODE_PATTERN = r"\A0x[0-9a-f]{8}\z"


def strip_html(html: Column) -> Column:
    """Remove markup without inserting a separator, then decode entities."""
    text = F.regexp_replace(html, MARKUP_PATTERN, "")
    for entity, character in HTML_ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text


def tokenize(text: Column) -> Column:
    """Split text into lowercase tokens, keeping error codes, dotted names and paths intact."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def filter_tokens(tokens: Column) -> Column:
    """Drop short tokens, assignments and tokens without a lowercase letter."""

    def is_word(token: Column) -> Column:
        return (
            (F.length(token) >= MIN_TOKEN_LENGTH)
            & ~token.contains("=")
            & token.rlike(r"\p{Ll}")
        )

    return F.filter(tokens, is_word)


def canonicalize_tokens(tokens: Column, synonyms: Mapping[str, str]) -> Column:
    """Replace tokens that exactly match a synonym with their canonical form."""
    if not synonyms:
        return tokens
    synonym_map = F.map_from_arrays(
        F.lit(list(synonyms)), F.lit(list(synonyms.values()))
    )
    return F.transform(
        tokens, lambda token: F.coalesce(F.try_element_at(synonym_map, token), token)
    )


def remove_stop_words(tokens: Column, stop_words: Collection[str]) -> Column:
    """Remove stop words, preserving order and duplicates in the remaining tokens."""
    return (
        F.filter(tokens, lambda token: ~token.isin(*stop_words))
        if stop_words
        else tokens
    )


def analyze(
    html: Column,
    *,
    synonyms: Mapping[str, str] = SYNONYMS,
    tokenizer: Analyzer = tokenize
) -> Column:
    """Return filtered, canonicalized tokens from HTML. Null input yields an empty array."""
    tokens = tokenizer(strip_html(F.coalesce(html, F.lit(""))))
    return canonicalize_tokens(filter_tokens(tokens), synonyms)


def extract_error_codes(html: Column) -> Column:
    """Extract error codes from HTML. Most texts contain no hex prefix and skip tokenization."""

    def extract_codes(text: Column) -> Column:
        codes = F.filter(tokenize(text), lambda token: token.rlike(ERROR_CODE_PATTERN))
        return F.when(text.contains("0x") | text.contains("0X"), codes).otherwise(
            F.array()
        )

    return bind_once(strip_html(html), extract_codes)
