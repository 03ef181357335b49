"""Column expressions for words and n-grams. Null text is treated as empty."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """Split text on ASCII whitespace, without normalizing the words."""
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D]", " ")
    return F.array_remove(F.split(spaced, " "), "")


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def normalized_words(text: Column) -> Column:
    """Extract lowercase alphanumeric words, so that punctuation and case are ignored."""
    lowercased = F.lower(F.coalesce(text, F.lit("")))
    return F.regexp_extract_all(lowercased, F.lit(r"[\p{L}\p{N}\p{M}]+"), 0)


def word_ngrams(tokens: Column, n: int) -> Column:
    """Return all n-grams in order, as structs with fields ``w0``, ``w1`` and so on.

    ``tokens`` is evaluated several times, so it should be a plain column or a bound value.
    """
    num_ngrams = F.greatest(F.size(tokens) - (n - 1), F.lit(0))
    zipped = F.arrays_zip(*(F.slice(tokens, i + 1, num_ngrams) for i in range(n)))
    fields = ", ".join(f"{name}: string" for name in ngram_fields(n))
    return zipped.cast(f"array<struct<{fields}>>")


def ngram_fields(n: int) -> list[str]:
    return [f"w{i}" for i in range(n)]


def shingles(tokens: Column, n: int) -> Column:
    """Return all n-grams in order, joined by spaces. ``tokens`` is evaluated many times."""
    first_tokens = F.slice(tokens, 1, F.greatest(F.size(tokens) - (n - 1), F.lit(0)))
    return F.transform(
        first_tokens,
        lambda token, i: F.concat_ws(
            " ", token, *(tokens[i + offset] for offset in range(1, n))
        ),
    )
