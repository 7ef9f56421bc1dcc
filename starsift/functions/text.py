"""Split review text into tokens, sentences and n-grams. Lowercasing is the only normalisation applied."""

from collections.abc import Callable
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words that negate the next token in the same sentence.
NEGATORS = ("not", "no", "never")
SENTENCE_TERMINATORS = ".!?\n"

_TOKEN_PATTERN = r"\p{L}+"
_SENTENCE_PATTERN = f"[^{SENTENCE_TERMINATORS}]+"


def is_blank(text: Column) -> Column:
    """Return whether the text is null, empty or only ASCII whitespace."""
    return text.isNull() | ~text.rlike(r"\S")


def tokens(text: Column) -> Column:
    """Lowercase the text and extract each run of consecutive Unicode letters as a token."""
    return F.regexp_extract_all(F.lower(text), F.lit(_TOKEN_PATTERN), 0)


def tokenize_string(text: str) -> list[str]:
    """Tokenise a Python string, such as a topic parameter, using the same rules as :func:`tokens`."""
    return [
        "".join(chars)
        for is_letter, chars in groupby(text.lower(), str.isalpha)
        if is_letter
    ]


def sentences(text: Column) -> Column:
    """Return one token array per sentence. Sentences end at ``.``, ``!``, ``?`` and line feeds."""
    sentence_texts = F.regexp_extract_all(F.lower(text), F.lit(_SENTENCE_PATTERN), 0)
    return F.transform(
        sentence_texts,
        lambda sentence: F.regexp_extract_all(sentence, F.lit(_TOKEN_PATTERN), 0),
    )


def tokenize_with_terminators(text: Column) -> Column:
    """Tokenise the text, keeping sentence terminators as separate tokens."""
    return F.regexp_extract_all(
        F.lower(text), F.lit(f"{_TOKEN_PATTERN}|[{SENTENCE_TERMINATORS}]"), 0
    )


def is_negated(token_array: Column, index: Column) -> Column:
    """Return whether the token at ``index`` follows a negation word, or null for the first token."""
    return F.get(token_array, index - 1).isin(*NEGATORS)


def map_with_negation(
    sentence: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(token, is_negated)`` to each token of a sentence."""
    return F.transform(
        sentence, lambda token, index: func(token, is_negated(sentence, index))
    )


def ngram_at(token_array: Column, index: Column, length: int) -> Column:
    """Return the space-separated n-gram of ``length`` tokens starting at ``index``, or null if too few remain."""
    parts = [
        part
        for offset in range(length)
        for part in (F.lit(" "), F.get(token_array, index + offset))
    ]
    return F.concat(*parts[1:])
