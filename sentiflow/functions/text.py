"""Text cleaning and splitting as native Column expressions.

Every function takes and returns a ``Column`` and compiles into the JVM plan
(whole-stage code generation, no Python per row), so it runs unchanged on a
table or a streaming DataFrame.  NULL in gives NULL out.

Regular expressions are Java patterns.  In Java ``\\s`` is exactly space, tab,
newline, vertical tab, form feed and carriage return (a no-break space is not
whitespace), and ``\\S`` is any other character.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Cleaning rules by name; every match of a rule is replaced by one space.
CLEANING_RULES: dict[str, str] = {
    "mentions": r"@[^\s]+",
    "punctuation": r"[^a-zA-Z0-9]",
    "digits": r"\b\d+\b",
    "white_space": r"\s+",
    "small_words": r"\b[a-zA-Z0-9]{1,2}\b",
    "urls": r"(https?\://)\S+",
}

# The order in which the full cleaning chain applies the rules, after
# lower-casing.  Mentions go before links, so an e-mail address loses its
# domain and "http://@bob" keeps "http".
CLEANING_ORDER: tuple[str, ...] = (
    "mentions", "urls", "punctuation", "digits", "small_words", "white_space",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lowercase_text(c: Column | str) -> Column:
    """Unicode default lower-casing, independent of the JVM locale."""
    return F.lower(_col(c))


def replace_rule(c: Column | str, rule: str) -> Column:
    """Replace every match of the named rule by one space.

    An unknown rule name changes nothing; a warning is logged once while the
    plan is built.
    """
    pattern = CLEANING_RULES.get(rule)
    if pattern is None:
        log.warning("unknown cleaning rule %r: nothing is removed", rule)
        return _col(c)
    return F.regexp_replace(_col(c), pattern, " ")


def strip_mentions(c: Column | str) -> Column:
    """Blank '@' and the non-whitespace run after it, also inside a word."""
    return replace_rule(c, "mentions")


def strip_urls(c: Column | str) -> Column:
    """Blank http:// and https:// links; bare www links stay."""
    return replace_rule(c, "urls")


def strip_punctuation(c: Column | str) -> Column:
    """Blank every character that is not an ASCII letter or digit."""
    return replace_rule(c, "punctuation")


def strip_numbers(c: Column | str) -> Column:
    """Blank all-digit words; mixed words such as 30mins stay."""
    return replace_rule(c, "digits")


def strip_short_words(c: Column | str) -> Column:
    """Blank words of one or two letters or digits."""
    return replace_rule(c, "small_words")


def collapse_whitespace(c: Column | str) -> Column:
    """Turn each whitespace run into one space, without trimming."""
    return replace_rule(c, "white_space")


def apply_cleaning_rules(c: Column | str, rules: Iterable[str]) -> Column:
    """Apply the named rules in the given order (no lower-casing)."""
    out = _col(c)
    for rule in rules:
        out = replace_rule(out, rule)
    return out


def split_words(c: Column | str) -> Column:
    """Split at every single space the way the JVM's ``split(" ")`` does.

    Consecutive spaces give empty pieces and a leading space a leading empty
    piece, while trailing empty pieces are dropped: ``""`` gives ``[""]``, a
    string of only spaces gives ``[]`` and ``" a  b "`` gives
    ``["", "a", "", "b"]``.  Tabs and newlines are not separators.
    """
    c = _col(c)
    trimmed = F.rtrim(c)
    return (F.when((trimmed == F.lit("")) & (c != F.lit("")),
                   F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def remove_stopwords(c: Column | str, stop_words: Sequence[str]) -> Column:
    """Drop pieces that equal a stop entry exactly, keeping order and repeats.

    The text is split as by :func:`split_words` and re-joined with single
    spaces.  Entries are compared case-sensitively and as written, so a
    two-word entry can never match, while an empty entry removes the empty
    piece that a leading space leaves.  An empty list returns the text with
    trailing spaces removed.
    """
    c = _col(c)
    stops = list(dict.fromkeys(stop_words))
    if not stops:
        return F.rtrim(c)
    kept = F.filter(split_words(c), lambda w: ~w.isin(*stops))
    return F.array_join(kept, " ")


def clean_text(c: Column | str, stop_words: Sequence[str] = ()) -> Column:
    """The full cleaning chain used for training and serving.

    Lower-case, apply the rules of :data:`CLEANING_ORDER`, then remove stop
    words by splitting at single spaces and re-joining.  With the default empty
    stop list the last step only removes trailing spaces, so a text that
    opened with a mention keeps a leading space.  The result holds only a-z,
    0-9 and single spaces, and cleaning is idempotent.
    """
    cleaned = apply_cleaning_rules(lowercase_text(c), CLEANING_ORDER)
    return remove_stopwords(cleaned, stop_words)


def count_code_points(c: Column | str) -> Column:
    """Number of characters, counting one per Unicode code point."""
    return F.char_length(_col(c))


def is_blank_line(c: Column | str) -> Column:
    """True for an empty string or one made only of spaces."""
    return F.rtrim(_col(c)) == F.lit("")


def mentioned_accounts(c: Column | str) -> Column:
    """The distinct accounts a text mentions, lower-cased and without ``@``.

    An ``@`` inside a word, as in a mail address, mentions nobody.
    """
    names = F.regexp_extract_all(_col(c), F.lit(r"(?<![A-Za-z0-9_])@([A-Za-z0-9_]+)"), F.lit(1))
    return F.array_distinct(F.transform(names, F.lower))
