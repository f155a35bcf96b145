"""DuckDB expressions that state the text rules, used as reference SQL in tests.

DuckDB's regular expressions are RE2, whose ``\\s`` lacks the vertical tab,
so whitespace is spelled out as the six characters Java's ``\\s`` matches.
"""

WS = r"[ \t\n\x0B\f\r]"
NON_WS = r"[^ \t\n\x0B\f\r]"


def sql_mentions(x: str) -> str:
    return f"regexp_replace({x}, '@{NON_WS}+', ' ', 'g')"


def sql_urls(x: str) -> str:
    return f"regexp_replace({x}, 'https?://{NON_WS}+', ' ', 'g')"


def sql_punctuation(x: str) -> str:
    return f"regexp_replace({x}, '[^a-zA-Z0-9]', ' ', 'g')"


def sql_digits(x: str) -> str:
    return f"regexp_replace({x}, '\\b[0-9]+\\b', ' ', 'g')"


def sql_small_words(x: str) -> str:
    return f"regexp_replace({x}, '\\b[a-zA-Z0-9]{{1,2}}\\b', ' ', 'g')"


def sql_white_space(x: str) -> str:
    return f"regexp_replace({x}, '{WS}+', ' ', 'g')"


def sql_clean(x: str) -> str:
    """Lower-case, the six rules in order, then trailing spaces removed."""
    chain = sql_white_space(sql_small_words(sql_digits(sql_punctuation(sql_urls(sql_mentions(f"lower({x})"))))))
    return f"rtrim({chain}, ' ')"


def sql_split_words(x: str) -> str:
    """The JVM's split at single spaces: trailing empty pieces dropped."""
    return (f"(CASE WHEN {x} IS NULL THEN NULL WHEN rtrim({x}, ' ') = '' AND {x} <> '' "
            f"THEN []::VARCHAR[] ELSE string_split(rtrim({x}, ' '), ' ') END)")


def sql_tokens(x: str) -> str:
    """Lower-case and split at every whitespace character, trailing empties dropped."""
    body = f"regexp_replace(lower({x}), '{WS}+$', '')"
    return (f"(CASE WHEN {x} IS NULL THEN NULL WHEN {body} = '' AND {x} <> '' THEN []::VARCHAR[] "
            f"ELSE regexp_split_to_array({body}, '{WS}') END)")
