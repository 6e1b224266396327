"""Normalisation, tokenisation and fuzzy matching of club names."""

import unicodedata

from touchline.functions.sql import quote

# Stop words: abbreviations for "football club", "sports club" and similar, which sources include inconsistently.
CLUB_MARKERS = ("ac", "afc", "cf", "fc", "fk", "sc", "sv", "αο", "фк")

# Tokens that distinguish a club's reserve, youth and women's squads from its first team.
SQUAD_MARKER_PATTERN = "^(ii|iii|iv|b|c|u[0-9]{2}|reserves?|youth|women|ladies)$"

# Minimum token length for typo matching (shorter words often differ by just one letter), and maximum
# abbreviation length.
SHORTEST_MISTYPED, LONGEST_ABBREVIATION = 5, 4

# Maps lower-case Latin, Greek and Cyrillic letters with diacritics to their base letters.
_BASE_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, (*range(0x00C0, 0x0530), *range(0x1E00, 0x1F00)))
    if letter.islower() and len(unicodedata.normalize("NFD", letter)) > 1
}


def normalise_name(name: str) -> str:
    """Lower-case a name, strip diacritics, dots and apostrophes, and collapse separators to single spaces."""
    unaccented = f"translate(lower({name}), {quote(''.join(_BASE_LETTERS))}, {quote(''.join(_BASE_LETTERS.values()))})"
    strip_pattern = quote(r"[\p{M}.'’]")
    separator_pattern = quote(r"[^\p{L}\p{N}]+")
    return f"trim(regexp_replace(regexp_replace({unaccented}, {strip_pattern}, ''), {separator_pattern}, ' '))"


def tokenise_name(name: str) -> str:
    """Split a name into distinct normalised tokens, preserving order and dropping club markers and years."""
    tokens = (
        f"array_except(split({normalise_name(name)}, ' '), array{('', *CLUB_MARKERS)})"
    )
    return f"filter({tokens}, part -> part NOT RLIKE '^(18|19|20)[0-9][0-9]$')"


def extract_squad_markers(tokens: str) -> str:
    """Return the sorted tokens that identify a reserve, youth or women's squad."""
    return f"sort_array(filter({tokens}, part -> part RLIKE {quote(SQUAD_MARKER_PATTERN)}))"


def spelling_variants(token: str) -> str:
    """Return the token plus its single-character deletions if it is long enough and contains no digits."""
    deletions = f"transform(sequence(1, length({token})), cut -> overlay({token} PLACING '' FROM cut FOR 1))"
    allows_typos = (
        f"length({token}) >= {SHORTEST_MISTYPED} AND {token} NOT RLIKE '[0-9]'"
    )
    return f"array_union(array({token}), IF({allows_typos}, {deletions}, array()))"


def is_fuzzy_match(left: str, right: str) -> str:
    """Check whether two tokens share a spelling variant, allowing one inserted, deleted, replaced or moved letter."""
    return f"arrays_overlap({spelling_variants(left)}, {spelling_variants(right)})"


def is_abbreviated(tokens: str, index: str, other_tokens: str) -> str:
    """Check whether the token at a zero-based index matches `other_tokens` by abbreviation, in either direction.

    An abbreviation is either a word's first letter plus some later ones, such as Utd, or the initials of two words.
    """
    token = f"{tokens}[{index}]"

    def abbreviates(short: str, long: str) -> str:
        is_short = f"length({short}) BETWEEN 2 AND least({LONGEST_ABBREVIATION}, length({long}) - 2)"
        return f"{is_short} AND {long} LIKE array_join(split({short}, ''), '%') || '%'"

    def get_initials(token_array: str, start: str) -> str:
        return f"left(get({token_array}, {start}), 1) || left(get({token_array}, {start} + 1), 1)"

    conditions = (
        abbreviates(token, f"{other_tokens}[n]"),
        abbreviates(f"{other_tokens}[n]", token),
        f"{token} <=> {get_initials(other_tokens, 'n')}",
        f"{other_tokens}[n] <=> {get_initials(tokens, index)}",
        f"{other_tokens}[n] <=> {get_initials(tokens, f'{index} - 1')}",
    )
    return f"({token} NOT RLIKE '[0-9]' AND exists(sequence(0, size({other_tokens}) - 1), n -> {' OR '.join(conditions)}))"
