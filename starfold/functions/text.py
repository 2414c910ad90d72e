"""String rules: search patterns, email canonical form and validity, raw star values."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Providers whose mailboxes ignore parts of the local part, as the sign-up check treats them.
GMAIL_DOMAINS = ("gmail.com", "googlemail.com")
PLUS_TAG_DOMAINS = ("outlook.com", "hotmail.com", "live.com", "icloud.com", "me.com")
DASH_TAG_DOMAINS = ("yahoo.com",)

# Local part: 1-64 letters of any script, ASCII digits or . _ % + - ' ; no leading, trailing or
# doubled dot. Domain: two or more dot-separated labels of ASCII letters, digits and inner
# hyphens, the last one at least two letters. One @ only; whitespace never matches. Labels are taken
# possessively: a plain repeated group would need a stack frame for each of them.
EMAIL_PATTERN = (
    r"^(?!\.)(?!.*\.\.)[\p{L}0-9._%+'\-]{1,64}(?<!\.)@"
    r"(?:[A-Za-z0-9](?:[A-Za-z0-9\-]*[A-Za-z0-9])?\.)++[A-Za-z]{2,}\z"
)

# A star value as sent: optional sign, ASCII digits only, valued 1 to 5 (leading zeros allowed).
VALID_STAR_PATTERN = r"^\+?0*[1-5]\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def like_regex(term: str) -> str:
    """Java regex for the search term as a ``%term%`` pattern on lower-cased text.

    ``%`` is any run of characters, ``_`` exactly one, and a backslash makes the next character
    literal (a trailing backslash is itself literal). The term is lower-cased character by
    character, as the matched text is.
    """
    out, i = [], 0
    # Two capitals do not map to one small letter wherever they stand; see ``small_letters``.
    term = "".join({"İ": "i", "Σ": "σ"}.get(ch) or ch.lower() for ch in term)
    while i < len(term):
        ch = term[i]
        if ch == "\\" and i + 1 < len(term):
            out.append(re.escape(term[i + 1]))
            i += 2
            continue
        out.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
        i += 1
    return "(?s).*" + "".join(out) + ".*"


def small_letters(col: Column | str) -> Column:
    """Lower case character by character, so that every character stays one character.

    Lower-casing a whole text turns a capital sigma at a word's end into another letter than
    elsewhere, and a dotted capital I into two characters; both are replaced beforehand.
    """
    return F.lower(F.translate(_c(col), "İΣ", "iσ"))


def matches_term(columns: list[str], term: str | None) -> Column:
    """True when any column matches ``%term%`` case-insensitively; an empty term keeps all."""
    if not term:
        return F.lit(True)
    pattern = "^" + like_regex(term) + r"\z"
    conds = [F.coalesce(small_letters(c).rlike(pattern), F.lit(False)) for c in columns]
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def canonical_email(col: Column | str) -> Column:
    """Lower-case the address, then apply the provider rules on the part after the last @:
    Gmail drops dots and any +tag (googlemail.com becomes gmail.com); Outlook, Hotmail, Live,
    iCloud and Me drop any +tag; Yahoo drops the last -tag. Null stays null."""
    email = F.lower(_c(col))
    has_at = email.contains("@")
    local = F.regexp_extract(email, r"^(.*)@[^@]*$", 1)
    domain = F.substring_index(email, "@", -1)
    no_plus = F.substring_index(local, "+", 1)
    no_dash = F.when(local.contains("-"),
                     F.regexp_extract(local, r"^(.*)-[^-]*$", 1)).otherwise(local)
    canonical = (
        F.when(domain.isin(*GMAIL_DOMAINS),
               F.concat(F.regexp_replace(no_plus, r"\.", ""), F.lit("@gmail.com")))
        .when(domain.isin(*PLUS_TAG_DOMAINS), F.concat(no_plus, F.lit("@"), domain))
        .when(domain.isin(*DASH_TAG_DOMAINS), F.concat(no_dash, F.lit("@"), domain))
        .otherwise(email)
    )
    return F.when(has_at, canonical).otherwise(email)


def is_valid_email(col: Column | str) -> Column:
    """True for a well-formed address (see ``EMAIL_PATTERN``); null is invalid."""
    return F.coalesce(_c(col).rlike(EMAIL_PATTERN), F.lit(False))


def parse_star(col: Column | str) -> Column:
    """The star value 1..5 of a raw rating text, or null when the text is not valid."""
    text = _c(col)
    return F.when(
        F.coalesce(text.rlike(VALID_STAR_PATTERN), F.lit(False)),
        F.regexp_extract(text, r"([1-5])$", 1).cast("int"),
    )
