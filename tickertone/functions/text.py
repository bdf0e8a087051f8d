"""Text expressions for posts: cleaning, un-escaping and hashtag extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# A handle or hashtag name: an ASCII letter, then one or more ASCII letters,
# digits, hyphens or underscores.
NAME = r"[A-Za-z][A-Za-z0-9_\-]+"

# Punctuation whose runs become one space while cleaning: ASCII punctuation
# except '#' and the backslash, plus the bullet and 'a' with circumflex that
# mis-decoded text carries.
CLEAN_PUNCTUATION = "!\"$%&'()*+,-./:;<=>?@[]^_`{|}~•â"

# Characters stripped from both ends of a post (the letters of "[link]").
LINK_STRIP_CHARS = "[]link"

_PUNCT_CLASS = "[" + "".join("\\" + ch if ch.isascii() else ch
                             for ch in CLEAN_PUNCTUATION) + "]+"

# The cleaning steps, in order: (pattern, replacement).  (?U) gives Unicode
# white space to \s and \S, (?d) lets '.' match anything but a line feed.
CLEAN_STEPS_BEFORE_STRIP = [
    (r"(?U)http\S+", ""),
    (r"(?dU)bit.ly/\S+", ""),
]
CLEAN_STEPS_AFTER_STRIP = [
    (r"(?U)RT\s@" + NAME, ""),
    ("@" + NAME, ""),
    (_PUNCT_CLASS, " "),
    ("[0-9]", ""),
    ("#" + NAME, ""),
]


def clean_text(text) -> Column:
    """Clean post text for scoring.

    In order: drop ``http`` links, drop ``bit.ly`` style links, strip the
    characters of ``[link]`` from both ends, drop a retweet marker with its
    handle, drop other handles, turn punctuation runs into one space, drop
    digits and drop hashtags.  Case and spacing are otherwise kept.
    """
    c = _col(text)
    for pattern, repl in CLEAN_STEPS_BEFORE_STRIP:
        c = F.regexp_replace(c, pattern, repl)
    c = F.btrim(c, F.lit(LINK_STRIP_CHARS))
    for pattern, repl in CLEAN_STEPS_AFTER_STRIP:
        c = F.regexp_replace(c, pattern, repl)
    return c


def unescape_amp(c) -> Column:
    """Replace the HTML escape ``&amp;`` by ``&``."""
    return F.replace(_col(c), F.lit("&amp;"), F.lit("&"))


# A hashtag: '#', an ASCII letter, then ASCII letters, digits and '_'.
HASHTAG_PATTERN = r"#[A-Za-z][A-Za-z0-9_]*"


def hashtags(text) -> Column:
    """Distinct lower-cased hashtags of a text, as an array."""
    return F.array_distinct(
        F.transform(F.regexp_extract_all(_col(text), F.lit(HASHTAG_PATTERN), F.lit(0)),
                    lambda t: F.lower(t)))
