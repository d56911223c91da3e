"""Unicode letter and script detection using a lookup table indexed by code point."""

import sys
from functools import cache

import numpy as np
import regex

# Unicode script names. Letters of all other scripts count as "Other".
SCRIPTS = (
    "Latin",
    "Greek",
    "Cyrillic",
    "Armenian",
    "Hebrew",
    "Arabic",
    "Devanagari",
    "Bengali",
    "Gurmukhi",
    "Gujarati",
    "Tamil",
    "Telugu",
    "Kannada",
    "Malayalam",
    "Sinhala",
    "Thai",
    "Lao",
    "Tibetan",
    "Myanmar",
    "Georgian",
    "Hangul",
    "Ethiopic",
    "Khmer",
    "Hiragana",
    "Katakana",
    "Han",
    "Other",
)
MARK = len(SCRIPTS)
NO_LETTER = MARK + 1


def to_code_points(text: str) -> np.ndarray:
    """Convert text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


@cache
def script_table() -> np.ndarray:
    """Build a lookup table from code point to index in ``SCRIPTS``.

    Combining marks map to ``MARK``, and all other non-letters to ``NO_LETTER``.
    """
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    table = np.full(len(code_points), NO_LETTER, np.uint8)
    for marks in regex.finditer(r"\p{M}+", characters):
        table[slice(*marks.span())] = MARK
    script_pattern = regex.compile(
        "|".join([*[rf"(\p{{{name}}}+)" for name in SCRIPTS[:-1]], "(.)"])
    )
    for letters in regex.finditer(r"\p{L}+", characters):
        for run in script_pattern.finditer(characters, *letters.span()):
            table[slice(*run.span())] = run.lastindex - 1
    return table


def detect_script(text: str) -> str | None:
    """Return the most frequent script, or None if the text has no letters.

    Ties are broken by order in ``SCRIPTS``.
    """
    counts = np.bincount(script_table()[to_code_points(text)], minlength=MARK)[:MARK]
    return SCRIPTS[counts.argmax()] if counts.any() else None
