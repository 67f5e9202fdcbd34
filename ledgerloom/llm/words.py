"""How texts are cut into words: as UTF-8 bytes, so that any script works."""

from __future__ import annotations

# ASCII letters in lower case; every other ASCII character that is no digit ends a word.
_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
    for c in range(256))
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def letter_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased."""
    return text.encode("utf-8", "replace").translate(_FOLD).split() if text else []


def space_words(text: str | None) -> list[bytes]:
    """Runs of anything but ASCII white space, A-Z lower-cased."""
    return text.encode("utf-8", "replace").translate(_LOWER).split() if text else []


def lower_case(text: str) -> str:
    """``text`` with A-Z lower-cased, or as it is if a letter may be followed by a combining mark.

    Some marks join only the small letter to one character, so such texts must be normalised first.
    """
    if text.isascii():
        return text.lower()
    data = text.encode("utf-8", "surrogatepass")
    marks = b"\xcc" in data or b"\xcd" in data  # how U+0300 to U+037F begin
    return text if marks else data.translate(_LOWER).decode("utf-8", "surrogatepass")
