"""Plain words of a text: the common input of the operators that ignore case, punctuation and spacing."""

from __future__ import annotations


class _Letters(dict):
    """Maps letters and digits to themselves and every other character to a space, as far as met."""

    def __missing__(self, point: int) -> int:
        value = self[point] = point if chr(point).isalnum() else 32
        return value


_LETTERS = _Letters()


def plain_words(text: str | None) -> list[str]:
    """Lower-case runs of letters and digits; none for null."""
    return (text or "").lower().translate(_LETTERS).split()
