"""String predicates and column name deduplication."""

from collections.abc import Iterable

from pyspark.sql import Column


def has_content(text: Column) -> Column:
    """Return true if the text contains anything other than Unicode whitespace; null for null input."""
    return text.rlike(r"\P{IsWhite_Space}")


def is_blank(text: Column) -> Column:
    """Return true if the text is null, empty or only Unicode whitespace."""
    return text.isNull() | ~has_content(text)


def make_unique_names(candidates: Iterable[str], taken: Iterable[str]) -> list[str]:
    """Make column names unique by appending underscores to any that are empty or already used, ignoring case."""
    used = {"", *(name.lower() for name in taken)}
    names = []
    for name in candidates:
        while name.lower() in used:
            name += "_"
        used.add(name.lower())
        names.append(name)
    return names
