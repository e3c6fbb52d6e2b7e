"""Feature-name rules."""

from __future__ import annotations

# Characters replaced in feature names, applied in this order: the first four
# become an underscore, the next four are removed, and a space becomes an
# underscore. Finally one left-to-right pass turns each "__" into "_".
_NAME_EDITS = [
    (",", "_"), (":", "_"), ("-", "_"), ("/", "_"),
    ("(", ""), (")", ""), ("+", ""), ('"', ""),
    (" ", "_"),
]


def clean_name(name: str) -> str:
    """Make a feature name safe for downstream tools.

    Accents and case are kept. The final pass is a single ``replace``, so
    ``___`` becomes ``__``, not ``_``.
    """
    for old, new in _NAME_EDITS:
        name = name.replace(old, new)
    return name.replace("__", "_")


def stored_order(names: list[str], key: str = "SK_ID_CURR", pinned: tuple[str, ...] = ("index", "TARGET")) -> list[str]:
    """Column order of exported feature tables.

    The key first, then the pinned columns that exist, then the rest by
    Unicode code point (upper case sorts before lower case).
    """
    present = [p for p in pinned if p in names]
    rest = sorted(n for n in names if n != key and n not in present)
    head = [key] if key in names else []
    return head + present + rest


def clean_name_column(c):
    """``clean_name`` as a Spark expression, for names held in a column."""
    from pyspark.sql import functions as F

    for old, new in _NAME_EDITS:
        c = F.replace(c, F.lit(old), F.lit(new))
    return F.replace(c, F.lit("__"), F.lit("_"))
