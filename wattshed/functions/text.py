"""Column expressions for searching, labelling, normalizing and masking text."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    lower,
    regexp_replace,
    sha2,
    substring_index,
    translate,
    when,
)

UNKNOWN = "unknown"
OUTER_WHITE_SPACE = r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"


def contains_ignore_case(
    text: Column | str, substring: str, ascii_case_only: bool = False
) -> Column:
    """Check whether ``text`` contains the literal ``substring``, ignoring case. Returns false for null."""

    def fold_case(value: Column | str) -> Column:
        return (
            translate(value, string.ascii_uppercase, string.ascii_lowercase)
            if ascii_case_only
            else lower(value)
        )

    return coalesce(fold_case(text).contains(fold_case(lit(substring))), lit(False))


def label(code: Column | str, labels: Sequence[str], default: str = UNKNOWN) -> Column:
    """Map a zero-based ``code`` to its label, falling back to ``default``."""
    return coalesce(get(lit(list(labels)), code), lit(default))


def custom_sort_key(value: Column | str, order: Sequence[str]) -> Column:
    """Return a key that sorts values by their position in ``order``."""
    return array_position(
        lit(list(order)), col(value) if isinstance(value, str) else value
    )


def name_before_bracket(name: Column | str) -> Column:
    """Return the part of ``name`` before the first ASCII ``(``, trimmed of Unicode whitespace."""
    return regexp_replace(substring_index(name, "(", 1), OUTER_WHITE_SPACE, "")


def mask_phone(phone: Column) -> Column:
    """Mask all but the first three and last four characters with ``****``. Values under 7 characters are unchanged."""
    masked = concat(phone.substr(1, 3), lit("****"), phone.substr(-4, 4))
    return when(length(phone) < 7, phone).otherwise(masked)


def salted_hash(text: Column, salt: str) -> Column:
    """Return the SHA-256 hex digest of ``text`` prefixed with ``salt``."""
    return sha2(concat(lit(salt), text), 256)
