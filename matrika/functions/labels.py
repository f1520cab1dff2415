"""Label lookups: a code column decoded through a codebook held as a map literal."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def codebook_map(codebook: Mapping[int, str]) -> Column:
    """The codebook as a Spark map literal, code -> label."""
    pairs = []
    for k, v in codebook.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.create_map(*pairs)


def decode(code: str | Column, codebook: Mapping[int, str]) -> Column:
    """The label of a code; NULL for a NULL code or one the codebook lacks."""
    c = F.col(code) if isinstance(code, str) else code
    return F.try_element_at(codebook_map(codebook), c)
