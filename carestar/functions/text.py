"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_decode(name: Column) -> Column:
    """Percent-decode a file name as UTF-8, keeping a literal ``+``.

    URL decoding would turn ``+`` into a space; object names use it literally,
    so it is escaped first.  A name with a broken escape is kept as it is.
    """
    decoded = F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return F.coalesce(decoded, name)


def strip_suffixes(text: Column, suffixes: list[str]) -> Column:
    """Remove one of the given suffixes from the very end of the text (exact case)."""
    out = text
    expr = None
    for suffix in suffixes:
        cond = text.endswith(F.lit(suffix))
        stripped = F.substring(text, F.lit(1), F.length(text) - F.lit(len(suffix)))
        expr = F.when(cond, stripped) if expr is None else expr.when(cond, stripped)
    return expr.otherwise(out) if expr is not None else out
