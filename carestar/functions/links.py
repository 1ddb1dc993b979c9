"""Link strings inside bundles.

Local links look like ``urn:uuid:<id>``; links into the shared directory
look like ``Practitioner?identifier=<system>|<value>``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_PREFIX = "urn:uuid:"


def local_id(link: Column) -> Column:
    """Record id of a local link: the text with ``urn:uuid:`` removed."""
    return F.replace(link, F.lit(LOCAL_PREFIX), F.lit(""))


def link_key(link: Column) -> Column:
    """Key of a directory link: the text after the first ``|`` up to any next ``|``.

    Empty when the link has no ``|``; NULL when the link is NULL.
    """
    return F.split_part(link, F.lit("|"), F.lit(2))
