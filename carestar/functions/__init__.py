"""Column expressions shared by the pipeline steps.

Everything here returns a ``Column`` built from ``pyspark.sql.functions``,
so it stays inside whole-stage code generation.
"""

from carestar.functions.json import (
    as_number,
    field,
    has_key,
    has_value,
    parse_document,
    text_value,
    variant_at,
)
from carestar.functions.links import link_key, local_id
from carestar.functions.dates import (
    age_band,
    age_band_order,
    age_years,
    minutes_between,
    to_instant,
    to_tolerant_date,
)
from carestar.functions.text import percent_decode, strip_suffixes
