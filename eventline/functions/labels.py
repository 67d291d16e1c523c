"""Labels for codes from a small fixed mapping, as a column expression."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, functions as F


def lookup_label(code: Column, mapping: Mapping[str, str]) -> Column:
    """The label of ``code`` in ``mapping``; null for an unknown code.

    The mapping becomes a map literal in the plan, so the lookup runs inside
    the projection with no join. Use it for mappings fixed in code; catalogs
    kept as tables are joined instead (``operators.quality.lookup_labels``).
    """
    if not mapping:
        return F.lit(None).cast("string")
    pairs = [F.lit(x) for kv in mapping.items() for x in kv]
    return F.try_element_at(F.create_map(*pairs), code)
