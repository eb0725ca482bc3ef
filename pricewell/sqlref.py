"""Reference SQL shipped beside the operators, used to cross-check them.

Each ``<module folder>/<name>.sql`` states in DuckDB SQL what one job
returns, over views named after the input tables.  It is an independent
statement of the result, not the way the job computes it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(relpath: str) -> str:
    """Text of ``pricewell/<relpath>.sql``, for example ``operators/forward_fill``."""
    return resources.files("pricewell").joinpath(f"{relpath}.sql").read_text()
