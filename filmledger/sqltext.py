"""Load the DuckDB reference SQL stored alongside the Spark queries.

Each ``.sql`` file is an independent, single-node implementation of a query, which the tests compare
with the Spark result. A file may include another using ``${package/name}``.
"""

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"\$\{([a-z0-9_/]+)\}")


def load_sql(name: str) -> str:
    """Return the SQL in ``<name>.sql`` (e.g. ``rollups/top_directors``) with includes expanded."""
    sql = files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: "\n" + load_sql(match[1]), sql)
