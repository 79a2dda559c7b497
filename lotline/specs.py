"""Reference SQL that defines the expected result of each query.

Each ``sql/<name>.sql`` file is one DuckDB statement over the input tables, written for readability
rather than speed. The tests compare the Spark jobs against them. An ``{{other}}`` placeholder
expands to the statement of that name, as a subquery.
"""

import re
from pathlib import Path


def load_sql_specs(*extra_dirs: Path) -> dict[str, str]:
    """Load all SQL specs from the library and ``extra_dirs``, with placeholders expanded."""
    search_dirs = (Path(__file__).parent, *extra_dirs)
    templates = {
        path.stem: path.read_text("utf-8")
        for root in search_dirs
        for path in root.rglob("*.sql")
    }

    def render_sql(name: str) -> str:
        return re.sub(
            r"\{\{(\w+)\}\}",
            lambda match: f"(\n{render_sql(match[1])})",
            templates[name],
        )

    return {name: render_sql(name) for name in templates}
