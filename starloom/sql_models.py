"""Reference SQL models, in DuckDB's dialect, for validating job output.

Each ``.sql`` file next to a job contains one ``SELECT``. It may depend on other models, which it
declares in a ``-- uses: a, b`` line.
"""

import re
from pathlib import Path


def model_files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def model_sql(name: str) -> str:
    """Build a self-contained query for the named model, with its dependencies as CTEs."""
    files, ctes = model_files(), {}

    def add_cte(model: str) -> None:
        sql = files[model].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(model, f"{model} AS (\n{sql})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
