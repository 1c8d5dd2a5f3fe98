"""What the queries return, stated as plain SQL for DuckDB. The tests compare the two.

Each file reads the source tables by name. ``${name}`` stands for the statement in ``name.sql``.
"""

import re
from importlib import resources


def names() -> set[str]:
    """The names of all statements."""
    files = (file.name for file in resources.files(__name__).iterdir())
    return {name.removesuffix(".sql") for name in files if name.endswith(".sql")}


def statement(name: str) -> str:
    """A statement with everything that it builds on written in."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda used: f"(\n{statement(used[1])})", text)
