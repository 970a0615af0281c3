"""DuckDB statements that say in plain SQL what the queries return; the tests compare the two.

A statement lies in the ``sql`` folder beside its job. ``{{name argument}}`` includes another
file in parentheses, with ``$1`` standing for the argument.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+) ?(\w*)\}\}")


def expand_includes(sql: str) -> str:
    """Resolve the includes in a statement."""
    return _INCLUDE_PATTERN.sub(lambda use: f"({statement(use[1], use[2])})", sql)


def statement(name: str, argument: str = "") -> str:
    """The complete statement of the given name."""
    (path,) = _PACKAGE_DIR.glob(f"*/sql/{name}.sql")
    return expand_includes(
        path.read_text(encoding="utf-8").strip().replace("$1", argument)
    )
