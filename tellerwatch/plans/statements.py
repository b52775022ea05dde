"""Simple DuckDB SQL reference implementations of the queries, used to verify results in tests.

A `$name` placeholder in a statement expands to the fragment in `shared/name.sql`.
"""

import re
from pathlib import Path

_ROOT = Path(__file__).parent
_SHARED_DIR = _ROOT / "shared"
_FRAGMENT_PATTERN = re.compile(r"\$([a-z_]{4,})")


def _expand_fragments(path: Path) -> str:
    return _FRAGMENT_PATTERN.sub(
        lambda match: _expand_fragments(_SHARED_DIR / f"{match[1]}.sql"),
        path.read_text("utf-8").strip(),
    )


def load_statements() -> dict[str, str]:
    """Load the expanded SQL statements, keyed by query name. Statements reference source tables by name."""
    return {
        path.stem: _expand_fragments(path)
        for path in sorted(_ROOT.glob("*/*.sql"))
        if path.parent != _SHARED_DIR
    }
