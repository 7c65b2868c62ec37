"""SQL statements of what several jobs compute, for checking the Spark plans
against an independent engine. Each statement lives in a `.sql` file beside
the job's code; `@name` inside one stands for the result of statement `name`.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_HERE = Path(__file__).parent
_REF = re.compile(r"@([a-z_][a-z0-9_]*)")


@cache
def statement(name: str) -> str:
    """The SQL text of `name`, with every `@other` expanded to a subquery."""
    text = (_HERE / f"{name}.sql").read_text()
    text = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    return _REF.sub(lambda m: f"({statement(m.group(1))})", text)


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
