"""Plain-SQL statements of what the reports compute, for cross-checking with another engine.

Each ``<name>.sql`` beside this module states one report over the raw tables or the warehouse models, both
under their own names. The SQL is a test oracle only; the jobs themselves are Spark DataFrame plans.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).resolve().parent


def available() -> list[str]:
    """Names of the reports that have a reference statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The statement of report ``name``, with ``{other_report}`` placeholders replaced by those statements."""
    text = (_HERE / f"{name}.sql").read_text()
    for other in re.findall(r"\{(\w+)\}", text):
        text = text.replace("{" + other + "}", reference_sql(other).strip().rstrip(";"))
    return text


def reads_models(sql: str) -> bool:
    """Whether a statement reads staged tables or marts, not raw tables alone."""
    return re.search(r"\b(stg|dim|fact)_\w+", sql) is not None
