"""Plain SQL statements of what some jobs compute, used to test them.

Each ``sql/<job>.sql`` file states one job's result in portable SQL over the
stored tables (registered as views under their table names), starting from
the raw JSON text. The statements are written independently of the Spark
code, so the test suite can run them on a second engine and compare.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    folder = resources.files("wearspark.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def statement(job: str) -> str:
    """The SQL of ``job``; ``{other}`` stands for the statement of job ``other``."""
    text = (resources.files("wearspark.plans") / "sql" / f"{job}.sql").read_text()
    for other in available():
        marker = "{" + other + "}"
        if marker in text:
            text = text.replace(marker, statement(other))
    return text
