"""Reference SQL (DuckDB dialect) stating what each report returns.

Each ``<report>.sql`` file holds the body of one report over two named inputs:
``clean_lines`` (the clean fact table, defined by ``clean_invoice_lines.sql`` over the
raw table ``invoice_lines_raw``, with the delivered file name as an extra last column) and ``sales`` (its lines with a positive quantity).
:func:`reference_sql` assembles a complete statement; tests run it with DuckDB over the
same Parquet tables and compare the answer with the Spark job's.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8").strip()


def available() -> list[str]:
    """Names of the reports that have reference SQL."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql")
    )


def reference_sql(name: str) -> str:
    """A complete DuckDB statement for report ``name`` over ``invoice_lines_raw``."""
    if name == "clean_invoice_lines":
        return f"SELECT * EXCLUDE (source_file) FROM (\n{_read('clean_invoice_lines')}\n)"
    return compose(_read(name))


def compose(body: str) -> str:
    """A complete DuckDB statement from a report body over ``clean_lines`` and ``sales``.

    A body whose first line is ``-- uses: other`` may also read report ``other`` as a
    table of that name.
    """
    clean = _read("clean_invoice_lines")
    body = body.strip()
    ctes = f"clean_lines AS (\n{clean}\n),\nsales AS (SELECT * FROM clean_lines WHERE quantity > 0)"
    first, _, rest = body.partition("\n")
    if first.startswith("-- uses:"):
        for other in first[len("-- uses:"):].split(","):
            other = other.strip()
            ctes += f",\n{other} AS (\n{_read(other)}\n)"
        body = rest.strip()
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"
