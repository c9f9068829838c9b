"""Loader for the ``.sql`` files containing DuckDB equivalents of the queries."""

from pathlib import Path
from string import Template

from riskloom.schema import (
    CATEGORICAL_FEATURES,
    FEATURES,
    NUMERIC_FEATURES,
    MODEL_CATEGORICAL_FEATURES,
)

_PACKAGE_ROOT = Path(__file__).parents[1]
_COLUMN_LISTS = {
    "features": FEATURES,
    "measures": NUMERIC_FEATURES,
    "codes": CATEGORICAL_FEATURES,
    "model_codes": MODEL_CATEGORICAL_FEATURES,
}


def has_plain_sql(name: str) -> bool:
    """Return whether ``name.sql`` exists in the package."""
    return any(_PACKAGE_ROOT.rglob(f"{name}.sql"))


def load_plain_sql(name: str) -> str:
    """Load the statement in ``name.sql`` and expand its placeholders.

    Placeholders in ``_COLUMN_LISTS``, such as ``${measures}``, expand to a list of column names. Any other
    ``${name}`` expands to that file's statement as a subquery.
    """
    (sql_path,) = _PACKAGE_ROOT.rglob(f"{name}.sql")
    template = Template(sql_path.read_text(encoding="utf-8"))
    return template.safe_substitute(
        {
            placeholder: (
                list(_COLUMN_LISTS[placeholder])
                if placeholder in _COLUMN_LISTS
                else f"(\n{load_plain_sql(placeholder)})"
            )
            for placeholder in template.get_identifiers()
        }
    )
