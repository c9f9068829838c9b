"""SQL templates for expressions that are applied to many columns.

Every Column API operation is a JVM call, which adds up to seconds on a wide table, whereas a SQL string is parsed
in a single call. In a template, ``{x}`` is the column placeholder and all other placeholders are constants.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove

Constant = str | bool | int | float | None

# Escape "$" because "${" triggers Spark's variable substitution.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def literal(value: Constant) -> str:
    """Format ``value`` as a SQL literal at full precision. None becomes a null double."""
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, int):
        return f"({value})"
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def render(template: str, column: str, **constants: Constant) -> str:
    """Render ``template`` as a SQL string for one column."""
    quoted = "`" + column.replace("`", "``") + "`"
    return template.format(
        x=quoted, **{name: literal(value) for name, value in constants.items()}
    )


def apply_template(template: str, columns: Iterable[str]) -> dict[str, Column]:
    """Apply ``template`` to each column and return a name-to-expression mapping for ``withColumns``."""
    return {name: F.expr(render(template, name)) for name in columns}


def sum_expressions(expressions: Iterable[str]) -> Column:
    """Return the row-wise sum of SQL ``expressions``, or 0 if there are none."""
    return F.expr(" + ".join(f"({expr})" for expr in expressions) or "0")


def array_of(expressions: Iterable[str]) -> Column:
    """Build an array column from SQL ``expressions``."""
    return F.expr(f"array({', '.join(expressions)})")


def matching_column_names(condition: str, columns: Iterable[str]) -> Column:
    """Return the names of the ``columns`` that satisfy the ``condition`` template in each row."""
    names = array_of(
        render(f"if({condition}, {{name}}, '')", name, name=name) for name in columns
    )
    return array_remove(names.cast("array<string>"), "")
