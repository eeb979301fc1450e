"""Data-quality check types. Nulls fail ``not_null`` and pass every other check."""

from collections.abc import Sequence
from dataclasses import dataclass

PASS = "pass"
WARN = "warn"
ERROR = "error"
SKIPPED = "skipped"

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_VALUES = "accepted_values"
EXPRESSION = "expression"
RELATIONSHIPS = "relationships"
CHECK_TYPES = (NOT_NULL, UNIQUE, ACCEPTED_VALUES, EXPRESSION, RELATIONSHIPS)


@dataclass(frozen=True)
class Check:
    """An assertion on one column of a model. Create instances with the factory functions below."""

    model: str
    column: str
    check_type: str
    severity: str = ERROR
    condition: str | None = None
    values: tuple = ()
    parent: str | None = None
    parent_column: str | None = None

    @property
    def tables(self) -> list[str]:
        """The models that the check reads."""
        return [self.model, self.parent] if self.parent else [self.model]


def not_null(model: str, *columns: str, severity: str = ERROR) -> list[Check]:
    """Create a not-null check per column. Each row with a null counts as one failure."""
    return [
        Check(model, column, NOT_NULL, severity, condition=f"{column} IS NOT NULL")
        for column in columns
    ]


def unique(model: str, *columns: str, severity: str = ERROR) -> list[Check]:
    """Create a uniqueness check per column. Each duplicated value counts as one failure."""
    return [Check(model, column, UNIQUE, severity) for column in columns]


def accepted_values(
    model: str, column: str, values: Sequence, severity: str = ERROR
) -> list[Check]:
    """Create an accepted-values check. Each distinct value not in ``values`` counts as one failure."""
    return [Check(model, column, ACCEPTED_VALUES, severity, values=tuple(values))]


def expression(
    model: str, *columns: str, must_be: str, severity: str = ERROR
) -> list[Check]:
    """Create a SQL predicate check per column. Each row where ``<column> <must_be>`` is false counts as one failure."""
    return [
        Check(model, column, EXPRESSION, severity, condition=f"{column} {must_be}")
        for column in columns
    ]


def relationships(
    model: str,
    column: str,
    parent: str,
    parent_column: str | None = None,
    severity: str = ERROR,
) -> list[Check]:
    """Create a foreign key check. Each row with no match in ``parent_column`` (default: ``column``) is one failure."""
    return [
        Check(
            model,
            column,
            RELATIONSHIPS,
            severity,
            parent=parent,
            parent_column=parent_column or column,
        )
    ]
