"""Primary key, unique and not-null constraints, which Parquet does not enforce."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.relational import project, union_all


class ConstraintViolation(ValueError):
    """Raised when rows violate an enforced constraint."""


@dataclass(frozen=True)
class Constraint:
    table_name: str
    rows: DataFrame
    kind: str
    columns: tuple[str, ...]


def not_null(table_name: str, df: DataFrame, column: str) -> Constraint:
    return Constraint(table_name, df, "not_null", (column,))


def unique(table_name: str, df: DataFrame, *columns: str) -> Constraint:
    """Build a unique constraint. Every row with a duplicated key violates it; keys containing a null are exempt."""
    return Constraint(table_name, df, "unique", columns)


def primary_key(table_name: str, df: DataFrame, *columns: str) -> Constraint:
    return Constraint(table_name, df, "primary_key", columns)


def check_constraints(rules: Iterable[Constraint]) -> DataFrame:
    """Return one row per constraint with the counts of checked and violating rows, and whether it passed."""
    return union_all(map(_check_constraint, rules))


def enforce_constraints(rules: Iterable[Constraint]) -> None:
    """Raise if any constraint is violated. Call this before writing, so that a failure leaves the target unchanged."""
    violations = [
        f"{row.table_name}: {row.violating_rows} of {row.rows_checked} rows break {row.kind}({row.column_names})"
        for row in check_constraints(rules).collect()
        if not row.passed
    ]
    if violations:
        raise ConstraintViolation("; ".join(violations))


def _check_constraint(rule: Constraint) -> DataFrame:
    has_null = " OR ".join(f"{column} IS NULL" for column in rule.columns)
    if rule.kind == "not_null":
        counts = rule.rows.selectExpr(*rule.columns, "1 AS _n")
        is_violation = has_null
    else:
        counts = rule.rows.groupBy(*rule.columns).agg(F.expr("count(*) AS _n"))
        is_violation = (
            f"_n > 1 AND NOT ({has_null})"
            if rule.kind == "unique"
            else f"_n > 1 OR {has_null}"
        )
    violation_count = f"coalesce(sum(_n) FILTER (WHERE {is_violation}), 0)"
    return project(
        counts,
        {
            "table_name": F.lit(rule.table_name),
            "kind": F.lit(rule.kind),
            "column_names": F.lit(",".join(rule.columns)),
            "rows_checked": F.expr("coalesce(sum(_n), 0)"),
            "violating_rows": F.expr(violation_count),
            "passed": F.expr(f"{violation_count} = 0"),
        },
    )
