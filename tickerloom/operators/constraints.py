"""Batch validation of database-style table constraints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if, expr

from tickerloom.schemas import TableConstraints, TableSpec


class ConstraintError(ValueError):
    """Raised when rows violate the constraints of the target table."""


def _row_violation_conditions(constraints: TableConstraints) -> dict[str, Column]:
    """Map each row-level rule to a condition that is true for rows that violate it."""
    predicates = {
        "null_required": [f"{name} IS NULL" for name in constraints.required],
        "too_long": [
            f"length({name}) > {max_length}"
            for name, max_length in constraints.max_lengths.items()
        ],
        "wrong_dimension": [
            f"array_size({name}) != {size}"
            for name, size in constraints.dimensions.items()
        ],
    }
    return {
        rule: expr(" OR ".join(clauses))
        for rule, clauses in predicates.items()
        if clauses
    }


def constraint_violations(rows: DataFrame, constraints: TableConstraints) -> DataFrame:
    """Return the `checked` and `violations` row counts for each rule, using a single scan.

    'duplicate_key' counts the rows beyond the first for each key and ignores keys containing nulls.
    """
    conditions = _row_violation_conditions(constraints)
    key_counts = rows.groupBy(*constraints.key).agg(
        count("*").alias("checked"),
        *(
            count_if(is_violation).alias(rule)
            for rule, is_violation in conditions.items()
        ),
    )
    rule_names = list(conditions)
    if constraints.key:
        key_not_null = " AND ".join(f"{name} IS NOT NULL" for name in constraints.key)
        key_counts = key_counts.withColumn(
            "duplicate_key", expr(f"IF({key_not_null}, checked - 1, 0)")
        )
        rule_names.append("duplicate_key")
    totals = key_counts.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in ["checked", *rule_names])
    )
    report = totals.unpivot("checked", rule_names, "rule", "violations")
    return report.select("rule", "checked", "violations")


def enforce(rows: DataFrame, spec: TableSpec) -> int:
    """Return the row count, or raise `ConstraintError` if any table constraint is violated."""
    report = constraint_violations(rows, spec.rules).collect()
    errors = [
        f"{row.rule} in {row.violations} rows" for row in report if row.violations
    ]
    if errors:
        raise ConstraintError(f"rows for {spec.name} were refused: {', '.join(errors)}")
    return report[0].checked
