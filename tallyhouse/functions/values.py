"""Column helpers for deriving and validating values in fact tables and marts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    lit,
    raise_error,
    replace,
    substring_index,
    when,
)

from tallyhouse.functions import ColumnOrName, as_column

# Prefixes of fully qualified Git branch and tag refs.
BRANCH_PREFIX = "refs/heads/"
TAG_PREFIX = "refs/tags/"

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def coalesce_empty(text: ColumnOrName) -> Column:
    return coalesce(text, lit(""))


def coalesce_zero(number: ColumnOrName) -> Column:
    return coalesce(number, lit(0))


def branch_name(ref: ColumnOrName) -> Column:
    """Remove every occurrence of ``refs/heads/`` from the ref. A null ref becomes ``''``."""
    return replace(coalesce_empty(ref), lit(BRANCH_PREFIX))


def ref_kind(ref: ColumnOrName) -> Column:
    """Classify a ref returned by :func:`branch_name` as ``unknown``, ``tag`` or ``branch``."""
    ref = coalesce_empty(ref)
    return (
        when(ref == "", "unknown")
        .when(ref.startswith(TAG_PREFIX), "tag")
        .otherwise("branch")
    )


def repository_owner(repo: ColumnOrName) -> Column:
    """Return the substring before the first ``/``, or the whole string if there is none."""
    return substring_index(repo, "/", 1)


def list_length(items: ColumnOrName) -> Column:
    """Return the array size, including null elements, or 0 for a null array."""
    return coalesce_zero(array_size(items))


def count_where(condition: Column) -> Column:
    """Count the matching rows in a group, returning null instead of 0 if none match."""
    return F.sum(when(condition, 1))


def max_where(condition: Column, value: ColumnOrName) -> Column:
    """Return the maximum value among the matching rows in a group."""
    return F.max(when(condition, as_column(value)))


def min_where(condition: Column, value: ColumnOrName) -> Column:
    """Return the minimum value among the matching rows in a group."""
    return F.min(when(condition, as_column(value)))


def first_matching_label(**conditions: Column) -> Column:
    """Return the name of the first true condition. Chain ``otherwise`` to set a default."""
    (label, condition), *remaining = conditions.items()
    case_expr = when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr


def checked_int(column_name: str) -> Column:
    """Cast the column to a 32-bit integer, failing the job on overflow regardless of ANSI mode."""
    value = col(column_name)
    overflow_error = raise_error(f"{column_name} does not fit into 32 bits")
    return when(~value.between(INT_MIN, INT_MAX), overflow_error).otherwise(
        value.cast("int")
    )


def required(column_name: str) -> Column:
    """Return the column unchanged, failing the job on a null value."""
    return coalesce(column_name, raise_error(f"{column_name} must not be null"))
