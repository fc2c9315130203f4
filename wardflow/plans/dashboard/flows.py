"""Model patient flows as source-to-target edges for Sankey charts.

Each edge is a SQL expression over *flow sums*: one wide row per provider label, with the columns of ``FLOW_SUMS``.
This computes all edges in a single pass, whereas a union of one query per edge would scan the
fact tables repeatedly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.schema import (
    ADMISSIONS,
    ATTENDANCE_KINDS,
    ATTENDANCES,
    DEPARTMENT_TYPES,
    OVER_4HRS,
    WAITS,
)

Edges = dict[tuple[str, str], str]

FLOW_MEASURES = (
    *ATTENDANCES,
    *OVER_4HRS,
    *ADMISSIONS,
    *WAITS,
    "total_emergency_admissions",
)

_ADMISSIONS_NODE = "Emergency Admissions"


def _sum_across_booking_status(department: str, measure: str) -> str:
    """Return SQL that sums the unplanned and booked counts; the result is null only if both are null."""
    unplanned, booked = (
        getattr(kind, measure) for kind in ATTENDANCE_KINDS if kind.type == department
    )
    return f"coalesce({unplanned} + {booked}, {unplanned}, {booked})"


_ATTENDANCES_BY_DEPARTMENT = {
    department: _sum_across_booking_status(department, "attendances")
    for department in DEPARTMENT_TYPES
}
_OVER_4HRS_BY_DEPARTMENT = {
    department: _sum_across_booking_status(department, "over_4hrs")
    for department in DEPARTMENT_TYPES
}
_ADMISSIONS_BY_DEPARTMENT = {
    department: f"emergency_admissions_{suffix}"
    for department, suffix in DEPARTMENT_TYPES.items()
}
_ARRIVAL_EDGES: Edges = {
    (kind.booked, kind.type): kind.attendances for kind in ATTENDANCE_KINDS
}

ATTENDANCE_EDGES: Edges = {
    **_ARRIVAL_EDGES,
    **{(d, "Over 4 hrs"): _OVER_4HRS_BY_DEPARTMENT[d] for d in DEPARTMENT_TYPES},
    **{
        (
            d,
            "Within 4 hrs",
        ): f"{_ATTENDANCES_BY_DEPARTMENT[d]} - {_OVER_4HRS_BY_DEPARTMENT[d]}"
        for d in DEPARTMENT_TYPES
    },
}

BALANCED_EDGES: Edges = {
    **_ARRIVAL_EDGES,
    **{(d, _ADMISSIONS_NODE): _ADMISSIONS_BY_DEPARTMENT[d] for d in DEPARTMENT_TYPES},
    **{
        (
            d,
            "Not admitted",
        ): f"{_ATTENDANCES_BY_DEPARTMENT[d]} - {_ADMISSIONS_BY_DEPARTMENT[d]}"
        for d in DEPARTMENT_TYPES
    },
    (
        _ADMISSIONS_NODE,
        "Waited under 4 hrs",
    ): f"total_emergency_admissions - ({' + '.join(WAITS)})",
    (_ADMISSIONS_NODE, "Waited 4-12 hrs"): "patients_waited_4_12hrs_dta",
    (_ADMISSIONS_NODE, "Waited > 12 hrs"): "patients_waited_12plus_hrs_dta",
}

# The dashboard's legacy flow calculation, retained so that published figures can be reproduced.
# Its "Not admitted" edges subtract admissions twice, scale with the number of returns, and use the
# type 2 admissions for "Other".
_SUBTRACTED_ADMISSIONS = _ADMISSIONS_BY_DEPARTMENT | {
    "Other": _ADMISSIONS_BY_DEPARTMENT["Type 2"]
}
_NOT_ADMITTED = {
    department: f"published_not_admitted_{suffix}"
    for department, suffix in DEPARTMENT_TYPES.items()
}
PUBLISHED_EDGES: Edges = BALANCED_EDGES | {
    (d, "Not admitted"): _NOT_ADMITTED[d] for d in DEPARTMENT_TYPES
}

# These aggregates expect one row per provider, with its summed FLOW_MEASURES and its ``returns`` count.
FLOW_SUMS = (
    *(f"sum({measure}) AS {measure}" for measure in FLOW_MEASURES),
    *(
        f"sum(returns * {_ATTENDANCES_BY_DEPARTMENT[d]}) - sum(2 * returns * {_SUBTRACTED_ADMISSIONS[d]}) AS {_NOT_ADMITTED[d]}"
        for d in DEPARTMENT_TYPES
    ),
)


def total_admissions() -> Column:
    """Sum admissions across department types as ``total_emergency_admissions``; null if any input is null."""
    return F.expr(f"{' + '.join(ADMISSIONS)} AS total_emergency_admissions")


def build_edge_generator_sql(**edges_by_column: Edges) -> str:
    """Build SQL that unpivots flow sums into ``source``, ``target`` and one value column per keyword argument."""
    edge_keys = next(iter(edges_by_column.values()))
    rows = [
        ", ".join(
            [
                f"'{s}'",
                f"'{t}'",
                *(edge_exprs[s, t] for edge_exprs in edges_by_column.values()),
            ]
        )
        for s, t in edge_keys
    ]
    return f"stack({len(rows)}, {', '.join(rows)}) AS (source, target, {', '.join(edges_by_column)})"


def build_provider_edges(flow_sums: DataFrame, **edges_by_column: Edges) -> DataFrame:
    """Unpivot each provider's flow sums into one row per edge."""
    return flow_sums.selectExpr(
        "period_date",
        "org",
        "current_parent_org",
        build_edge_generator_sql(**edges_by_column),
    )
