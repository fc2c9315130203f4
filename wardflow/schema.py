"""Column definitions for monthly returns, and the measure groups used in aggregations."""

from typing import NamedTuple

# Map each raw column to its header in the published CSV files.
TEXT_HEADERS = {
    "period_label": "Period",
    "org_code": "Org Code",
    "parent_org": "Parent Org",
    "org_name": "Org name",
}
MEASURE_HEADERS = {
    "ae_attendances_type_1": "A&E attendances Type 1",
    "ae_attendances_type_2": "A&E attendances Type 2",
    "ae_attendances_other": "A&E attendances Other A&E Department",
    "ae_attendances_booked_type_1": "A&E attendances Booked Appointments Type 1",
    "ae_attendances_booked_type_2": "A&E attendances Booked Appointments Type 2",
    "ae_attendances_booked_other": "A&E attendances Booked Appointments Other Department",
    "attendances_over_4hrs_type_1": "Attendances over 4hrs Type 1",
    "attendances_over_4hrs_type_2": "Attendances over 4hrs Type 2",
    "attendances_over_4hrs_other": "Attendances over 4hrs Other Department",
    "attendances_over_4hrs_booked_type_1": "Attendances over 4hrs Booked Appointments Type 1",
    "attendances_over_4hrs_booked_type_2": "Attendances over 4hrs Booked Appointments Type 2",
    "attendances_over_4hrs_booked_other": "Attendances over 4hrs Booked Appointments Other Department",
    "patients_waited_4_12hrs_dta": "Patients who have waited 4-12 hs from DTA to admission",
    "patients_waited_12plus_hrs_dta": "Patients who have waited 12+ hrs from DTA to admission",
    "emergency_admissions_type_1": "Emergency admissions via A&E - Type 1",
    "emergency_admissions_type_2": "Emergency admissions via A&E - Type 2",
    "emergency_admissions_other": "Emergency admissions via A&E - Other A&E department",
    "other_emergency_admissions": "Other emergency admissions",
}
LEGACY_HEADERS = {
    "legacy_ae_attendances_type_1": "Number of A&E attendances Type 1",
    "legacy_ae_attendances_type_2": "Number of A&E attendances Type 2",
    "legacy_ae_attendances_other": "Number of A&E attendances Other A&E Department",
    "legacy_attendances_over_4hrs_type_1": "Number of attendances over 4hrs Type 1",
    "legacy_attendances_over_4hrs_type_2": "Number of attendances over 4hrs Type 2",
    "legacy_attendances_over_4hrs_other": "Number of attendances over 4hrs Other A&E Department",
}
RAW_HEADERS = TEXT_HEADERS | MEASURE_HEADERS | LEGACY_HEADERS

MEASURES = tuple(MEASURE_HEADERS)
RAW_MEASURES = (*MEASURE_HEADERS, *LEGACY_HEADERS)


def _measures_with_prefix(prefix: str) -> tuple[str, ...]:
    return tuple(name for name in MEASURES if name.startswith(prefix))


ATTENDANCES = _measures_with_prefix("ae_attendances_")
BOOKED_ATTENDANCES = _measures_with_prefix("ae_attendances_booked_")
OVER_4HRS = _measures_with_prefix("attendances_over_4hrs_")
ADMISSIONS = _measures_with_prefix("emergency_admissions_")
WAITS = _measures_with_prefix("patients_waited_")

# Returns are keyed by provider and month. The latest version is the one that sorts highest by VERSION_ORDER.
RETURN_KEY = ("org_code", "period_date")
VERSION_ORDER = ("landed_at", "row_id")

# Region label for providers that are absent from the latest month.
UNASSIGNED = "No current assignment"

# Map each department type label to its measure column suffix.
DEPARTMENT_TYPES = {"Type 1": "type_1", "Type 2": "type_2", "Other": "other"}


class AttendanceKind(NamedTuple):
    """A department type and booking status, with the names of its two measure columns."""

    type: str
    booked: str
    attendances: str
    over_4hrs: str


ATTENDANCE_KINDS = tuple(
    AttendanceKind(
        label,
        booking_status,
        f"ae_attendances_{infix}{suffix}",
        f"attendances_over_4hrs_{infix}{suffix}",
    )
    for label, suffix in DEPARTMENT_TYPES.items()
    for booking_status, infix in (("unplanned", ""), ("booked", "booked_"))
)
