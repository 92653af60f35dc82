"""Recode hospital stay columns. Strings are matched as is, without trimming or case folding."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayrisk.functions.conditions import any_of, as_flag, first_match
from stayrisk.functions.constants import typed_literal
from stayrisk.schema import DIAGNOSES, DISCHARGE, OUTCOME

# Source data codes for unknown values and readmission within 30 days.
UNKNOWN = "?"
INVALID_GENDER = "Unknown/Invalid"
EARLY_READMISSION = "<30"

MISSING = "Missing"
OTHER = "Other"

# ICD-9 code ranges for each disease group (lower bound inclusive, upper bound exclusive).
DISEASE_RANGES = {
    "Neoplasms": (140, 240),
    "Circulatory": (390, 460),
    "Respiratory": (460, 520),
    "Digestive": (520, 580),
    "Genitourinary": (580, 630),
    "Musculoskeletal": (710, 740),
    "Injury": (800, 1000),
}

# ICD-9 symptom codes mapped to an organ system. Their subcodes are not mapped.
SYMPTOM_GROUPS = {
    785: "Circulatory",
    786: "Respiratory",
    787: "Digestive",
    788: "Genitourinary",
}

# The ICD-9 code for diabetes and its default disease group.
DIABETES_CODE = "250"
DIABETES_GROUP = "Digestive"

# Members of each coarse group. Unlisted values map to the default group set in the recode function.
AGE_GROUPS = {
    "<30": ("[0-10)", "[10-20)", "[20-30)"),
    "30-60": ("[30-40)", "[40-50)", "[50-60)"),
}
RACE_GROUPS = {"0": ("Caucasian",), "1": ("AfricanAmerican",), "2": (UNKNOWN,)}
ADMISSION_GROUPS = {"0": (1, 2, 3), "1": (7,)}
SPECIALTY_GROUPS = {
    "0": "Cardiology",
    "1": "GeneralPractice",
    "2": "InternalMedicine",
    "3": "Surgery",
    "4": UNKNOWN,
}

# Maps each lab test to (highest level, level it is merged into).
MERGED_LAB_LEVELS = {"max_glu_serum": (">300", ">200"), "a1c_result": (">8", ">7")}

_SECONDS_PER_DAY = 86_400


def readmission_label() -> Column:
    """Return 1 for a readmission within 30 days, otherwise 0."""
    return as_flag(F.col(OUTCOME) == EARLY_READMISSION)


def readmission_yes_no() -> Column:
    """Return 'Yes' for a readmission within 30 days, otherwise 'No'."""
    return _yes_or_no(F.col(OUTCOME) == EARLY_READMISSION)


def replace_level(column: Column, old: str, new: str) -> Column:
    """Replace values that exactly match ``old`` with ``new``."""
    return F.when(column == old, new).otherwise(column)


def fill_unknown(column: Column) -> Column:
    """Replace the ``UNKNOWN`` placeholder with an explicit ``MISSING`` category."""
    return replace_level(column, UNKNOWN, MISSING)


def merged_lab_result(name: str) -> Column:
    """Merge the two highest levels of the named lab result column."""
    return replace_level(F.col(name), *MERGED_LAB_LEVELS[name])


def diagnosis_group(code: Column, diabetes_group: str = DIABETES_GROUP) -> Column:
    """Map an ICD-9 code to its disease group, ignoring spaces around numeric codes. Never returns null."""
    group_lookup = [None] * max(upper for _, upper in DISEASE_RANGES.values())
    for group, (lower, upper) in DISEASE_RANGES.items():
        group_lookup[lower:upper] = [group] * (upper - lower)
    numeric_code = code.try_cast("double")
    numeric_code_group = F.coalesce(
        F.map_from_arrays(
            typed_literal(list(SYMPTOM_GROUPS), "array<double>"),
            typed_literal(list(SYMPTOM_GROUPS.values()), "array<string>"),
        )[numeric_code],
        F.get(
            typed_literal(group_lookup, "array<string>"), numeric_code.try_cast("int")
        ),
        F.lit(OTHER),
    )
    rules = [
        (code.isNull() | code.isin(UNKNOWN, MISSING), MISSING),
        (code.contains(DIABETES_CODE), diabetes_group),
        (code.rlike(r"\A *[0-9]+(\.[0-9]+)? *\z"), numeric_code_group),
    ]
    return first_match(rules, OTHER)


def diabetic_flag() -> Column:
    """Return 'Yes' if any diagnosis of the stay contains the diabetes code, otherwise 'No'."""
    return _yes_or_no(any_of(F.col(name).contains(DIABETES_CODE) for name in DIAGNOSES))


def age_group() -> Column:
    """Bucket age into '<30', '30-60' or '>60' (the default for all other values)."""
    return _map_to_group("age", AGE_GROUPS, ">60")


def race_group() -> Column:
    """Encode race as Caucasian (0), African American (1), unknown (2) or other (3)."""
    return _map_to_group("race", RACE_GROUPS, "3")


def specialty_group() -> Column:
    """Encode medical specialty by its first substring match in ``SPECIALTY_GROUPS`` (0 to 4), or 5 if none match."""
    specialty = F.col("medical_specialty")
    return first_match(
        (
            (specialty.contains(keyword), group)
            for group, keyword in SPECIALTY_GROUPS.items()
        ),
        "5",
    )


def admission_group() -> Column:
    """Encode admission source as referral (0), emergency room (1) or other (2)."""
    return _map_to_group("admission_source_id", ADMISSION_GROUPS, "2")


def discharge_group() -> Column:
    """Encode discharge disposition as home (1) or other (0)."""
    return F.when(F.col(DISCHARGE) == 1, "1").otherwise("0")


def inpatient_group() -> Column:
    """Encode prior inpatient visits as at most one (0) or any other value (1)."""
    return F.when(F.col("number_inpatient") <= 1, "0").otherwise("1")


def emergency_group() -> Column:
    """Encode prior emergency visits as fewer than six (0) or any other value (1)."""
    return F.when(F.col("number_emergency") < 6, "0").otherwise("1")


COARSE_RECODES = {
    "age_group": age_group,
    "race_group": race_group,
    "specialty_group": specialty_group,
    "admission_group": admission_group,
    "discharge_group": discharge_group,
    "inpatient_group": inpatient_group,
    "emergency_group": emergency_group,
    "diabetic": diabetic_flag,
}


def utc_day(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / _SECONDS_PER_DAY).cast("int")
    )


def _yes_or_no(condition: Column) -> Column:
    return F.when(condition, "Yes").otherwise("No")


def _map_to_group(
    col_name: str, groups: Mapping[str, Sequence], default: str
) -> Column:
    return first_match(
        ((F.col(col_name).isin(*members), group) for group, members in groups.items()),
        default,
    )
