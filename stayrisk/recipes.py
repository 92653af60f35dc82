"""Feature preprocessing recipes for the readmission studies."""

from stayrisk.functions.recodes import DIABETES_GROUP
from stayrisk.operators.preparation import Recipe
from stayrisk.schema import (
    DIAGNOSES,
    DIAGNOSIS_GROUPS,
    DISCHARGE,
    IDS,
    LAB_RESULTS,
    OUTCOME,
    stay_columns_except,
)

# Columns with mostly missing values, and columns for drugs that no patient received.
SPARSE_COLUMNS = ("weight", "payer_code")
CONSTANT_COLUMNS = ("examide", "citoglipton")

_NON_FEATURE_COLUMNS = (*IDS, OUTCOME, *SPARSE_COLUMNS)


def standard_recipe(
    label_codes: bool = True,
    dummies: bool = False,
    deskew: bool = False,
    standardize: bool = False,
    diagnosis_groups: bool = False,
    diabetes_group: str = DIABETES_GROUP,
) -> Recipe:
    """Build the main recipe: drop sparse and constant columns, and treat missing values as their own category.

    ``dummies`` takes precedence over ``label_codes``. ``deskew`` fits a Box-Cox exponent per skewed
    measure, and ``diagnosis_groups`` replaces the three diagnosis codes with their disease groups.
    """
    replaced_cols, added_cols = (
        (DIAGNOSES, DIAGNOSIS_GROUPS) if diagnosis_groups else ((), ())
    )
    return Recipe(
        features=stay_columns_except(
            *_NON_FEATURE_COLUMNS, *CONSTANT_COLUMNS, *replaced_cols
        )
        + added_cols,
        filled=("race", "medical_specialty", *DIAGNOSES),
        deskew="boxcox" if deskew else None,
        standardize=standardize,
        encoding="dummies" if dummies else "labels" if label_codes else None,
        diabetes_group=diabetes_group,
    )


def compact_recipe(
    label_codes: bool = False, bin_inpatient: bool = False, deskew: bool = False
) -> Recipe:
    """Build the compact recipe: bin age into three groups and replace the diagnoses with a diabetes flag.

    ``deskew`` log-transforms skewed measures, and ``bin_inpatient`` bins the number of prior
    inpatient visits into two groups.
    """
    return Recipe(
        features=(*stay_columns_except(*_NON_FEATURE_COLUMNS, *DIAGNOSES), "diabetic"),
        coarsened=("age", "number_inpatient") if bin_inpatient else ("age",),
        deskew="log" if deskew else None,
        encoding="labels" if label_codes else None,
        left_as_text=("number_inpatient",) if bin_inpatient else (),
    )


CLEAN = standard_recipe(label_codes=False)
LINEAR = standard_recipe(dummies=True, deskew=True, diagnosis_groups=True)
TREE = standard_recipe(standardize=True)
STACKING = standard_recipe(deskew=True, diagnosis_groups=True)

EXPLORATORY = Recipe(
    features=stay_columns_except(
        *_NON_FEATURE_COLUMNS, *CONSTANT_COLUMNS, "medical_specialty"
    )
    + DIAGNOSIS_GROUPS,
    filled=("race", *DIAGNOSES),
    coarsened=LAB_RESULTS,
    standardize=True,
    encoding="labels",
)

REDUCED = Recipe(
    features=(DISCHARGE, "number_inpatient", "age", "time_in_hospital", "diag_1_group"),
    encoding="one_hot",
)
