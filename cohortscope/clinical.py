"""Exam schema, feature groups, validation rules and clinical thresholds."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

KEY_COL = "exam_id"
SITE_COL = "site_id"
LABEL_COL = "heart_disease"

CLINICAL_SCHEMA = StructType(
    [
        StructField("age", IntegerType()),
        StructField("sex", StringType()),
        StructField("chest_pain_type", StringType()),
        StructField("resting_bp", IntegerType()),
        StructField("cholesterol", IntegerType()),
        StructField("fasting_bs", IntegerType()),
        StructField("resting_ecg", StringType()),
        StructField("max_hr", IntegerType()),
        StructField("exercise_angina", StringType()),
        StructField("oldpeak", DoubleType()),
        StructField("st_slope", StringType()),
        StructField(LABEL_COL, IntegerType()),
    ]
)

CLINICAL_COLUMNS = tuple(CLINICAL_SCHEMA.names)
FEATURES = tuple(name for name in CLINICAL_COLUMNS if name != LABEL_COL)
NUMERIC_FEATURES = ("age", "resting_bp", "cholesterol", "max_hr", "oldpeak")
STRING_FEATURES = (
    "sex",
    "chest_pain_type",
    "resting_ecg",
    "exercise_angina",
    "st_slope",
)
NUMERIC_CODED_FEATURES = ("fasting_bs",)
CATEGORICAL_FEATURES = STRING_FEATURES + NUMERIC_CODED_FEATURES

# Maps the CamelCase headers common in standalone CSV files to the canonical column names.
HEADER_ALIASES = {
    "Age": "age",
    "Sex": "sex",
    "ChestPainType": "chest_pain_type",
    "RestingBP": "resting_bp",
    "Cholesterol": "cholesterol",
    "FastingBS": "fasting_bs",
    "RestingECG": "resting_ecg",
    "MaxHR": "max_hr",
    "ExerciseAngina": "exercise_angina",
    "Oldpeak": "oldpeak",
    "ST_Slope": "st_slope",
    "HeartDisease": LABEL_COL,
}

# The most discriminative features, which get per-class breakdown tables.
TOP_CATEGORICAL_FEATURES = ("chest_pain_type", "st_slope", "exercise_angina")
TOP_NUMERIC_FEATURES = ("max_hr", "oldpeak", "age")

# Blood markers included in nearly every lab panel.
ROUTINE_MARKERS = (
    "glucose",
    "hdl",
    "triglycerides",
    "creatinine",
    "urea",
    "sodium",
    "potassium",
    "hemoglobin",
    "dilution",
)

# Columns that must be positive, where sites use 0 as a sentinel for "not measured", and columns
# where zero is valid but negative values are not.
ZERO_AS_MISSING_COLUMNS = ("resting_bp", "cholesterol")
NON_NEGATIVE_COLUMNS = ("oldpeak",)

# Display names of the two classes.
CLASS_NAMES = {0: "No Heart Disease (0)", 1: "Heart Disease (1)"}

# Categories of each string feature. A category's zero-based index is its standard code.
STANDARD_CODES = {
    "sex": ("F", "M"),
    "chest_pain_type": ("ATA", "NAP", "ASY", "TA"),
    "resting_ecg": ("Normal", "ST", "LVH"),
    "exercise_angina": ("N", "Y"),
    "st_slope": ("Up", "Flat", "Down"),
}

# Accepted spellings of the two binary string features.
BINARY_SYNONYMS = {
    "sex": {"M": 1, "Male": 1, "F": 0, "Female": 0},
    "exercise_angina": {"Y": 1, "Yes": 1, "N": 0, "No": 0},
}

# Maps each clinical flag to its source column and inclusive lower threshold.
FLAG_THRESHOLDS = {
    "cholesterol_high": ("cholesterol", 240),
    "resting_bp_high": ("resting_bp", 130),
    "age_50_plus": ("age", 50),
    "oldpeak_high": ("oldpeak", 1.0),
}

# Sort key for an exam's messages. The message with the highest key is the latest version.
VERSION_ORDER = ("sent_at", "message_id")


def masking_rules() -> dict[str, Column]:
    """Return per-column predicates for values to null out: sentinel zeros and invalid negatives."""
    zero_rules = {name: F.col(name) == 0 for name in ZERO_AS_MISSING_COLUMNS}
    return zero_rules | {name: F.col(name) < 0 for name in NON_NEGATIVE_COLUMNS}


def validity_rules() -> dict[str, Column]:
    """Return per-column predicates for invalid values, a superset of the masked values."""
    return masking_rules() | {
        name: F.col(name) <= 0 for name in ZERO_AS_MISSING_COLUMNS
    }
