"""Codebooks of the women's health survey, kept as plain data.

Every analysis attaches labels by looking a code up here, never by position,
so an absent or unknown code cannot shift the labels of the others.
"""

from __future__ import annotations

# Report states: state code -> state name, in the survey's own order.
REPORT_STATES: dict[int, str] = {
    8: "Rajasthan",
    10: "Bihar",
    18: "Assam",
    20: "Jharkhand",
    21: "Odisha",
    22: "Chhattisgarh",
    23: "Madhya Pradesh",
}

# ever_conceived: answer code -> label.
CONCEPTION_LABELS: dict[int, str] = {
    1: "Conceived",
    2: "Never conceived",
}

# illness_type: answer code -> label; 0 is a real category.
ILLNESS_LABELS: dict[int, str] = {
    0: "No Illness",
    1: "Diarrhoea",
    2: "Dysentery",
    3: "Acute Respiratory Infection",
    4: "Jaundice with Fever",
    5: "Fever with chill/rigors (Malaria etc.)",
    6: "Fever of Short Duration with Rashes",
    7: "Other Types of Fever",
    8: "Reproductive Tract Infection (RTI)",
    9: "Others",
}

# fp_method_used: family-planning method code -> label.
FP_METHOD_LABELS: dict[int, str] = {
    1: "Modern Method-Tubectomy",
    2: "Modern Method- Vasectomy",
    3: "Modern Method-Copper T/IUD",
    4: "Modern Method-Pills, Daily",
    5: "Modern Method- Pills, Weekly",
    6: "Modern Method-Emergency Contraceptive Pill",
    7: "Modern Method- Condom/Nirodh",
    8: "Modern Method- Other",
    9: "Traditional Method-Contraceptive Herbs",
    10: "Traditional Method- Rhythm/periodic abstinence",
    11: "Traditional Method- Withdrawal",
    12: "Traditional Method- Lactational Amenorrhoea Method",
    13: "Traditional Method- Other",
}

# Method codes whose label names a traditional (not modern) method.
TRADITIONAL_METHODS: tuple[int, ...] = (9, 10, 11, 12, 13)

# willing_to_get_pregnant: answer code -> label.
WILLINGNESS_LABELS: dict[int, str] = {
    1: "Now",
    2: "Later-Within 2 Years",
    3: "Later-2 years or more",
    4: "Do not want more children",
}

# rural: area code -> area name.
AREA_NAMES: dict[int, str] = {
    1: "rural",
    2: "urban",
}

# Answer columns read as measures (decimal numbers) and as codes (whole numbers).
MEASURE_COLUMNS: tuple[str, ...] = ("age", "age_at_first_conception")
CODE_COLUMNS: tuple[str, ...] = (
    "rural",
    "ever_conceived",
    "illness_type",
    "occupation_status",
    "highest_qualification",
    "fp_method_used",
    "willing_to_get_pregnant",
)

# The eight answer columns the analyses read, in survey order.
ANSWER_COLUMNS: tuple[str, ...] = (
    "age",
    "ever_conceived",
    "age_at_first_conception",
    "illness_type",
    "occupation_status",
    "highest_qualification",
    "fp_method_used",
    "willing_to_get_pregnant",
)

# Header names a delivered file must carry before its rows can be used.
REQUIRED_HEADER_COLUMNS: tuple[str, ...] = ("record_id",) + ANSWER_COLUMNS

# Every column of a raw survey line, as delivered.
RAW_COLUMNS: tuple[str, ...] = (
    "record_id",
    "state",
    "district_code",
    "rural",
    "age",
    "marital_status",
    "ever_conceived",
    "age_at_first_conception",
    "illness_type",
    "occupation_status",
    "highest_qualification",
    "fp_method_used",
    "willing_to_get_pregnant",
    "interviewed_at",
    "remarks",
)

# File base names start with this prefix followed by the two-digit state code.
FILE_NAME_PREFIX = "AHS_Woman_"
