"""The atopic dermatitis (AD) severity study, expressed as data.

Operators are generic; this module holds the code lists, drug classes,
potency tiers, severity definitions and exclusion reasons that configure them
for the AD severity genome-wide association study.
"""

from __future__ import annotations

from cohortspark.sources.tables import CLASS_COLUMNS

# Case codes by field: any ICD-10 diagnosis (41270) L20, L20.8, L20.9, and the
# self-reported illness code for eczema/dermatitis (20002) 1452.
CASE_CODES: dict[int, tuple[str, ...]] = {
    41270: ("L20", "L208", "L209"),
    20002: ("1452",),
}

# Column of each case criterion in the case table, by field.
CASE_FIELD_FLAGS = {41270: "icd10", 20002: "self_report"}

# Name of the primary-care diagnosis code lists in the codings table.
GP_DIAGNOSIS_LIST = "atopic_dermatitis"
GP_CODE_SYSTEMS = ("read_2", "read_3")

# Hospital codes that mark severity ("OTHER"): phototherapy procedures
# (OPCS-4, field 41272), primary ICD-10 AD diagnoses (41202) and primary
# ICD-9 AD diagnoses (41203).
HOSPITAL_SEVERITY_CODES: dict[int, tuple[str, ...]] = {
    41272: ("S121", "S122", "S123", "S124", "S128", "S129"),
    41202: ("L20", "L208", "L209"),
    41203: ("691", "6918", "69180"),
}

# Report label of each hospital field.
HOSPITAL_FIELD_LABELS = {
    41272: "Phototherapy",
    41202: "Primary diagnosis - ICD10 code",
    41203: "Primary diagnosis - ICD9 code",
}

# The bare parent procedure code that exact matching of phototherapy misses.
PHOTOTHERAPY_PARENT = (41272, "S12")

# Code dictionary used for each coded field.
FIELD_CODING_SYSTEM = {
    41270: "icd10",
    41202: "icd10",
    41203: "icd9",
    41272: "opcs4",
    20002: "self_report_illness",
    20003: "self_report_medication",
}

SELF_REPORT_MEDICATION_FIELD = 20003

DRUG_CLASSES: tuple[str, ...] = CLASS_COLUMNS

SYSTEMIC_CLASSES = ("methotrexate", "ciclosporin", "azathioprine", "mycophenolate")

# Repeat-treatment criteria: label -> classes that count towards it (a potency
# tier or a stronger one).
REPEAT_CRITERIA: dict[str, tuple[str, ...]] = {
    "super_potent_steroids_x2": ("super_potent_steroids",),
    "potent_steroids_x2": ("potent_steroids", "super_potent_steroids"),
}

# Upper-case report labels of the repeat criteria in primary-care reports.
REPEAT_REPORT_LABELS = {
    "super_potent_steroids_x2": "SUPER POTENT STEROIDS x2",
    "potent_steroids_x2": "POTENT STEROIDS OR SUPER POTENT STEROIDS",
}

def class_report_label(drug_class: str) -> str:
    """Upper-case label of a class in primary-care reports, '_' shown as spaces."""
    return drug_class.replace("_", " ").upper()


OTHER = "OTHER"

# Evidence sources of drug criteria and their report labels.
SOURCE_LABELS = {"gp": "GP prescription", "sr": "Self-report"}

# Severity definitions d1..d10. Each item is a drug class, a repeat label,
# OTHER (any hospital severity code) or another definition, whose criteria
# are included.
DEFINITIONS: dict[str, tuple[str, ...]] = {
    "d1": SYSTEMIC_CLASSES,
    "d2": SYSTEMIC_CLASSES + ("topical_steroids", "topical_calcineurin_inhibitors"),
    "d3": ("d2", "topical_coal_tar", "topical_zinc", "topical_ichthammol"),
    "d4": SYSTEMIC_CLASSES + (OTHER,),
    "d5": SYSTEMIC_CLASSES + ("super_potent_steroids",),
    "d6": ("d5", "potent_steroids"),
    "d7": SYSTEMIC_CLASSES + ("super_potent_steroids_x2",),
    "d8": SYSTEMIC_CLASSES + ("potent_steroids_x2",),
    "d9": ("d8", OTHER),
    "d10": ("d7", OTHER),
}

# The definitions carried into the association analysis.
ANALYSED_PHENOTYPES = {"severe": "d4", "mod_severe": "d9"}

EXCLUSION_REASONS = (
    "non_white_british", "non_europeans", "minimal_relateds", "highly_relateds",
    "sex_mismatch", "sex_chr_aneuploidy", "het_miss_outliers", "combined",
)
STANDARD_EXCLUSIONS = ("sex_mismatch", "sex_chr_aneuploidy", "het_miss_outliers")
# The default keeps relatives and removes non-Europeans.
DEFAULT_EXCLUSIONS = STANDARD_EXCLUSIONS + ("non_europeans",)
EXCLUSION_SCENARIOS: dict[str, tuple[str, ...]] = {
    "standard": STANDARD_EXCLUSIONS,
    "relatives": STANDARD_EXCLUSIONS + ("minimal_relateds",),
    "non_europeans": STANDARD_EXCLUSIONS + ("non_europeans",),
    "relatives_non_europeans": STANDARD_EXCLUSIONS + ("minimal_relateds", "non_europeans"),
}

DEFAULT_MIN_MAF = 0.01

# Calendar year at which covariate ages are computed (age = year - birth year).
# Fixed rather than read from the clock so that reruns give the same files.
DEFAULT_AS_OF_YEAR = 2024


def expand_definition(name: str) -> tuple[str, ...]:
    """Criteria of a definition with nested definitions replaced by theirs."""
    out: list[str] = []
    for item in DEFINITIONS[name]:
        for criterion in (expand_definition(item) if item in DEFINITIONS else (item,)):
            if criterion not in out:
                out.append(criterion)
    return tuple(out)


def hospital_variables() -> list[tuple[str, str]]:
    """``(code, report label)`` of every hospital severity code, in order."""
    return [(code, HOSPITAL_FIELD_LABELS[field]) for field, codes in HOSPITAL_SEVERITY_CODES.items()
            for code in codes]


def evidence_variables() -> list[tuple[str, str]]:
    """All (source, variable) pairs of the merged evidence table, in order.

    Primary care ('gp') and self-report ('sr') each give the 15 classes and the
    two repeat labels; 'hospital' gives one variable per severity code.
    """
    per_source = list(DRUG_CLASSES) + list(REPEAT_CRITERIA)
    out = [("gp", v) for v in per_source] + [("sr", v) for v in per_source]
    out += [("hospital", code) for code, _ in hospital_variables()]
    return out


def criterion_phenotype(criterion: str) -> str:
    """Report category of a drug criterion."""
    return "Systemics" if criterion in SYSTEMIC_CLASSES else "Topicals"


def definition_criteria() -> dict[str, list[tuple[str, str]]]:
    """Per definition, the ``(source, variable)`` evidence any of which meets it.

    Drug and repeat criteria are met by either source, each within its own
    source; OTHER is met by any hospital severity code.
    """
    out: dict[str, list[tuple[str, str]]] = {}
    for name in DEFINITIONS:
        pairs: list[tuple[str, str]] = []
        for criterion in expand_definition(name):
            if criterion == OTHER:
                pairs += [("hospital", code) for code, _ in hospital_variables()]
            else:
                pairs += [(source, criterion) for source in SOURCE_LABELS]
        out[name] = pairs
    return out
