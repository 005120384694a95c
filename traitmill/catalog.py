"""Schema definitions for the association catalog and its derived tables."""

from traitmill.sources.csv_layouts import CsvField

# The header of a standard catalog file.
CATALOG_HEADER = (
    "ADDED",
    "STUDY",
    "DISEASE/TRAIT",
    "INITIAL SAMPLE SIZE",
    "CHR_ID",
    "CHR_POS",
    "MAPPED_GENE",
    "SNPS",
    "SNP_ID_CURRENT",
    "CONTEXT",
    "INTERGENIC",
    "RISK ALLELE FREQUENCY",
    "P-VALUE",
    "PVALUE_MLOG",
    "OR or BETA",
    "95% CI (TEXT)",
    "REPLICATED",
)

# Fields used in the analysis: CSV header name, column name and data type.
ANALYSIS_FIELDS = (
    CsvField("initial sample size", "initial_sample_size", "string"),
    CsvField("snps", "snps", "string"),
    CsvField("p-value", "p_value", "double"),
    CsvField("pvalue_mlog", "pvalue_mlog", "double"),
    CsvField("or or beta", "or_or_beta", "double"),
    CsvField("95% ci (text)", "ci_text", "string"),
    CsvField("risk allele frequency", "risk_allele_frequency", "string"),
    CsvField("context", "context", "string"),
    CsvField("intergenic", "intergenic", "int"),
    CsvField("snp_id_current", "snp_id_current", "string"),
    CsvField("disease/trait", "disease_trait", "string"),
)

# A record with a null in any of these columns is incomplete.
REQUIRED_COLUMNS = (
    "initial_sample_size",
    "or_or_beta",
    "ci_text",
    "context",
    "intergenic",
    "snp_id_current",
)

TRAIT = "disease_trait"
ANALYSIS_COLUMNS = tuple(field.column for field in ANALYSIS_FIELDS)
ANALYSIS_SCHEMA = ", ".join(
    f"{field.column} {field.data_type}" for field in ANALYSIS_FIELDS
)
TEXT_COLUMNS = tuple(
    field.column for field in ANALYSIS_FIELDS if field.data_type == "string"
)
NUMBER_COLUMNS = tuple(name for name in ANALYSIS_COLUMNS if name not in TEXT_COLUMNS)
PREDICTOR_COLUMNS = tuple(name for name in ANALYSIS_COLUMNS if name != TRAIT)

# PCA score columns: the first ten are model features and the last is the regression target.
SCORES = tuple(f"pc{component}" for component in range(1, len(ANALYSIS_COLUMNS) + 1))
FEATURES = SCORES[:-1]
TARGET = SCORES[-1]
