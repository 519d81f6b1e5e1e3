"""Column lists, header names and the default keyword dictionary.

Everything here is a fixed fact of the two public sources (the recall API and the
outbreak CSV export) or of the pipeline's published table layouts.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 22 text fields of a recall record, in raw-table column order.
RECALL_FIELDS = [
    "status",
    "city",
    "state",
    "country",
    "classification",
    "product_type",
    "event_id",
    "recalling_firm",
    "address_1",
    "postal_code",
    "voluntary_mandated",
    "initial_firm_notification",
    "distribution_pattern",
    "recall_number",
    "product_description",
    "product_quantity",
    "reason_for_recall",
    "recall_initiation_date",
    "center_classification_date",
    "termination_date",
    "report_date",
    "code_info",
]

# The 17 outbreak export headers, in raw-table column order, with their raw column names.
OUTBREAK_HEADERS = {
    "Year": "year",
    "Month": "month",
    "State": "state",
    "Primary Mode": "primary_mode",
    "Etiology": "etiology",
    "Serotype or Genotype": "serotype_or_genotype",
    "Etiology Status": "etiology_status",
    "Setting": "setting",
    "Illnesses": "illnesses",
    "Hospitalizations": "hospitalizations",
    "Deaths": "deaths",
    "Food Vehicle": "food_vehicle",
    "Food Contaminated Ingredient": "food_contaminated_ingredient",
    "IFSAC Category": "ifsac_category",
    "Water Exposure": "water_exposure",
    "Water Type": "water_type",
    "Animal Type": "animal_type",
}
OUTBREAK_FIELDS = list(OUTBREAK_HEADERS.values())

# Texts that the CSV reader of the outbreak loader treats as a missing value
# (the empty field is missing too).
NA_TOKENS = [
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# Recall classifications accepted by the data checks.
ACCEPTED_CLASSIFICATIONS = ["Class I", "Class II", "Class III"]
# Classifications staging understands; anything else is set aside by the recall quarantine.
KNOWN_CLASSIFICATIONS = ["Class I", "Class II", "Class III", "Not Yet Classified"]

# Paging of the recall API: records per page and the offset at which paging stops.
PAGE_SIZE = 100
SKIP_CAP = 26_000

# Default match window in days; both ends are included.
MATCH_WINDOW_DAYS = 180

RECALL_RAW_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in RECALL_FIELDS]
    + [T.StructField("ingested_at", T.TimestampType())]
)
OUTBREAK_RAW_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in OUTBREAK_FIELDS]
    + [T.StructField("ingested_at", T.TimestampType())]
)
DICTIONARY_SCHEMA = T.StructType(
    [
        T.StructField("pathogen_keyword", T.StringType()),
        T.StructField("fda_keyword", T.StringType()),
        T.StructField("pathogen_category", T.StringType()),
    ]
)

# The seed keyword dictionary shipped with the pipeline:
# (pathogen_keyword, fda_keyword, pathogen_category), in seed-file order.
DEFAULT_DICTIONARY = [
    ("Salmonella", "Salmonella", "Bacterial"),
    ("Listeria", "Listeria", "Bacterial"),
    ("Escherichia coli", "E. coli", "Bacterial"),
    ("Escherichia coli", "Escherichia coli", "Bacterial"),
    ("Campylobacter", "Campylobacter", "Bacterial"),
    ("Clostridium", "Clostridium", "Bacterial"),
    ("Bacillus", "Bacillus", "Bacterial"),
    ("Staphylococcus", "Staphylococcus", "Bacterial"),
    ("Norovirus", "Norovirus", "Viral"),
    ("Hepatitis A", "Hepatitis A", "Viral"),
    ("Cyclospora", "Cyclospora", "Parasitic"),
    ("Cryptosporidium", "Cryptosporidium", "Parasitic"),
]

STG_RECALL_COLUMNS = [
    "recall_number",
    "status",
    "classification",
    "product_type",
    "product_description",
    "reason_for_recall",
    "recalling_firm",
    "city",
    "state",
    "country",
    "distribution_pattern",
    "voluntary_mandated",
    "recall_initiation_date",
    "report_date",
    "center_classification_date",
    "recall_year",
    "recall_month",
    "is_high_severity",
    "ingested_at",
]

STG_OUTBREAK_COLUMNS = [
    "outbreak_id",
    "outbreak_year",
    "outbreak_month",
    "state",
    "primary_mode",
    "pathogen_raw",
    "etiology_status",
    "setting",
    "food_vehicle",
    "food_contaminated_ingredient",
    "food_category",
    "illnesses",
    "hospitalizations",
    "deaths",
    "outbreak_date",
]

MATCH_COLUMNS = [
    "outbreak_id",
    "outbreak_date",
    "outbreak_year",
    "outbreak_month",
    "state",
    "pathogen_raw",
    "food_category",
    "illnesses",
    "hospitalizations",
    "deaths",
    "recall_number",
    "recall_initiation_date",
    "recalling_firm",
    "classification",
    "is_high_severity",
    "product_description",
    "reason_for_recall",
    "pathogen_category",
    "days_to_recall",
]
