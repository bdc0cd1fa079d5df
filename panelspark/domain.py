"""Domain constants for the literacy assessment, shared by all jobs."""

YEARS = (2023, 2024, 2025)
TRAIN_YEAR = 2024
TEST_YEAR = 2025

# Minimum score for a student to be classified as literate.
LITERACY_THRESHOLD = 743
# A municipality is at educational risk if its literacy rate is below this percentage.
RISK_THRESHOLD = 50
# Inclusive upper bounds of literacy levels 0 to 4; anything higher is level 5.
LEVEL_THRESHOLDS = (40, 50, 60, 70, 80)

# School networks by code. Published results also use 5 for all public schools combined.
NETWORKS = {1: "Federal", 2: "Estadual", 3: "Municipal", 4: "Privada"}
TESTED_NETWORKS = (2, 3)
MUNICIPAL_NETWORK = 3
PUBLIC_NETWORK = 5

# Regions keyed by the first digit of the two-digit state code.
REGIONS = {1: "Norte", 2: "Nordeste", 3: "Sudeste", 4: "Sul", 5: "Centro-Oeste"}

MUNICIPALITY_KEYS = ("id_uf", "id_municipio")
MUNICIPALITY_YEAR_KEYS = ("ano", *MUNICIPALITY_KEYS)

SEED = 42
