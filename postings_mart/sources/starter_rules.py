"""Default rule tables, used when the input folder does not provide its own."""

from postings_mart.schemas import (
    POSTCODE_AREAS,
    REJECTED_TITLES,
    SKILL_ALIASES,
    SKILL_TERMS,
)

# Skills in the UK data job market, by category.
SKILL_GROUPS = {
    "programming_languages": ("python", "java", "r", "scala", "SQL"),
    "databases": (
        "sql",
        "mysql",
        "postgresql",
        "postgres",
        "mongodb",
        "oracle",
        "sql server",
        "dynamodb",
        "Parquet",
        "snowflake",
        "bigquery",
    ),
    "cloud_devops": (
        "aws",
        "azure",
        "gcp",
        "google cloud",
        "Data Factory",
        "Synapse",
        "terraform",
        "ansible",
        "jenkins",
        "gitlab",
        "S3",
        "Glue",
        "Lambda",
        "Redshift",
        "Athena",
        "Fabric",
    ),
    "data_ml": (
        "apache spark",
        "dbt",
        "tensorflow",
        "pytorch",
        "scikit-learn",
        "pandas",
        "numpy",
        "matplotlib",
        "jupyter",
        "spark",
        "hadoop",
        "kafka",
        "airflow",
        "databricks",
        "mlflow",
    ),
    "bi_analytics": ("tableau", "power bi", "looker", "qlik", "excel"),
    "other_tools": (
        "gi hub",
        "jira",
        "git",
        "bash",
        "powershell",
        "vim",
        "ci/cd",
        "intellij",
        "selenium",
        "cypress",
        "jest",
        "pytest",
        "junit",
        "postman",
    ),
}

# Maps alternative spellings of a skill to its canonical name.
ALIASES = {
    "powerbi": "power bi",
    "power-bi": "power bi",
    "ms power bi": "power bi",
    "microsoft power bi": "power bi",
    "postgres": "postgresql",
    "postgre": "postgresql",
    "k8s": "kubernetes",
    "k8": "kubernetes",
    "js": "javascript",
    "java script": "javascript",
    "ci cd": "ci/cd",
    "cicd": "ci/cd",
    "continuous integration": "ci/cd",
    "continuous deployment": "ci/cd",
    "data-science": "data science",
    "datascience": "data science",
    "data-analysis": "data analysis",
    "dataanalysis": "data analysis",
}

# Maps UK postcode prefixes to the location used in reports.
POSTCODE_CITIES = {
    "AL": "Aldershot",
    **{f"B{district}": "Birmingham" for district in range(1, 50)},
    "BA": "Bath",
    "BB": "Blackburn",
    "BD": "Bradford",
    "BH": "Bournemouth",
    "BL": "Bolton",
    "BN": "Brighton",
    "BR": "Bromley",
    "BS": "Bristol",
    "BT": "Belfast",
    "CA": "Carlisle",
    "CB": "Cambridge",
    "CF": "Cardiff",
    "CH": "Chester",
    "CM": "Chelmsford",
    "CO": "Colchester",
    "CR": "Croydon",
    "CT": "Canterbury",
    "CV": "Coventry",
    "CW": "Crewe",
    "DA": "Dartford",
    "DD": "Dundee",
    "DE": "Derby",
    "DG": "Dumfries",
    "DH": "Sunderland",
    "DL": "Darlington",
    "DN": "Doncaster",
    "DT": "Dorchester",
    "DY": "Dudley",
    "E": "London",
    "EC": "London",
    "ED": "Edinburgh",
    "EH": "Edinburgh",
    "EN": "Enfield",
    "EX": "Exeter",
    "FK": "Falkirk",
    "FY": "Fylde",
    "G": "Glasgow",
    "GL": "Gloucester",
    "GU": "Guildford",
    "HA": "Harrow",
    "HD": "Huddersfield",
    "HG": "Harrogate",
    "HP": "Hemel Hempstead",
    "HR": "Hereford",
    "HS": "Hebrides",
    "HU": "Hull",
    "HX": "Halifax",
    "IG": "Ilford",
    "IP": "Ipswich",
    "IV": "Inverness",
    "JE": "Jersey",
    "KA": "Kilmarnock",
    "KT": "Kingston",
    "KY": "Kirkcaldy",
    "L": "Liverpool",
    "LA": "Lancaster",
    "LD": "Llandrindod Wells",
    "LE": "Leicester",
    "LN": "Lincoln",
    "LS": "Leeds",
    "LU": "Luton",
    "M": "Manchester",
    "ME": "Medway",
    "MK": "Milton Keynes",
    "ML": "Motherwell",
    "N": "London",
    "NE": "Newcastle",
    "NG": "Nottingham",
    "NN": "Northampton",
    "NP": "Newport",
    "NR": "Norwich",
    "NW": "London",
    "OL": "Oldham",
    "OX": "Oxford",
    "PA": "Paisley",
    "PE": "Peterborough",
    "PH": "Perth",
    "PL": "Plymouth",
    "PN": "Penrith",
    "PO": "Portsmouth",
    "PR": "Preston",
    "RG": "Reading",
    "RH": "Redhill",
    "RM": "Romford",
    "S": "Sheffield",
    "SA": "Swansea",
    "SE": "London",
    "SG": "Stevenage",
    "SK": "Stockport",
    "SL": "Slough",
    "SM": "Sutton",
    "SN": "Swindon",
    "SO": "Southampton",
    "SP": "Salisbury",
    "SR": "Sunderland",
    "SS": "Southend",
    "ST": "Stoke-on-Trent",
    "SW": "London",
    "SY": "Shrewsbury",
    "TA": "Taunton",
    "TD": "Galashiels",
    "TF": "Telford",
    "TN": "Tonbridge",
    "TR": "Truro",
    "TS": "Middlesbrough",
    "TW": "Twickenham",
    "TY": "Tywyn",
    "UB": "Uxbridge",
    "UL": "Ullapool",
    "W": "London",
    "WA": "Warrington",
    "WC": "London",
    "WD": "Watford",
    "WF": "Wakefield",
    "WN": "Wigan",
    "WR": "Worcester",
    "WS": "Walsall",
    "WV": "Wolverhampton",
    "YO": "York",
    "ZE": "Shetland",
}

# Common false positives in searches for data jobs, used as negative examples for the title model.
OFF_TOPIC_TITLES = (
    "Accountant",
    "Management Accountant",
    "Financial Accountant",
    "Account Manager",
    "Account Executive",
    "Account Handler",
    "Fabric Technician",
    "Fabric Engineer",
    "Fabric Supervisor",
    "Billing Assistant",
    "Billing Manager",
    "Billing Clerk",
    "Administrator",
    "Office Administrator",
    "System Administrator",
    "Receptionist",
    "HR Administrator",
    "Finance Administrator",
    "Sales Executive",
    "Business Development Manager",
    "Sales Manager",
    "Trainee Accountant",
    "Junior Accountant",
    "Accounts Assistant",
    "Fabric Maintenance Engineer",
    "Building Maintenance Engineer",
    "Fabric Cutter",
    "Fabric Supervisor",
    "Warehouse Manager",
)

_TERMS = [
    (category, term) for category, terms in SKILL_GROUPS.items() for term in terms
]

STARTER_ROWS = {
    SKILL_TERMS.name: [(term_id, *entry) for term_id, entry in enumerate(_TERMS, 1)],
    SKILL_ALIASES.name: list(ALIASES.items()),
    POSTCODE_AREAS.name: list(POSTCODE_CITIES.items()),
    REJECTED_TITLES.name: list(enumerate(OFF_TOPIC_TITLES, 1)),
}
