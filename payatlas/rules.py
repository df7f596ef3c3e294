"""Business rules: required fields, exclusions, job categories and display labels."""

# A record is incomplete if any of these fields is null.
REQUIRED_FIELDS = ("work_year", "salary", "country", "job_title")
# Filters never match nulls, so all of these must be non-null for a record to appear in a report.
REPORTED_FIELDS = (*REQUIRED_FIELDS, "experience_level")

# Known bad data: entire countries, and specific amounts within a country.
EXCLUDED_COUNTRIES = ("CD",)
EXCLUDED_ENTRIES = ({"country": "DZ", "salary_in_usd": 100000},)

# Job categories and their matching keywords, in priority order.
CATEGORY_KEYWORDS = (
    ("AI", ("ai", "artificial intelligence", "ml", "machine learning")),
    ("Data Engineer", ("data engineer", "data eng")),
    ("Data Science", ("data scientist", "data science")),
    ("Data Analyst", ("analyst",)),
    ("Data Architect", ("architect",)),
    ("Manager", ("manager",)),
    ("Product", ("product",)),
    ("Cloud", ("cloud",)),
    ("Director", ("director",)),
    ("Engineer", ("engineer",)),
)
DEFAULT_CATEGORY = "Autre"
CATEGORIES = (*(category for category, _ in CATEGORY_KEYWORDS), DEFAULT_CATEGORY)

# Display labels for coded survey answers.
EXPERIENCE_LABELS = {"EN": "Entry", "MI": "Mid", "SE": "Senior", "EX": "Exec"}
COMPANY_SIZE_LABELS = {"S": "Small", "M": "Medium", "L": "Large"}
WORK_MODE_LABELS = {0: "Présentiel", 50: "Hybride", 100: "Remote"}
CODE_LABELS = {
    "experience_level": EXPERIENCE_LABELS,
    "company_size": COMPANY_SIZE_LABELS,
    "remote_ratio": WORK_MODE_LABELS,
}
