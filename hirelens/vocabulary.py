"""Constants and lookup tables used to parse, normalize and classify job postings."""

# CSV cell values that are treated as null when they match the entire cell.
MISSING_MARKERS = (
    "",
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
)

# Placeholder labels for missing values.
NOT_AVAILABLE = "N/A"
DEFAULT_SKILLS = "Not Listed"
DEFAULT_EXPERIENCE = "Not Specified"
UNDISCLOSED_SALARY_BAND = "Not Disclosed"
UNKNOWN = "Unknown"
OTHER = "Other"

# Job descriptions are truncated to this many code points.
MAX_DESCRIPTION_LENGTH = 300

# Raw columns in schema order, mapped to their alternative source headers in priority order.
HEADER_VARIANTS = {
    "job_title": ("Role", "Job Title", "title"),
    "company_name": ("Company Name", "company"),
    "location": ("Location",),
    "salary": ("Salary",),
    "required_skills": ("Key Skill", "skills"),
    "experience_level": ("Experience",),
    "job_description": ("Job Description",),
    "posting_date": ("Posted Date",),
    "scraped_date": ("Extracted Date",),
    "source_url": ("More Detail",),
    "source_portal": (),
}

# Default values used to fill nulls in cleaned postings.
COLUMN_DEFAULTS = {
    "company_name": "Unknown Company",
    "location": UNKNOWN,
    "salary": NOT_AVAILABLE,
    "required_skills": DEFAULT_SKILLS,
    "experience_level": DEFAULT_EXPERIENCE,
    "job_description": "",
    "posting_date": NOT_AVAILABLE,
    "source_url": "",
    "source_portal": UNKNOWN,
    "country": OTHER,
}

# Lowercase values that indicate a missing location or missing skills.
MISSING_LOCATION_MARKERS = ("n/a", "not mentioned")
MISSING_SKILL_MARKERS = ("n/a", "not available")

# Canonical city names, mapped to the lowercase location prefixes that match them.
CITY_ALIASES = {
    "Bangalore": ("bangalore", "bengaluru", "blr"),
    "Mumbai": ("mumbai", "bombay"),
    "Delhi": ("delhi", "new delhi", "ncr"),
    "Hyderabad": ("hyderabad", "hyd"),
    "Pune": ("pune",),
    "Chennai": ("chennai", "madras"),
    "Kolkata": ("kolkata", "calcutta"),
    "Ahmedabad": ("ahmedabad",),
    "New York": ("new york city", "nyc"),
    "San Francisco": ("san francisco", "sf"),
    "Los Angeles": ("los angeles", "la"),
    "Seattle": ("seattle",),
    "Chicago": ("chicago",),
    "Austin": ("austin",),
    "Boston": ("boston",),
    "Remote": ("remote", "work from home", "wfh", "anywhere"),
}

# Countries, mapped to their canonical city names.
COUNTRY_CITIES = {
    "India": (
        "Bangalore",
        "Mumbai",
        "Delhi",
        "Hyderabad",
        "Pune",
        "Chennai",
        "Kolkata",
        "Ahmedabad",
        "Noida",
        "Gurgaon",
    ),
    "United States": (
        "New York",
        "San Francisco",
        "Los Angeles",
        "Seattle",
        "Chicago",
        "Austin",
        "Boston",
        "Atlanta",
        "Dallas",
    ),
    "Remote": ("Remote",),
}

# Canonical skill names, mapped to their aliases. Both are matched case-insensitively.
SKILL_ALIASES = {
    "Python": ("py", "python3"),
    "SQL": (),
    "MySQL": (),
    "PostgreSQL": ("postgres",),
    "NoSQL": (),
    "MongoDB": ("mongo",),
    "Oracle SQL": ("oracle",),
    "Excel": ("ms excel", "microsoft excel"),
    "Power BI": ("powerbi",),
    "Tableau": (),
    "Looker": (),
    "QlikView": ("qlik",),
    "AWS": ("amazon web services",),
    "GCP": ("google cloud",),
    "Azure": ("microsoft azure",),
    "Apache Spark": ("spark",),
    "PySpark": (),
    "Hadoop": (),
    "Apache Kafka": ("kafka",),
    "Apache Airflow": ("airflow",),
    "dbt": ("data build tool",),
    "Machine Learning": ("ml",),
    "Deep Learning": ("dl",),
    "NLP": ("natural language processing",),
    "TensorFlow": (),
    "PyTorch": (),
    "scikit-learn": ("sklearn",),
    "R": (),
    "Java": (),
    "Scala": (),
    "JavaScript": ("js",),
    "SAS": (),
    "SPSS": (),
    "pandas": (),
    "NumPy": (),
    "Matplotlib": (),
    "Seaborn": (),
}

# Technology categories, mapped to their canonical skill names.
SKILL_CATEGORIES = {
    "Programming": (
        "Python",
        "R",
        "Java",
        "Scala",
        "JavaScript",
        "pandas",
        "NumPy",
        "Matplotlib",
        "Seaborn",
    ),
    "Databases": ("SQL", "MySQL", "PostgreSQL", "NoSQL", "MongoDB", "Oracle SQL"),
    "Analyst Tools": (
        "Excel",
        "Power BI",
        "Tableau",
        "Looker",
        "QlikView",
        "SAS",
        "SPSS",
    ),
    "Cloud": ("AWS", "GCP", "Azure"),
    "Big Data": (
        "Apache Spark",
        "PySpark",
        "Hadoop",
        "Apache Kafka",
        "Apache Airflow",
        "dbt",
    ),
    "AI/ML": (
        "Machine Learning",
        "Deep Learning",
        "NLP",
        "TensorFlow",
        "PyTorch",
        "scikit-learn",
    ),
}

# Categories for the demand vs. salary chart, mapped to raw lowercase skill names.
CHART_CATEGORIES = {
    "Databases": ("sql", "oracle", "sql server"),
    "Analyst Tools": (
        "excel",
        "tableau",
        "power bi",
        "sas",
        "powerpoint",
        "word",
        "looker",
    ),
    "Programming": ("python", "r", "go", "javascript"),
    "Big Data": ("spark", "hadoop"),
    "Cloud": ("azure", "aws"),
}

# Salary bands with their exclusive upper bounds, in dollars per year.
SALARY_BANDS = (
    ("< $40K", 40_000),
    ("$40K – $70K", 70_000),
    ("$70K – $100K", 100_000),
    ("$100K – $140K", 140_000),
)
TOP_SALARY_BAND = "$140K+"

# Experience levels with their inclusive upper bounds, in years.
LEVELS_BY_YEARS = (("Entry Level", 1), ("Junior", 3), ("Mid Level", 6), ("Senior", 10))
TOP_EXPERIENCE_LEVEL = "Lead / Principal"

# Keywords for inferring the experience level from a requirement or job title. The first match wins.
REQUIREMENT_KEYWORDS = {
    "Entry Level": ("fresher", "entry"),
    "Senior": ("senior", "lead"),
}
TITLE_KEYWORDS = {
    "Senior": ("senior", "sr.", "lead", "principal", "staff"),
    "Entry Level": ("junior", "jr.", "associate", "entry"),
}
DEFAULT_TITLE_LEVEL = "Mid Level"

# Legal entity suffixes that are ignored when matching company names.
LEGAL_SUFFIXES = (
    "ag",
    "bv",
    "co",
    "company",
    "corp",
    "corporation",
    "gmbh",
    "inc",
    "incorporated",
    "limited",
    "llc",
    "llp",
    "lp",
    "ltd",
    "nv",
    "plc",
    "private",
    "pte",
    "pty",
    "pvt",
    "sa",
    "sarl",
    "srl",
)
