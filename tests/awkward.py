"""Generators for small test tables that consist mostly of edge cases.

All employers, URLs and text are synthetic, and many values are intentionally malformed.
"""

from __future__ import annotations

import csv
import html
import io
import random
from datetime import datetime, timedelta

from hirelens.vocabulary import HEADER_VARIANTS

NBSP = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
CARD_OPEN_TAG = '<li class="clearfix job-bx wht-shd-bx">'

_MISSING_VALUES = [None, "", " ", "N/A", " N/A ", "null", "nan"]
_SKILL_TEXTS = [
    None,
    "",
    "  ",
    "[]",
    "[ ]",
    "[,]",
    "[None]",
    "['']",
    "[' ']",
    "['sql', 'sql', 'SQL']",
    "['a,b', \"it's\", 365, None, 0,]",
    "['it\\'s', 'back\\\\slash']",
    "[sql, python]",
    "['sql'",
    "['sql'] and more",
    "['sql' 'r']",
    f"{NBSP}['python']{WIDE_SPACE}",
    "sql,, excel ,",
    "['a', ', ', 'b']",
    "Not Listed",
    "['Not Listed', 'r']",
    "not available",
    "N/A",
    "node.js, pl/sql, ÉTL, qlik, Oracle SQL",
    "['\N{FULLWIDTH TILDE}', '\N{ROCKET}']",
    "['[x]', 'a\nb']",
    "[-1]",
    "[\n'go' ,\t'r'\n]",
]
_SKILLS = "sql python excel r tableau aws spark word go sas azure looker dbt java c git sh".split()
_RAW_VALUES = {
    "job_title": [
        "Data Analyst",
        f" Data{NBSP}\n Analyst ",
        'The "Best", Analyst',
        "#1",
        "\x1f",
    ],
    "company_name": ["Acme", "ACME  Ltd", "Back\\slash\\", f"{BOM}Acme", "line\rbreak"],
    "location": [
        "BENGALURU",
        "Las Vegas",
        "new york, NY",
        "/ Pune",
        "(tbd)",
        "a (b\nc) d",
        "none",
        "o'fallon (x)(y)",
        "SÃO paulo",
        "Not Mentioned",
        f"{NBSP}wfh",
        "noida/greater noida",
        "ज़ेनपुर",
        "3rd st",
    ],
    "salary": [
        "3 - 8 LPA",
        "3 to 8 lpa",
        "11 – 14 LPA",
        "7.50.000",
        "7.50.000 LPA",
        "$80K-$120K",
        "401k",
        "₹6,00,000",
        "100000",
        "100001",
        "About 125000.",
        "$45/hr",
        "2.675",
        "0.005",
        "Competitive",
        "9" * 400,
    ],
    "required_skills": _SKILL_TEXTS,
    "experience_level": [
        "0-2",
        "3",
        "2 - 5 yrs, 9 more",
        "10.5",
        "Fresher",
        "TEAM LEAD",
        "any",
    ],
    "job_description": [
        'Say "hi",\r\n\tthen\\',
        "\N{ROCKET} " * 200,
        "x" * 299 + " y",
        '""',
        "\r",
    ],
    "posting_date": ["Posted today", " 3 days\r\nago ", "a\rb"],
    "scraped_date": [
        "2024-07-01",
        "2024-07-02",
        "2024-07-09",
        "2024-08-01",
        "2024-02-30",
        "2024-7-1",
    ],
    "source_url": [
        *(f"https://jobs.example/{n}" for n in range(6)),
        "ftp://jobs.example",
    ],
    "source_portal": ["Portal", " portal\t"],
}


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    raw_postings = [_random_raw_posting(rng) for _ in range(300)]
    return {
        "external_postings": [
            _random_external_posting(rng, index) for index in range(-3, 600)
        ],
        "raw_postings": [*raw_postings, *rng.choices(raw_postings, k=40), {}, {}],
        "csv_files": [
            _random_csv_file(rng, file_id, raw_postings) for file_id in range(30)
        ],
        **_generate_crawl_tables(rng),
    }


def _generate_crawl_tables(rng: random.Random) -> dict[str, list[dict]]:
    """Generate random crawls, plus a three-page crawl that hits each stop condition on page 2."""
    crawls = [_random_crawl(rng, crawl_id) for crawl_id in range(30)]
    pages = [_random_page(rng, page_id) for page_id in range(260)]
    faults = [
        {},
        {"page_no": 9},
        {"http_status": None},
        {"http_status": 400},
        {"html": CARD_OPEN_TAG},
    ]
    for crawl_id, fault in enumerate(faults, 100):
        crawls.append(_random_crawl(rng, crawl_id) | {"max_pages": 3})
        valid_page = {
            "crawl_id": crawl_id,
            "http_status": 200,
            "html": f"{CARD_OPEN_TAG}<h2>Cook</h2>",
        }
        for page_no, overrides in enumerate([{}, fault, {}], 1):
            pages.append(
                _random_page(rng, len(pages))
                | valid_page
                | {"page_no": page_no}
                | overrides
            )
    return {"crawls": crawls, "search_pages": pages}


def _random_external_posting(rng: random.Random, index: int) -> dict:
    day = datetime(2023, 1, 1) + timedelta(
        days=rng.choice([0, 30, 60, 61, 70, 400, 430, 1100])
    )
    posted_at = str(day + timedelta(seconds=rng.choice([0, 0, 1, 9000])))
    invalid_dates = [
        None,
        "",
        "2023-02-30 00:00:00",
        "2023-01-01",
        f"{posted_at} ",
        "2023-01-01 24:00:00",
    ]
    skills = repr(rng.choices(_SKILLS, range(len(_SKILLS), 0, -1), k=rng.randint(1, 4)))
    if rng.random() < 0.3:
        skills = rng.choice(_SKILL_TEXTS)
    if rng.random() < 0.05:
        posted_at, skills = "2023-06-15 12:00:00", None
    edge_case_salaries = [
        None,
        float("nan"),
        float("inf"),
        0.0,
        -5.0,
        22.5,
        9e6,
        60000.0,
        60001.0,
        40000.0,
    ]
    roles = ["Data Analyst"] * 9 + [
        None,
        "",
        "data analyst",
        "Sr. Lead",
        "Junior X",
        "A",
        "B",
        "C",
    ]
    return {
        "posting_id": index * 7,
        "job_title_short": rng.choice(roles),
        "job_title": rng.choice(
            [None, "Analyst", " ANALYST", "Sr. Analyst #4", "", "???"]
        ),
        "job_country": rng.choice(
            ["United States"] * 8 + [None, "", "United States ", "Chile"]
        ),
        "job_location": rng.choice([None, "", "Anywhere", "Austin, TX", "null", "N/A"]),
        "company_name": rng.choice(
            [None, "", "Acme", "Acme", "acme", *"BCDEFGHIJKLMNOPQR"]
        ),
        "job_skills": skills,
        "salary_year_avg": rng.choice(
            [*edge_case_salaries, *(rng.randint(50, 150) * 1e3,) * 8]
        ),
        "job_posted_date": rng.choice([posted_at] * 30 + invalid_dates),
        "job_work_from_home": rng.choice([True, True, False, None]),
        "job_no_degree_mention": rng.choice([True, None]),
        "job_health_insurance": None,
    }


def _random_raw_posting(rng: random.Random) -> dict:
    return {
        name: rng.choice(_MISSING_VALUES if rng.random() < 0.2 else values)
        for name, values in _RAW_VALUES.items()
    }


def _random_csv_file(
    rng: random.Random, file_id: int, raw_postings: list[dict]
) -> dict:
    known_headers = [
        (header, name)
        for name, aliases in HEADER_VARIANTS.items()
        for header in (name, *aliases)
    ]
    unknown_headers = [
        ("SALARY", "salary"),
        ("Notes, x", "location"),
        ("", "salary"),
        (" Role", "salary"),
    ]
    columns = rng.choices(known_headers + unknown_headers, k=rng.choice([1, 8, 25, 25]))
    records = [
        [row[name] for _, name in columns]
        for row in rng.sample(raw_postings, file_id % 9)
    ]
    records += [
        r for record in records[:2] for r in (record, record[:-1], [*record, ""], [])
    ]
    buffer = io.StringIO()
    writer = csv.writer(
        buffer,
        lineterminator=rng.choice(["\n", "\r\n"]),
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    writer.writerows([[header for header, _ in columns], *records] if file_id else [])
    body = buffer.getvalue().rstrip("\r\n") if file_id % 2 else buffer.getvalue()
    return {
        "file_id": file_id,
        "file_name": f"delivery-{file_id}.csv",
        "received_at": datetime(2024, 7, 1),
        "csv_text": rng.choice(["", BOM, "\n", f"{BOM}\r\n"]) + body,
    }


def _random_crawl(rng: random.Random, crawl_id: int) -> dict:
    return {
        "crawl_id": crawl_id,
        "search_query": rng.choice(["data analyst", ""]),
        "max_pages": rng.choice([-1, 0, 1, 2, 3, 3, 5, 5, 2**31 - 1]),
        "source_portal": rng.choice(["Portal", "NA"]),
        "started_at": datetime(2024, 3, rng.choice([9, 10]), 23, 59, 59),
    }


def _random_page(rng: random.Random, page_id: int) -> dict:
    page_html = "<html><body><h2>Results</h2><ul>"
    page_html += "".join(
        _random_card(rng) for _ in range(rng.choice([0, 2, 3, 3, 4, 4]))
    )
    page_html += "</ul></body>"
    if rng.random() < 0.15:
        page_html = page_html[: page_html.index(">", rng.randrange(len(page_html))) + 1]
    return {
        "page_id": page_id,
        "crawl_id": rng.randint(2, 31),
        "page_no": rng.choice([1, 1, 1, 2, 2, 2, 3, 3, 4, 0, -1, 2**31 - 1]),
        "url": "https://jobs.example/search",
        "fetched_at": datetime(2024, 3, 11),
        "http_status": rng.choice([200] * 10 + [302, 399, 400, 503, None]),
        "html": None if rng.random() < 0.04 else page_html,
    }


def _random_card(rng: random.Random) -> str:
    def random_value(column: str) -> str:
        return html.escape(rng.choice(_RAW_VALUES[column]) or "")

    link = rng.choice(
        [
            '<a href=" https://jobs.example/1?a=1&amp;b=2 ">',
            "<A HREF=/2>",
            '<a href="">',
            "<a>",
        ]
        + ["<a title=\"a > b\" href=' '>"]
    )
    titles = [
        random_value("job_title"),
        "Data <b>Analyst</b>",
        "A <!-- <h2> --> B",
        "1 < 2",
        "",
    ]
    title = rng.choice(titles)
    parts = [
        f'<header><h2>{link}{title}</a></h2><h3 class="x joblist-comp-name">{random_value("company_name")}'
        "</h3></header>",
        rng.choice(["loose text", "<!-- note -->", "<br>", "<img src=x/>", "", "", ""]),
        f"<div><label>About:</label><script>'<b>'</script><br>{random_value('job_description')}</div>",
        f'<ul class="top-jd-dtl"><li> </li><li>N/A</li><li>{random_value("experience_level")}</li></ul>',
        f'<p><i class="ico money-bag"></i>&#8377;{random_value("salary")} <em>gross</em></p>',
        f'<span class="Srp-Skills">no</span><SPAN class="">{random_value("location")}</SPAN>',
        f'<span class="srp-skills"> py<b>thon</b> ,,{random_value("required_skills")}</span>',
        "<span class=sim-posted>Posted&nbsp;today&nbsp;</span>",
    ]
    body = "".join(part for part in parts if rng.random() < 0.85)
    return rng.choice(
        [f"{CARD_OPEN_TAG}{body}</li>"] * 8
        + [
            f"<LI CLASS=' clearfix  job-bx\nwht-shd-bx '>{body}</LI>",
            f'<li class="job-bx clearfix wht-shd-bx">{body}</li>',
            f"<!-- {CARD_OPEN_TAG}<h2>Hidden</h2></li> -->",
            f"<script>'{CARD_OPEN_TAG}<h2>Hidden</h2></li>'</script>",
        ]
    )
