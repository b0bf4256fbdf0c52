"""Unoptimised reference implementation of card extraction and crawl replay, using ``html.parser``."""

from __future__ import annotations

from html.parser import HTMLParser
from itertools import count
from xml.etree.ElementTree import Element, SubElement

from hirelens.sources.pages import CARD_FIELDS
from tests.support import read_parquet_rows


class _HtmlTreeParser(HTMLParser):
    """Build an element tree with text nodes as ``text`` elements and classes as ``is-*`` attributes."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.path = [Element("page")]
        self.feed(html)
        # Close an unterminated comment at the end of the page, or the parser would emit it as text.
        if self.rawdata.startswith("<!--"):
            self.feed("-->")
        self.close()

    def handle_starttag(self, tag, attrs):
        attributes = {name: value or "" for name, value in attrs}
        classes = attributes.get("class", "").split()
        attributes |= {
            "class": " ".join(classes),
            **{f"is-{name}": "" for name in classes},
        }
        attributes["about-money"] = str("money" in attributes["class"])
        element = SubElement(self.path[-1], tag, attributes)
        if tag not in ("br", "img", "meta"):
            self.path.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.path) if element.tag == tag
        ]
        if depths:
            del self.path[depths[-1] :]

    def handle_data(self, data):
        parent = self.path[-1]
        if parent.tag in ("script", "style"):
            return
        if len(parent) and parent[-1].tag == "text":
            parent[-1].text += data
        else:
            SubElement(parent, "text").text = data

    def handle_comment(self, data):
        SubElement(self.path[-1], "comment")


def _extract_text(element: Element, glue: str = "") -> str:
    return glue.join(node.strip() for node in element.itertext() if node.strip())


def _extract_field_candidates(card: Element) -> dict[str, list[str]]:
    """Return the candidate values for each field of a card, in priority order."""
    header = card.find(".//header")
    header_parent = next(
        (element for element in card.iter() if header in list(element)), []
    )
    siblings = [
        element for element in header_parent if element.tag not in ("text", "comment")
    ]
    next_siblings = siblings[siblings.index(header) + 1 :] if siblings else []
    skill_texts = [
        "".join(s.itertext()) for s in card.findall(".//span[@is-srp-skills]")[:1]
    ]
    skills = [
        ", ".join(p.strip() for p in text.split(",") if p.strip())
        for text in skill_texts
    ]
    detail_lists = card.findall(".//ul[@is-top-jd-dtl]")[:1]
    details = [
        _extract_text(item) for items in detail_lists for item in items.iter("li")
    ]
    links = [link.get("href") for link in card.find(".//h2").findall(".//a")[:1]]
    xpaths = {
        "job_title": ".//h2",
        "company_name": ".//h3[@is-joblist-comp-name]",
        "location": ".//span[@class='']",
        "salary": ".//i[@about-money='True']/..",
        "posting_date": ".//span[@is-sim-posted]",
    }
    return {
        name: [*map(_extract_text, card.findall(path))] for name, path in xpaths.items()
    } | {
        "required_skills": [text for text in skills if text],
        "experience_level": [text for text in details if text not in ("", "N/A")],
        "job_description": [
            _extract_text(element, " ")[:300] for element in next_siblings
        ],
        "source_url": [link.strip() for link in links if link],
    }


def _extract_icon_fields(card: Element) -> dict[str, list[str]]:
    icons = {"location": "icon-pin", "experience_level": "icon-case"}
    return {
        name: [*map(_extract_text, card.findall(f".//i[@is-{icons[name]}]/.."))]
        for name in icons
    }


def cards(html: str | None, use_icon_layout: bool = False) -> list[tuple]:
    """Return ``card_no`` and the fields of each card with a title, using the default or icon layout."""
    predicate = (
        "@is-job-bx" if use_icon_layout else "@class='clearfix job-bx wht-shd-bx'"
    )
    card_candidates = [
        _extract_field_candidates(card)
        | (_extract_icon_fields(card) if use_icon_layout else {})
        for card in _HtmlTreeParser(html or "").path[0].findall(f".//li[{predicate}]")
        if card.find(".//h2") is not None
    ]
    return [
        (card_no, *([*candidates[name], "N/A"][0] for name in CARD_FIELDS))
        for card_no, candidates in enumerate(card_candidates, 1)
    ]


def replay_crawls(
    data_dir: str, icon_portal: str | None = None
) -> tuple[list[tuple], list[tuple]]:
    """Replay every crawl page by page and return the postings and report rows."""
    pages = sorted(
        read_parquet_rows(data_dir, "search_pages"), key=lambda page: page["page_id"]
    )
    latest_pages = {(page["crawl_id"], page["page_no"]): page for page in pages}
    postings, report = [], []
    for crawl in read_parquet_rows(data_dir, "crawls"):
        crawl_id = crawl["crawl_id"]
        crawl_metadata = crawl["source_portal"], str(crawl["started_at"].date())
        crawl_postings = []
        for page_no in count(1):
            page = latest_pages.get((crawl_id, page_no), {})
            page_cards = cards(page.get("html"), crawl["source_portal"] == icon_portal)
            stop_conditions = {
                "page_limit": page_no > crawl["max_pages"],
                "missing_page": not page,
                "no_response": page.get("http_status") is None,
                "http_error": (page.get("http_status") or 0) >= 400,
                "no_listings": not page_cards,
            }
            if any(stop_conditions.values()):
                break
            crawl_postings += [
                (crawl_id, page_no, *card, *crawl_metadata) for card in page_cards
            ]
        stored_page_count = sum(page["crawl_id"] == crawl_id for page in pages)
        stop_reason = next(name for name, applies in stop_conditions.items() if applies)
        report.append(
            (
                crawl_id,
                crawl["search_query"],
                stored_page_count,
                page_no - 1,
                len(crawl_postings),
                stop_reason,
            )
        )
        postings += crawl_postings
    return postings, report


def raw_postings(data_dir: str, icon_portal: str | None = None) -> list[dict]:
    columns = (*CARD_FIELDS, "source_portal", "scraped_date")
    return [
        dict(zip(columns, posting[3:]))
        for posting in replay_crawls(data_dir, icon_portal)[0]
    ]
