"""HTML reading for descriptions and LinkedIn pages.

Spark has no tolerant HTML parser, so this is the one place where Python
runs per value: Arrow-batched UDFs call the helpers below.  Texts are read from
the page's tokens where no element can move them, and from its element tree
otherwise.
"""

from __future__ import annotations

import re

from jobsift.functions.html_tree import Element, parse_tree, tokens

# ECMAScript white space (see jobsift.functions.text), for Python's re.
_WS_RUN = re.compile("[\t\n\u000b\u000c\r \u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\ufeff]+")

def collapse(text: str) -> str:
    """Replace white space runs with one space and trim."""
    return _WS_RUN.sub(" ", text).strip(" ")


# Elements that can change the order of texts, or drop what stands inside.
_MOVES_TEXT = re.compile("<(?:table|select)", re.IGNORECASE)


def document_text(markup: str | None) -> str | None:
    """All text nodes of an HTML document in order, white space collapsed.

    Blocks are not separated (``<p>a</p><p>b</p>`` gives ``ab``); script and
    style text is kept; character references are decoded.
    """
    if not markup:
        return None
    if _MOVES_TEXT.search(markup):
        return collapse(parse_tree(markup).text())
    return collapse("".join(t.value for t in tokens(markup) if t.kind == "text"))


def readable_text(markup: str | None) -> str | None:
    """The text a reader sees, with a space between text nodes: no script or
    style, and list items do not run together."""
    if not markup:
        return None
    texts, opened = [], ""
    for kind, value, _ in tokens(markup):
        if kind == "text" and opened not in ("script", "style"):
            texts.append(value)
        opened = value if kind == "start" else ""
    return collapse(" ".join(texts))


def blank_to_none(text: str | None) -> str | None:
    return text if text else None


JS_WS = "\t\n\u000b\u000c\r \u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000\ufeff"


def js_trim(text: str | None) -> str:
    return (text or "").strip(JS_WS)


_CARD_ID = re.compile(r"-(\d+)/?$")


def _first_text(el: Element | None, collapse_it: bool = False) -> str:
    if el is None:
        return ""
    return collapse(el.text()) if collapse_it else js_trim(el.text())


def linkedin_cards(markup: str | None) -> list[dict]:
    """Job cards of a LinkedIn search page, in document order.

    Cards without a link, an id or a title are dropped.  A link that ends in a
    slash has no id, unless digits stand before it.
    """
    if not markup:
        return []
    root = parse_tree(markup)
    cards = []
    for card in root.elements():
        if not card.is_a("div", "base-search-card"):
            continue
        anchor = card.first("a", "base-card__full-link")
        href = anchor.attrs.get("href") if anchor is not None else None
        link = href.split("?", 1)[0] if href else None
        if not link:
            continue
        m = _CARD_ID.search(link)
        card_id = m.group(1) if m else link.rpartition("/")[2]
        title = _first_text(card.first("span", "sr-only")) or _first_text(
            card.first("h3", "base-search-card__title"))
        if not card_id or not title:
            continue
        subtitle = card.first("h4", "base-search-card__subtitle")
        company_anchor = subtitle.first("a") if subtitle is not None else None
        company = _first_text(company_anchor)
        company_link = company_anchor.attrs.get("href") if company_anchor is not None else None
        location = (_first_text(card.first(cls="base-search-card__location"), True)
                    or _first_text(card.first(cls="job-search-card__location"), True))
        listed = card.first("time", "job-search-card__listdate")
        date = listed.attrs.get("datetime") if listed is not None else None
        if not date:
            fresh = card.first("time", "job-search-card__listdate--new")
            date = fresh.attrs.get("datetime") if fresh is not None else None
        pay = _first_text(card.first("span", "job-search-card__salary-info"), True)
        cards.append({"card_id": card_id, "link": link, "title": title,
                      "company": company or None, "location_text": location or None,
                      "date_text": date or None, "pay_text": pay or None,
                      "company_link": company_link or None})
    return cards


CRITERIA = {"seniority": "Seniority level", "industry": "Industries",
            "job_function": "Job function", "employment_type": "Employment type"}


def _criterion(headings: list[Element], label: str) -> str | None:
    classed = [h for h in headings if h.is_a(cls="description__job-criteria-subheader")]
    target = next((h for h in classed if label in h.text()), None)
    if target is None:
        target = next((h for h in headings if label in h.text()), None)
    if target is None:
        return None
    for sibling in target.later_siblings():
        if sibling.is_a("span", "description__job-criteria-text"):
            return js_trim(sibling.text()) or None
    return None


def linkedin_detail(markup: str | None) -> dict:
    """Description markup, criteria, logo and apply code of a detail page."""
    if not markup:
        return {"description_html": None, **{k: None for k in CRITERIA}, "logo": None, "apply_code": None}
    root = parse_tree(markup)
    body = root.first("div", where=lambda e: "show-more-less-html__markup" in (e.attrs.get("class") or ""))
    headings = [e for e in root.elements() if e.tag == "h3"]
    img = root.first("img", "artdeco-entity-image")
    logo = None
    if img is not None:
        logo = js_trim(img.attrs.get("data-delayed-url")) or js_trim(img.attrs.get("src")) or None
    code = root.first("code", where=lambda e: e.attrs.get("id") == "applyUrl")
    return {"description_html": body.outer_html() if body is not None else None,
            **{k: _criterion(headings, label) for k, label in CRITERIA.items()},
            "logo": logo,
            "apply_code": code.inner_html() if code is not None else None}


_SPAN = re.compile("<span", re.IGNORECASE)


def description_parts(markup: str | None) -> dict:
    """Text of a Naukri description plus its job-type and industry spans."""
    if not markup or not _SPAN.search(markup):
        return {"text": document_text(markup), "job_type_span": None, "industry_span": None}
    root = parse_tree(markup)
    job_type = root.first("span", "job-type")
    industry = root.first("span", "industry")
    return {"text": document_text(markup),
            "job_type_span": js_trim(job_type.text()) if job_type is not None else None,
            "industry_span": js_trim(industry.text()) if industry is not None else None}
