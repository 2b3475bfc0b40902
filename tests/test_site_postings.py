"""Made-up LinkedIn and Glassdoor pages with their detail pages, field by field."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from jobsift import schemas
from jobsift.operators.conform import conformed_rows
from jobsift.operators.details import join_glassdoor_details, join_linkedin_details
from jobsift.sources import captures as scans

CLOCK = dt.datetime(2026, 2, 3, 9, 0)


def _card(number, title, rest=""):
    return (f'<div class="base-search-card"><a class="base-card__full-link" href="https://x.example/jobs/view/{title.lower().replace(" ", "-")}-{number}?t=1">'
            f'</a><span class="sr-only"> {title} </span>{rest}</div>')


CARDS = _card(4001, "Harbour Pilot", '<h4 class="base-search-card__subtitle"><a href="/company/tide?trk=a">Tide &amp; Co</a></h4>'
              '<span class="job-search-card__location">Bath,  ME</span><time class="job-search-card__listdate" datetime="2026-01-30"></time>'
              '<span class="job-search-card__salary-info">$40.00/hr - $55.00/hr</span>') + _card(4002, "Lamp Keeper") + _card(4003, "Net Mender")
DETAIL = ('<img class="artdeco-entity-image" data-delayed-url="https://x.example/tide.png"><div class="show-more-less-html__markup"><p>Steer ships &amp; tugs</p></div>'
          '<h3 class="description__job-criteria-subheader">Seniority level</h3><span class="description__job-criteria-text"> Director </span>'
          '<h3 class="description__job-criteria-subheader">Employment type</h3><span class="description__job-criteria-text">Part-time</span>')
LISTING = {"jobview": {"header": {"employerNameFromSearch": "Kiln", "employer": {"id": "77"}, "rating": "3.9", "locationName": "Stoke, UK", "locationType": "C",
                                  "ageInDays": 3, "payCurrency": "GBP", "payPeriod": "ANNUAL", "payPeriodAdjustedPay": {"p10": "30000.9", "p90": "41000.2"},
                                  "easyApply": True, "adOrderSponsorshipLevel": "SPONSORED"},
                       "job": {"listingId": "501", "jobTitleText": "Glazer", "description": "short"}}}
SECOND = {"jobview": {"header": {}, "job": {"listingId": "502", "jobTitleText": "Potter", "description": "own text"}}}


def _rows(spark, schema, rows):
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(row.get(n) for n in names) for row in rows], schema)


@pytest.fixture(scope="module")
def tables(spark):
    page = {"run_id": "r", "status": 200, "started_at": CLOCK, "fetched_at": CLOCK}
    search, detail = page | {"kind": "search", "page_no": 1}, page | {"kind": "detail"}
    glazer = json.dumps([{"data": {"jobview": {"job": {"description": "<b>Glaze</b> pots, ask kiln@pots.example"}}}}])
    linkedin, glassdoor = {"site": "linkedin"}, {"site": "glassdoor"}
    captures = [search | linkedin | {"body": CARDS}, detail | linkedin | {"job_key": "4001", "body": DETAIL},
                detail | linkedin | {"job_key": "4002", "body": DETAIL, "final_url": "https://x.example/signup"},
                search | glassdoor | {"body": json.dumps([{"data": {"jobListings": {"totalJobsCount": 2, "jobListings": [LISTING, SECOND]}}}])},
                detail | glassdoor | {"job_key": "501", "body": glazer}]
    captures = [{"final_url": "https://x.example/"} | c | {"capture_id": n} for n, c in enumerate(captures)]
    searches = [{"run_id": "r", "as_of": CLOCK, "fetch_description": True}]
    return _rows(spark, schemas.CAPTURES, captures), _rows(spark, schemas.SEARCHES, searches)


def test_details_are_joined_to_their_jobs(tables):
    captures, searches = tables
    cards = join_linkedin_details(scans.scan_linkedin_cards(captures), scans.scan_linkedin_details(captures), captures, searches)
    assert {r.card_id: (r.seniority, r.warning) for r in cards.collect()} == {
        "4001": ("Director", None), "4002": (None, "detail failed"), "4003": (None, None)}
    unasked = join_linkedin_details(scans.scan_linkedin_cards(captures), scans.scan_linkedin_details(captures), captures,
                                    searches.withColumn("fetch_description", F.lit(False)))
    assert {(r.seniority, r.warning) for r in unasked.collect()} == {(None, None)}
    listings = join_glassdoor_details(scans.scan_glassdoor_pages(captures), scans.scan_glassdoor_details(captures)).collect()
    assert {r.listing_id: (r.full_description, r.detail_used) for r in listings} == {
        "501": ("<b>Glaze</b> pots, ask kiln@pots.example", True), "502": ("own text", False)}


def test_fields_of_both_sites(tables):
    got = {r.id: r for r in conformed_rows(*tables).collect()}
    assert set(got) == {"li-4001", "li-4002", "li-4003", "gd-501", "gd-502"}
    pilot, glazer = got["li-4001"], got["gd-501"]
    assert (pilot.title, pilot.company, pilot.company_url) == ("Harbour Pilot", "Tide & Co", "https://www.linkedin.com/company/tide")
    assert (pilot.job_url, pilot.company_logo, pilot.description) == (
        "https://www.linkedin.com/jobs/view/4001", "https://x.example/tide.png", "Steer ships & tugs")
    assert (pilot.job_type, pilot.job_level, pilot.is_remote, pilot.date_posted) == (["parttime"], "Director", False, dt.datetime(2026, 1, 30))
    assert (pilot.location.city, pilot.location.state) == ("Bath", "ME")
    assert (pilot.compensation.interval, pilot.compensation.min_amount, pilot.compensation.max_amount) == ("hourly", 40, 55)
    assert (glazer.title, glazer.company, glazer.company_rating, glazer.listing_type) == ("Glazer", "Kiln", 3.9, "sponsored")
    assert glazer.company_url == "https://www.glassdoor.com/Overview/W-EI_IE77.htm" and glazer.emails == ["kiln@pots.example"]
    assert (glazer.compensation.min_amount, glazer.compensation.max_amount, glazer.compensation.currency) == (30000, 41000, "GBP")
    assert glazer.date_posted == CLOCK - dt.timedelta(days=3) and json.loads(glazer.metadata)["easyApply"]
