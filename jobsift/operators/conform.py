"""Site conformers: scanned job rows to the unified 28-field posting record.

Each site has two views of its scanned rows:

* ``*_keys``: a light frame (capture, position, run, site, page, job key and
  the title used by the drop rules) for page cuts, dedupe and slicing;
* ``conform_*``: every posting field, derived only for the rows asked for.

Per-run options (clock, description format, Indeed domain, detail fetching)
come from ``run_options`` and are joined on run_id.  ``carry`` names columns
that the derived rows keep.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.functions import fields as E
from jobsift.functions.descriptions import description_text
from jobsift.functions.emails import extract_emails
from jobsift.functions.pay import (finite_number, pay_from_card_labels, pay_from_inr_labels,
                                   pay_from_percentiles, pay_from_ranges)
from jobsift.functions.text import trim_ws, trimmed_or_null
from jobsift.operators.details import join_glassdoor_details, join_linkedin_details
from jobsift.operators.searches import country_domains, country_key
from jobsift.schemas import NAUKRI_AMBITION_BOX, POSTING_FIELDS
from jobsift.sources import captures as scans

LINKEDIN_BASE = "https://www.linkedin.com"
GLASSDOOR_BASE = "https://www.glassdoor.com"
NAUKRI_BASE = "https://www.naukri.com"

ROW_KEY = ["capture_id", "run_id", "site", "page_no", "pos"]
ROW_ID = ["capture_id", "run_id", "page_no", "pos"]


def run_options(searches: DataFrame) -> DataFrame:
    """Per-run options used while conforming."""
    key = country_key(F.col("country"))
    sub, _ = country_domains(key)
    fmt = F.when(F.lower(trim_ws("description_format")) == "html", "html").otherwise("markdown")
    return searches.select(
        "run_id", "as_of", fmt.alias("fmt"), key.alias("country_key"),
        F.concat(F.lit("https://"), sub, F.lit(".indeed.com")).alias("indeed_base"),
        F.coalesce(F.col("fetch_description"), F.lit(False)).alias("fetch_description"),
        F.coalesce(F.col("enforce_annual_salary"), F.lit(False)).alias("annual"))


def published(markup: Column, text: Column) -> Column:
    """The description as the run asked for it: markup or plain text."""
    return F.when(F.col("fmt") == "html", markup).otherwise(text)


def _posting(values: dict[str, Column]) -> list[Column]:
    """All 28 posting fields in order; fields a site lacks are null."""
    from jobsift.schemas import POSTING
    types = {f.name: f.dataType for f in POSTING.fields}
    return [(values[f] if f in values else F.lit(None)).cast(types[f]).alias(f) for f in POSTING_FIELDS]


# ------------------------------------------------------------------ Indeed

def indeed_keys(jobs: DataFrame) -> DataFrame:
    return jobs.select(*ROW_KEY, F.col("job.key").alias("id_key"), F.col("job.title").alias("title"))


def indeed_fields(jobs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Derived Indeed fields for scanned jobs joined to run options."""
    j = F.col("job")
    key = j["key"]
    desc = j["description"]["html"]
    labels = F.concat_ws(" ", F.transform(F.coalesce(j["attributes"], F.array()), lambda a: F.coalesce(a["label"], F.lit(""))))
    dossier = j["employer"]["dossier"]
    details = dossier["employerDetails"]
    apply_url = trimmed_or_null(j["recruit"]["viewJobUrl"])
    metadata = F.to_json(F.struct(
        j["source"]["name"].alias("sourceName"), j["recruit"].alias("recruit"),
        details.alias("employerDetails"), dossier["links"]["corporateWebsite"].alias("companyWebsite"),
        dossier["images"]["headerImageUrl"].alias("headerImageUrl"),
        details["addresses"].alias("companyAddresses"),
        details["employeesLocalizedLabel"].alias("companyEmployeesLabel"),
        details["revenueLocalizedLabel"].alias("companyRevenueLabel"),
        details["briefDescription"].alias("companyBriefDescription"),
        details["ceoName"].alias("companyCeoName"), details["ceoPhotoUrl"].alias("companyCeoPhotoUrl")))
    return jobs.withColumn("_text", description_text(desc)).select(
        *ROW_ID, *carry,
        F.concat(F.col("indeed_base"), F.lit("/viewjob?jk="), key).alias("job_key"),
        *_posting({
            "id": F.concat(F.lit("in-"), key), "site": F.lit("indeed"), "title": j["title"],
            "company": j["employer"]["name"],
            "company_url": F.when(j["employer"]["relativeCompanyPageUrl"].isNotNull(), F.concat(
                F.col("indeed_base"), j["employer"]["relativeCompanyPageUrl"])),
            "company_logo": dossier["images"]["squareLogoUrl"],
            "company_industry": E.indeed_industry(details["industry"]),
            "job_url": F.concat(F.col("indeed_base"), F.lit("/viewjob?jk="), key),
            "job_url_direct": apply_url,
            "location": E.indeed_location(j["location"]),
            "is_remote": (E.has_remote_word(labels) | E.has_remote_word(F.col("_text"))
                          | E.has_remote_word(j["location"]["formatted"]["long"])),
            "description": published(desc, F.col("_text")),
            "description_format": F.col("fmt"),
            "job_type": E.indeed_job_types(j["attributes"]),
            "compensation": pay_from_ranges(j["compensation"]),
            "date_posted": E.millis_to_ts(j["datePublished"]),
            "emails": extract_emails(desc),
            "external_apply_url": apply_url,
            "metadata": metadata,
        }))


# ------------------------------------------------------------------ LinkedIn

def linkedin_keys(cards: DataFrame) -> DataFrame:
    return cards.select(*ROW_KEY, F.col("card_id").alias("id_key"), "title")


def linkedin_fields(cards: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Derived LinkedIn fields for cards joined to details and run options."""
    card_id = F.col("card_id")
    markup = F.col("description_html")
    company_url = E.strip_query(E.resolve_url(F.col("company_link"), LINKEDIN_BASE))
    return cards.withColumn("_text", description_text(markup)).select(
        *ROW_ID, *carry, card_id.alias("job_key"),
        *_posting({
            "id": F.concat(F.lit("li-"), card_id), "site": F.lit("linkedin"), "title": F.col("title"),
            "company": F.col("company"), "company_url": company_url,
            "company_logo": F.col("logo"), "company_industry": F.col("industry"),
            "job_url": F.concat(F.lit(LINKEDIN_BASE + "/jobs/view/"), card_id),
            "job_url_direct": E.linkedin_apply_url(F.col("apply_code")),
            "location": E.split_comma_location(F.col("location_text")),
            "is_remote": E.has_remote_word(E.joined_text(F.col("title"), markup, F.col("location_text"))),
            "description": published(markup, F.col("_text")),
            "description_format": F.col("fmt"),
            "job_type": E.linkedin_job_types(F.col("employment_type")),
            "job_level": F.col("seniority"), "job_function": F.col("job_function"),
            "compensation": pay_from_card_labels(F.col("pay_text")),
            "date_posted": E.iso_date(F.col("date_text")),
            "metadata": F.lit("{}"),
        }))


# ------------------------------------------------------------------ Glassdoor

def glassdoor_keys(listings: DataFrame) -> DataFrame:
    return listings.select(*ROW_KEY, F.col("listing_id").alias("id_key"), "title")


def glassdoor_fields(listings: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Derived Glassdoor fields for listings joined to details and run options."""
    h = F.col("listing.jobview.header")
    listing_id = F.col("listing_id")
    employer_id = trimmed_or_null(h["employer"]["id"])
    apply_url = E.glassdoor_apply_url(h["jobLink"])
    desc = F.col("full_description")
    metadata = F.to_json(F.struct(
        h["easyApply"].alias("easyApply"), h["salarySource"].alias("salarySource"),
        h["jobResultTrackingKey"].alias("jobResultTrackingKey"), h["jobLink"].alias("glassdoorJobLink"),
        F.col("listing.jobview.overview.shortName").alias("employerShortName")))
    return listings.withColumn("_text", description_text(desc)).select(
        *ROW_ID, *carry, listing_id.alias("job_key"),
        *_posting({
            "id": F.concat(F.lit("gd-"), listing_id), "site": F.lit("glassdoor"), "title": F.col("title"),
            "company": F.coalesce(h["employerNameFromSearch"], h["employer"]["name"]),
            "company_url": F.when(employer_id.isNotNull(), F.concat(
                F.lit(GLASSDOOR_BASE + "/Overview/W-EI_IE"), employer_id, F.lit(".htm"))),
            "company_logo": F.col("listing.jobview.overview.squareLogoUrl"),
            "company_rating": finite_number(h["rating"]),
            "job_url": F.concat(F.lit(GLASSDOOR_BASE + "/job-listing/j?jl="), F.url_encode(listing_id)),
            "job_url_direct": apply_url,
            "location": E.split_comma_location(h["locationName"], remote_is_none=True),
            "is_remote": F.coalesce(h["locationType"] == "S", F.lit(False)),
            "description": published(desc, F.col("_text")),
            "description_format": F.col("fmt"),
            "compensation": pay_from_percentiles(h),
            "date_posted": E.glassdoor_posted(h["ageInDays"], F.col("as_of")),
            "emails": extract_emails(desc),
            "listing_type": F.lower(h["adOrderSponsorshipLevel"]),
            "external_apply_url": apply_url,
            "metadata": metadata,
        }))


# ------------------------------------------------------------------ Naukri

def naukri_keys(jobs: DataFrame) -> DataFrame:
    readable = jobs.where("readable")
    key = F.coalesce(trimmed_or_null(F.col("job.jobId")), naukri_job_url(F.col("job")))
    return readable.select(*ROW_KEY, key.alias("id_key"), naukri_title(F.col("title")).alias("title"))


def naukri_title(title: Column) -> Column:
    """The title as given; Naukri jobs without one are published all the same."""
    return F.when(trimmed_or_null(title).isNotNull(), title).otherwise("Untitled role")


def naukri_job_url(job: Column) -> Column:
    """The job's own link, else one made from its id, else the list of jobs."""
    job_id = trimmed_or_null(job["jobId"])
    return F.coalesce(E.resolve_url(job["jdURL"], NAUKRI_BASE),
                      F.when(job_id.isNotNull(), F.concat(F.lit(NAUKRI_BASE + "/job/"), job_id)),
                      F.lit(NAUKRI_BASE + "/jobs"))


def naukri_fields(jobs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Derived Naukri fields for readable job elements joined to run options."""
    j = F.col("job")
    job_id = trimmed_or_null(j["jobId"])
    desc = j["jobDescription"]
    loc_label = E.first_placeholder(j["placeholders"], "location")
    ambition = F.from_json(j["ambitionBoxData"], NAUKRI_AMBITION_BOX)
    logo = trimmed_or_null(F.coalesce(j["logoPathV3"], j["logoPath"]))
    logo_url = (F.when(logo.startswith("//"), F.concat(F.lit("https:"), logo))
                .when(logo.startswith("/"), F.concat(F.lit(NAUKRI_BASE), logo)).otherwise(logo))
    job_url = naukri_job_url(j)
    metadata = F.to_json(F.struct(
        j["placeholders"].alias("placeholders"), j["footerPlaceholderLabel"].alias("footerPlaceholderLabel"),
        F.from_json(j["ambitionBoxData"], "map<string,string>").alias("ambitionBoxData"),
        j["companyName"].alias("rawCompanyName")))
    return (jobs.where("readable").withColumn("_parts", scans.html_description_parts(desc)).select(
        *ROW_ID, *carry, F.coalesce(job_id, job_url).alias("job_key"),
        *_posting({
            "id": F.when(job_id.isNotNull(), F.concat(F.lit("nk-"), job_id)), "site": F.lit("naukri"),
            "title": naukri_title(j["title"]),
            "company": j["companyName"],
            "company_url": E.resolve_url(j["staticUrl"], NAUKRI_BASE),
            "company_logo": logo_url,
            "company_industry": trimmed_or_null(F.col("_parts.industry_span")),
            "company_rating": finite_number(ambition["AggregateRating"]),
            "company_reviews_count": E.whole_count(ambition["ReviewsCount"]),
            "vacancy_count": E.whole_count(j["vacancy"]),
            "job_url": job_url,
            "location": E.naukri_location(loc_label),
            "is_remote": E.has_remote_word(E.joined_text(j["title"], desc, loc_label)),
            "work_from_home_type": E.naukri_work_mode(loc_label, j["title"], desc),
            "description": published(desc, F.col("_parts.text")),
            "description_format": F.col("fmt"),
            "job_type": E.naukri_job_types(F.col("_parts.job_type_span"), F.col("_parts.text")),
            "skills": E.split_skills(j["tagsAndSkills"]),
            "experience_range": j["experienceText"],
            "compensation": pay_from_inr_labels(E.first_placeholder(j["placeholders"], "salary")),
            "date_posted": E.naukri_posted(j["footerPlaceholderLabel"], j["createdDate"], F.col("as_of")),
            "emails": extract_emails(desc),
            "metadata": metadata,
        })))


# ------------------------------------------------------------------ all sites

def site_job_rows(captures: DataFrame, searches: DataFrame,
                  scanned: scans.ScannedCaptures | None = None) -> dict[str, DataFrame]:
    """Scanned job rows of each site with run options (and details) joined."""
    scanned = scanned or scans.scan_captures(captures)
    options = run_options(searches)
    cards = join_linkedin_details(scanned.linkedin_cards, scans.scan_linkedin_details(captures),
                                  captures, searches)
    listings = join_glassdoor_details(scanned.glassdoor_listings, scans.scan_glassdoor_details(captures))
    return {
        "indeed": scanned.indeed_jobs.join(options, "run_id", "left"),
        "linkedin": cards.join(options, "run_id", "left"),
        "glassdoor": listings.join(options, "run_id", "left"),
        "naukri": scanned.naukri_jobs.join(options, "run_id", "left"),
    }


FIELDS_OF = {"indeed": indeed_fields, "linkedin": linkedin_fields,
             "glassdoor": glassdoor_fields, "naukri": naukri_fields}


def conformed_rows(captures: DataFrame, searches: DataFrame) -> DataFrame:
    """Every scanned job row of every site with all posting fields (before
    drops, dedupe, slicing and normalization), keyed by (capture_id, pos)."""
    rows = site_job_rows(captures, searches)
    out = None
    for site, frame in rows.items():
        conformed = FIELDS_OF[site](frame)
        out = conformed if out is None else out.unionByName(conformed)
    return out
