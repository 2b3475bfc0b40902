"""Declared schemas: input tables, the posting record and raw payloads."""

from __future__ import annotations

from pyspark.sql import types as T

SITES = ["indeed", "linkedin", "glassdoor", "naukri"]
JOB_TYPES = ["fulltime", "parttime", "internship", "contract"]
PAY_INTERVALS = ["hourly", "daily", "weekly", "monthly", "yearly"]
SALARY_SOURCES = ["direct_data", "description"]
DESCRIPTION_FORMATS = ["markdown", "html"]

COMPENSATION = T.StructType([
    T.StructField("interval", T.StringType()),
    T.StructField("min_amount", T.DoubleType()),
    T.StructField("max_amount", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("salary_source", T.StringType()),
])

LOCATION = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("display", T.StringType()),
])

# The 28 fields of the unified posting record, in record order.
POSTING = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("site", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("company_url", T.StringType()),
    T.StructField("company_logo", T.StringType()),
    T.StructField("company_industry", T.StringType()),
    T.StructField("company_rating", T.DoubleType()),
    T.StructField("company_reviews_count", T.LongType()),
    T.StructField("vacancy_count", T.LongType()),
    T.StructField("job_url", T.StringType()),
    T.StructField("job_url_direct", T.StringType()),
    T.StructField("location", LOCATION),
    T.StructField("is_remote", T.BooleanType()),
    T.StructField("work_from_home_type", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("description_format", T.StringType()),
    T.StructField("job_type", T.ArrayType(T.StringType())),
    T.StructField("job_level", T.StringType()),
    T.StructField("job_function", T.StringType()),
    T.StructField("skills", T.ArrayType(T.StringType())),
    T.StructField("experience_range", T.StringType()),
    T.StructField("compensation", COMPENSATION),
    T.StructField("date_posted", T.TimestampType()),
    T.StructField("emails", T.ArrayType(T.StringType())),
    T.StructField("listing_type", T.StringType()),
    T.StructField("external_apply_url", T.StringType()),
    T.StructField("metadata", T.StringType()),
])
POSTING_FIELDS = [f.name for f in POSTING.fields]

# Where each stored posting came from: run, arrival place and capture time.
ARRIVAL = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("captured_at", T.TimestampType()),
])

JOB_POSTS = T.StructType(POSTING.fields + ARRIVAL.fields)

CAPTURES = T.StructType([
    T.StructField("capture_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("site", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("job_key", T.StringType()),
    T.StructField("final_url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("error_name", T.StringType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("fetched_at", T.TimestampType()),
])

SEARCHES = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("sites", T.ArrayType(T.StringType())),
    T.StructField("search_term", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("is_remote", T.BooleanType()),
    T.StructField("job_type", T.StringType()),
    T.StructField("easy_apply", T.BooleanType()),
    T.StructField("company_urls", T.ArrayType(T.StringType())),
    T.StructField("hours_old", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("description_format", T.StringType()),
    T.StructField("fetch_description", T.BooleanType()),
    T.StructField("enforce_annual_salary", T.BooleanType()),
    T.StructField("offset", T.IntegerType()),
    T.StructField("results_wanted", T.IntegerType()),
    T.StructField("start_rank", T.IntegerType()),
    T.StructField("strict", T.BooleanType()),
    T.StructField("as_of", T.TimestampType()),
])

# Raw payload shapes, read with from_json.  Fields that arrive as a number,
# a string or an array are declared as strings and checked afterwards.
INDEED_PAGE = """struct<data: struct<jobSearch: struct<
  pageInfo: struct<nextCursor: string>,
  results: array<struct<trackingKey: string, job: struct<
    key: string, title: string, datePublished: bigint,
    description: struct<html: string>,
    location: struct<city: string, admin1Code: string, countryCode: string,
                     formatted: struct<long: string, short: string>>,
    attributes: array<struct<key: string, label: string>>,
    compensation: struct<currencyCode: string,
      baseSalary: struct<unitOfWork: string, range: struct<min: double, max: double>>,
      estimated: struct<currencyCode: string,
        baseSalary: struct<unitOfWork: string, range: struct<min: double, max: double>>>>,
    employer: struct<name: string, relativeCompanyPageUrl: string, dossier: struct<
      employerDetails: struct<addresses: array<string>, industry: string,
        employeesLocalizedLabel: string, revenueLocalizedLabel: string,
        briefDescription: string, ceoName: string, ceoPhotoUrl: string>,
      images: struct<headerImageUrl: string, squareLogoUrl: string>,
      links: struct<corporateWebsite: string>>>,
    recruit: struct<viewJobUrl: string, detailedSalary: string, workSchedule: string>,
    source: struct<name: string>
  >>>
>>>"""

GLASSDOOR_PAGE = """array<struct<errors: array<struct<message: string>>, data: struct<jobListings: struct<
  totalJobsCount: bigint, jobSearchTrackingKey: string,
  paginationCursors: array<struct<pageNumber: int, cursor: string>>,
  jobListings: array<struct<jobview: struct<
    header: struct<jobTitleText: string, employerNameFromSearch: string,
      employer: struct<id: string, name: string>, rating: string,
      locationName: string, locationType: string, ageInDays: double,
      payCurrency: string, payPeriod: string, salarySource: string,
      payPeriodAdjustedPay: struct<p10: string, p90: string>,
      easyApply: boolean, jobLink: string, jobResultTrackingKey: string,
      adOrderSponsorshipLevel: string>,
    job: struct<listingId: string, jobTitleText: string, description: string>,
    overview: struct<shortName: string, squareLogoUrl: string>
  >>>
>>>>"""

GLASSDOOR_DETAIL = """array<struct<errors: array<struct<message: string>>,
  data: struct<jobview: struct<job: struct<description: string>>>>>"""

GLASSDOOR_LOCATION = "array<struct<locationId: string, locationType: string>>"

NAUKRI_PAGE = "struct<totalJobs: string, jobDetails: array<string>>"

NAUKRI_JOB = """struct<jobId: string, title: string, companyName: string, staticUrl: string,
  jdURL: string, placeholders: array<struct<type: string, label: string>>,
  footerPlaceholderLabel: string, createdDate: string, jobDescription: string,
  logoPathV3: string, logoPath: string, tagsAndSkills: string, experienceText: string,
  ambitionBoxData: string, vacancy: string>"""

NAUKRI_AMBITION_BOX = "struct<AggregateRating: string, ReviewsCount: string>"

# Any Glassdoor response envelope, keeping only its error messages.
GLASSDOOR_ENVELOPE = "array<struct<errors: array<struct<message: string>>, data: string>>"
