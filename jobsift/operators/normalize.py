"""Posting normalization: the tidy-up every conformed posting goes through."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.functions.emails import extract_emails
from jobsift.functions.pay import annualize_pay, with_description_pay
from jobsift.functions.text import trim_ws, trimmed_or_null


def _lit(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def normalized_location(loc: Column) -> Column:
    """Trim city, state and country (blank to null); fill a blank display
    from the non-empty trimmed parts joined by ', '."""
    city, state, country = (trimmed_or_null(loc[f]) for f in ("city", "state", "country"))
    filled = F.concat_ws(", ", F.filter(F.array(city, state, country), lambda p: p.isNotNull()))
    display = F.when(trimmed_or_null(loc["display"]).isNotNull(), loc["display"]).otherwise(
        F.when(filled != "", filled))
    return F.when(loc.isNotNull(), F.struct(country.alias("country"), city.alias("city"),
                                            state.alias("state"), display.alias("display")))


def normalized_emails(emails: Column, description: Column) -> Column:
    kept = F.when(F.size(emails) > 0, F.array_distinct(emails)).otherwise(extract_emails(description))
    return F.when(F.size(kept) > 0, kept)


def normalize_postings(postings: DataFrame, country: Column | str = "USA",
                       fmt: Column | str = "markdown", annual: Column | bool = False) -> DataFrame:
    """Tidy posting rows; options may be literals or columns (one per run).

    Title is trimmed; company, description and location parts are trimmed
    with blanks turned to null; the location display is filled; pay falls
    back to the description (US only), is annualized on request, and is
    dropped without a non-zero minimum; emails are deduplicated or extracted
    from the description; the format is stamped when there is a description;
    missing metadata becomes ``{}``.
    """
    country = F.upper(_lit(country))
    fmt, annual = _lit(fmt), F.coalesce(_lit(annual), F.lit(False))
    staged = postings.withColumns({
        "_raw_description": F.col("description"),
        "_n_description": trimmed_or_null("description"),
        "_n_country": country,
        "_n_annual": annual,
    })
    comp = F.col("compensation")
    from_text = comp.isNull() & (F.col("_n_country") == "USA")
    staged = with_description_pay(staged.withColumn("_n_pay_text", F.when(from_text, F.col("_n_description"))),
                                  "_n_pay_text", "_n_text_pay", F.col("_n_annual"))
    staged = staged.withColumn("_n_pay", F.when(from_text, F.col("_n_text_pay"))
                               .when(F.col("_n_annual"), annualize_pay(comp)).otherwise(comp))
    pay = F.col("_n_pay")
    return (staged.withColumns({
                "title": trim_ws("title"),
                "company": trimmed_or_null("company"),
                "description": F.col("_n_description"),
                "location": normalized_location(F.col("location")),
                "compensation": F.when(F.coalesce(pay["min_amount"], F.lit(0.0)) != 0, pay),
                "emails": normalized_emails(F.col("emails"), F.col("_n_description")),
                "description_format": F.when(F.length("_raw_description") > 0, fmt).otherwise(
                    F.col("description_format")),
                "metadata": F.coalesce(F.col("metadata"), F.lit("{}")),
            })
            .drop("_raw_description", "_n_description", "_n_country", "_n_annual", "_n_pay_text", "_n_text_pay", "_n_pay"))
