"""Pay derivation: one compensation struct per row, from each site's shape.

All rules are native Column expressions.  Amounts are doubles; rounding is
half toward positive infinity except where a rule says it truncates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.functions.text import (WS_CLASS, col_of, regex_group, round_half_up,
                                    trim_ws, trimmed_or_null, truncate_toward_zero)

# Yearly multiplier of each pay interval.
ANNUAL_FACTORS = {"hourly": 2080, "daily": 260, "weekly": 52, "monthly": 12, "yearly": 1}

WS_IN = WS_CLASS[1:-1]          # the white space set, for use inside [...]
NOT_WORD = "(?![A-Za-z0-9_])"   # ASCII word boundary after a token


def compensation(interval: Column, min_amount: Column, max_amount: Column,
                 currency: Column, salary_source: Column) -> Column:
    return F.struct(interval.cast("string").alias("interval"),
                    min_amount.cast("double").alias("min_amount"),
                    max_amount.cast("double").alias("max_amount"),
                    currency.cast("string").alias("currency"),
                    salary_source.cast("string").alias("salary_source"))


def annual_factor(interval: Column) -> Column:
    expr = None
    for name, factor in ANNUAL_FACTORS.items():
        expr = (F.when(interval == name, F.lit(float(factor))) if expr is None
                else expr.when(interval == name, F.lit(float(factor))))
    return expr


def annualize_pay(comp: Column | str) -> Column:
    """Convert pay to yearly amounts, rounded; incomplete pay is unchanged.

    Needs interval, min_amount and max_amount; anything else (or an unknown
    interval) leaves the struct as it is.  No currency conversion.
    """
    comp = col_of(comp)
    factor = annual_factor(comp["interval"])
    complete = (comp.isNotNull() & factor.isNotNull()
                & comp["min_amount"].isNotNull() & comp["max_amount"].isNotNull())
    return F.when(complete, compensation(
        F.lit("yearly"),
        round_half_up(comp["min_amount"] * factor),
        round_half_up(comp["max_amount"] * factor),
        comp["currency"], comp["salary_source"])).otherwise(comp)


# A pay number after commas are removed: grouped thousands, else 2-6 digits.
PAY_NUMBER = r"(\d{1,3}(?:\d{3})+|\d{2,6})"
PAY_RANGE = (r"(?i)\$?" + WS_CLASS + "?" + PAY_NUMBER + r"(?:\.\d+)?" + WS_CLASS + r"*(?:-|to)"
             + WS_CLASS + r"*\$?" + WS_CLASS + "?" + PAY_NUMBER + r"(?:\.\d+)?")
PAY_SINGLE = r"(?i)\$?" + WS_CLASS + "?" + PAY_NUMBER + r"(?:\.\d+)?"
# The text after an amount in which its period is looked for.
FOLLOWING = r"[\s\S]{0,50}"


def interval_from_words(text: Column) -> Column:
    """Pay period named in ``text``: hour, day, week, month, else yearly."""
    return (F.when(text.rlike("(?i)hour|hr" + NOT_WORD), "hourly")
            .when(text.rlike("(?i)day" + NOT_WORD + "|daily"), "daily")
            .when(text.rlike("(?i)week"), "weekly")
            .when(text.rlike("(?i)month"), "monthly")
            .otherwise("yearly"))


def with_description_pay(df: DataFrame, text: str, out: str, annual: Column | bool = False) -> DataFrame:
    """Add ``out``: US-dollar pay read from the free text in column ``text``.

    Commas are removed, then the first range (``-`` or ``to``) is taken, else
    the first lone number (max = min); decimals are dropped.  The period is
    read from the match plus the next 50 characters.  Optionally annualized,
    then kept only when min >= 1,000 and max <= 700,000.

    Intermediate results are staged as named columns: each is used several
    times, and inlining them would copy the regular expressions over and
    over in the plan.
    """
    annual = F.lit(annual) if isinstance(annual, bool) else annual
    t = F.col("_dp_t")
    has_range = F.col("_dp_range")
    staged = (df.withColumn("_dp_t", F.regexp_replace(F.col(text), ",", ""))
              .withColumn("_dp_range", t.rlike(PAY_RANGE))
              .withColumn("_dp_m", F.when(has_range, F.struct(
                  F.regexp_extract(t, PAY_RANGE, 1).alias("lo"), F.regexp_extract(t, PAY_RANGE, 2).alias("hi"),
                  F.regexp_extract(t, PAY_RANGE + FOLLOWING, 0).alias("text"))).when(t.rlike(PAY_SINGLE), F.struct(
                  F.regexp_extract(t, PAY_SINGLE, 1).alias("lo"), F.regexp_extract(t, PAY_SINGLE, 1).alias("hi"),
                  F.regexp_extract(t, PAY_SINGLE + FOLLOWING, 0).alias("text"))))
              .withColumn("_dp_raw", F.when(F.col("_dp_m").isNotNull(), compensation(
                  interval_from_words(F.col("_dp_m.text")),
                  F.col("_dp_m.lo").cast("double"), F.col("_dp_m.hi").cast("double"),
                  F.lit("USD"), F.lit("description"))))
              .withColumn("_dp_pay", F.when(annual, annualize_pay("_dp_raw")).otherwise(F.col("_dp_raw"))))
    pay = F.col("_dp_pay")
    return (staged.withColumn(out, F.when((pay["min_amount"] >= 1000) & (pay["max_amount"] <= 700000), pay))
            .drop("_dp_t", "_dp_range", "_dp_m", "_dp_raw", "_dp_pay"))


# Indeed work units and the pay interval each one names.
INDEED_UNITS = {"YEAR": "yearly", "MONTH": "monthly", "WEEK": "weekly", "DAY": "daily", "HOUR": "hourly"}


def lookup(c: Column, table: dict[str, str]) -> Column:
    return F.element_at(F.create_map(*[F.lit(x) for kv in table.items() for x in kv]), c)


def pay_from_ranges(comp: Column | str) -> Column:
    """Indeed pay: the employer's base salary, else the estimate.

    Needs a range and a known unit of work (any case).  Bounds round half
    up; currency is the estimate's, else the employer's, else USD.
    """
    comp = col_of(comp)
    base = F.coalesce(comp["baseSalary"], comp["estimated"]["baseSalary"])
    interval = lookup(F.upper(base["unitOfWork"]), INDEED_UNITS)
    currency = F.coalesce(comp["estimated"]["currencyCode"], comp["currencyCode"], F.lit("USD"))
    return F.when(base["range"].isNotNull() & interval.isNotNull(), compensation(
        interval, round_half_up(base["range"]["min"]), round_half_up(base["range"]["max"]),
        currency, F.lit("direct_data")))


# Glassdoor pay periods (trimmed, upper-cased) and the interval each names.
GLASSDOOR_PERIODS = {
    "ANNUAL": "yearly", "YEARLY": "yearly", "YEAR": "yearly",
    "MONTHLY": "monthly", "MONTH": "monthly",
    "WEEKLY": "weekly", "WEEK": "weekly",
    "DAILY": "daily", "DAY": "daily",
    "HOURLY": "hourly", "HOUR": "hourly",
}

DECIMAL_TEXT = WS_CLASS + r"*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?" + WS_CLASS + "*"


def finite_number(text: Column) -> Column:
    """A number written as decimal text; blank is 0, anything else null.

    Plain decimal notation only: ``NaN``, ``Infinity``, hexadecimal and
    suffixed forms such as ``1d`` are not numbers here.
    """
    value = F.when(text.rlike("^" + DECIMAL_TEXT + "$"), (trim_ws(text)).try_cast("double"))
    value = F.when(trim_ws(text) == "", F.lit(0.0)).otherwise(value)
    return F.when(~F.isnan(value) & (F.abs(value) < float("inf")), value)


def pay_from_percentiles(header: Column | str) -> Column:
    """Glassdoor pay: 10th and 90th percentile as min and max, truncated."""
    header = col_of(header)
    interval = lookup(F.upper(trim_ws(header["payPeriod"])), GLASSDOOR_PERIODS)
    adjusted = header["payPeriodAdjustedPay"]
    lo = truncate_toward_zero(finite_number(adjusted["p10"]))
    hi = truncate_toward_zero(finite_number(adjusted["p90"]))
    currency = F.coalesce(trimmed_or_null(header["payCurrency"]), F.lit("USD"))
    return F.when(interval.isNotNull() & adjusted.isNotNull() & (lo.isNotNull() | hi.isNotNull()),
                  compensation(interval, lo, hi, currency, F.lit("direct_data")))


CARD_NUMBER = r"(-?\d+(?:\.\d+)?)([kKmM])?"


def _card_amount(part: Column) -> Column:
    p = F.regexp_replace(part, ",", "")
    number = regex_group(p, CARD_NUMBER, 1).cast("double")
    suffix = F.lower(F.regexp_extract(p, CARD_NUMBER, 2))
    scale = F.when(suffix == "k", 1000.0).when(suffix == "m", 1_000_000.0).otherwise(1.0)
    return round_half_up(number * scale)


def pay_from_card_labels(text: Column | str) -> Column:
    """LinkedIn card pay such as ``$120K-$150K/yr``.

    Split on hyphens (an en dash is not a separator); two non-empty parts
    are needed, each with a number and an optional K or M suffix.  A leading
    ``$`` means USD, otherwise the first character is the currency.
    """
    text = col_of(text)
    parts = F.filter(F.transform(F.split(text, "-"), trim_ws), lambda p: p != "")
    lo = _card_amount(F.get(parts, 0))
    hi = _card_amount(F.get(parts, 1))
    currency = F.when(text.startswith("$"), "USD").otherwise(F.substring(text, 1, 1))
    interval = (F.when(text.rlike("(?i)hour|hr"), "hourly")
                .when(text.rlike("(?i)month"), "monthly")
                .when(text.rlike("(?i)week"), "weekly")
                .when(text.rlike("(?i)day"), "daily")
                .otherwise("yearly"))
    return F.when(text.isNotNull() & (F.size(parts) >= 2) & lo.isNotNull() & hi.isNotNull(),
                  compensation(interval, lo, hi, currency, F.lit("direct_data")))


INR_UNITS = (r"(?i)(\d+(?:\.\d+)?)" + WS_CLASS + r"*-" + WS_CLASS + r"*(\d+(?:\.\d+)?)" + WS_CLASS
             + r"*(lacs?|lakhs?|lakh|cr|crore|crores)" + NOT_WORD)
INR_PLAIN = (r"(?i)(\d[\d," + WS_IN + r"]*)" + WS_CLASS + r"*-" + WS_CLASS + r"*(\d[\d," + WS_IN
             + r"]*)(?:" + WS_CLASS + r"*(per" + WS_CLASS + r"+month|month|p\.m\.|per" + WS_CLASS
             + r"+annum|annum|year|p\.a\.))?")


def pay_from_inr_labels(label: Column | str) -> Column:
    """Naukri pay from a salary label, in rupees.

    Ranges in lakhs (100,000) or crores (10,000,000) are yearly.  Otherwise a
    plain range with comma or space grouping: monthly when a month word
    follows, yearly for another period token, no interval without one.
    ``Not disclosed`` gives null.
    """
    label = trimmed_or_null(label)
    usable = label.isNotNull() & ~F.lower(label).contains("not disclosed")
    has_units = label.rlike(INR_UNITS)
    unit = F.lower(F.regexp_extract(label, INR_UNITS, 3))
    scale = F.when(unit.startswith("cr"), 10_000_000.0).otherwise(100_000.0)
    units_pay = compensation(
        F.lit("yearly"),
        round_half_up(F.regexp_extract(label, INR_UNITS, 1).cast("double") * scale),
        round_half_up(F.regexp_extract(label, INR_UNITS, 2).cast("double") * scale),
        F.lit("INR"), F.lit("direct_data"))
    has_plain = label.rlike(INR_PLAIN)
    strip = "[," + WS_IN + "]"
    token = F.lower(F.regexp_extract(label, INR_PLAIN, 3))
    plain_pay = compensation(
        F.when(token.contains("month"), "monthly").when(token != "", "yearly"),
        F.regexp_replace(F.regexp_extract(label, INR_PLAIN, 1), strip, "").cast("double"),
        F.regexp_replace(F.regexp_extract(label, INR_PLAIN, 2), strip, "").cast("double"),
        F.lit("INR"), F.lit("direct_data"))
    return F.when(usable & has_units, units_pay).when(usable & has_plain, plain_pay)
