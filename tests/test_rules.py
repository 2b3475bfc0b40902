"""Field rules on small hand-built rows, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from jobsift.functions import fields as E
from jobsift.functions.emails import extract_emails
from jobsift.functions.html import document_text, linkedin_cards, linkedin_detail
from jobsift.functions.pay import (annualize_pay, pay_from_card_labels, pay_from_inr_labels,
                                   pay_from_percentiles, with_description_pay)
from jobsift.operators.validate import is_absolute_url

PAY = "struct<interval:string,min_amount:double,max_amount:double,currency:string,salary_source:string>"


def _pay(row):
    return None if row is None else (row["interval"], row["min_amount"], row["max_amount"], row["currency"])


def test_description_pay(spark):
    texts = [("A glazier gets $71,500 - $88,250 a year here",), ("Deckhands: $31 to $38 an hour",), ("Founded in 2015",),
             ("10-15 people, pay $90,000 - $95,000",), ("40 hours a week",), ("$1,200,000",),
             (None,), ("no numbers here",)]
    df = spark.createDataFrame(texts, "t string")
    plain = [_pay(r["p"]) for r in with_description_pay(df, "t", "p", False).collect()]
    annual = [_pay(r["p"]) for r in with_description_pay(df, "t", "p", True).collect()]
    assert plain[0] == ("yearly", 71500.0, 88250.0, "USD")
    assert plain[1] is None and annual[1] == ("yearly", 64480.0, 79040.0, "USD")
    assert plain[2] == ("yearly", 2015.0, 2015.0, "USD")
    assert plain[3] is None
    assert annual[4] == ("yearly", 83200.0, 83200.0, "USD")
    assert plain[5] == ("yearly", 120000.0, 120000.0, "USD")
    assert plain[6] is None and plain[7] is None


def test_annualize_leaves_incomplete_pay(spark):
    df = spark.createDataFrame([(("hourly", 50.0, 60.0, "USD", "direct_data"),),
                                (("hourly", 50.0, None, "USD", "direct_data"),), (None,),
                                (("fortnightly", 1.0, 2.0, "USD", None),), (("yearly", 10.5, 11.49, None, None),)],
                               f"c {PAY}")
    got = [_pay(r["a"]) for r in df.select(annualize_pay("c").alias("a")).collect()]
    assert got == [("yearly", 104000.0, 124800.0, "USD"), ("hourly", 50.0, None, "USD"), None,
                   ("fortnightly", 1.0, 2.0, "USD"), ("yearly", 11.0, 11.0, None)]


def test_card_labels(spark):
    # One row for each rule: suffix on both ends or on one, period word, foreign
    # dollars, millions, a single amount, a dash that is not a hyphen.
    cases = {"$75K-$98K/yr": ("yearly", 75000.0, 98000.0, "USD"), "NZ$61K-NZ$64K": ("yearly", 61000.0, 64000.0, "N"),
             "$70-88K": ("yearly", 70.0, 88000.0, "USD"), "$23-$31/hr": ("hourly", 23.0, 31.0, "USD"),
             "$1.1M-$3M": ("yearly", 1100000.0, 3000000.0, "USD"), "$77K": None, "$51K–$52K": None}
    df = spark.createDataFrame([(label,) for label in cases], "t string")
    got = {r["t"]: _pay(r["p"]) for r in df.select("t", pay_from_card_labels("t").alias("p")).collect()}
    assert got == cases


def test_rupee_labels(spark):
    cases = {"3-7 Lacs P.A.": ("yearly", 300000.0, 700000.0, "INR"), "2-2.5 Cr": ("yearly", 20000000.0, 25000000.0, "INR"),
             "31,000-47,500 per month": ("monthly", 31000.0, 47500.0, "INR"), "8,000-9,000": (None, 8000.0, 9000.0, "INR"),
             "Best in industry": None, " ": None}
    df = spark.createDataFrame([(label,) for label in cases], "t string")
    got = {r["t"]: _pay(r["p"]) for r in df.select("t", pay_from_inr_labels("t").alias("p")).collect()}
    assert got == cases


def test_period_is_read_after_emoji(spark):
    # Characters outside the basic plane before the amount must not shift the text after it.
    df = spark.createDataFrame([("\U0001f389" * 12 + " $90,000 hr",)], "t string")
    assert with_description_pay(df, "t", "p", False).first()["p"]["interval"] == "hourly"


def test_percentile_pay_truncates(spark):
    schema = ("h struct<payPeriod:string,payCurrency:string,"
              "payPeriodAdjustedPay:struct<p10:string,p90:string>>")
    df = spark.createDataFrame([(("HOURLY", None, ("18.99", "27.01")),), (("ANNUAL", "", ("61000.5", "83999.9")),),
                                (("BIWEEKLY", None, ("3", "4")),), (("MONTHLY", None, ("none", None)),)], schema)
    got = [_pay(r["p"]) for r in df.select(pay_from_percentiles("h").alias("p")).collect()]
    assert got == [("hourly", 18.0, 27.0, "USD"), ("yearly", 61000.0, 83999.0, "USD"), None, None]


def test_naukri_dates(spark):
    as_of = dt.datetime(2026, 2, 25, 12, 0)
    df = spark.createDataFrame([("2 days ago", None), ("1 hour ago", None), ("5 hours ago", "1771940800000"),
                                ("Today", None), ("30+ Days Ago", "1771940800"), (None, "bad")],
                               "label string, created string")
    got = [r["d"] for r in df.select(E.naukri_posted(F.col("label"), F.col("created"),
                                                     F.lit(as_of)).alias("d")).collect()]
    assert got[0] == dt.datetime(2026, 2, 23, 12, 0)
    assert got[1] == dt.datetime(2026, 2, 25, 11, 0)
    assert got[2] == dt.datetime(2026, 2, 24, 13, 46, 40)
    assert got[3] == as_of
    assert got[4] == dt.datetime(2026, 2, 24, 13, 46, 40)
    assert got[5] is None


def test_locations_and_skills(spark):
    df = spark.createDataFrame([("Halifax, NS, Canada", "Kochi/Cochin, Kerala", '["Rust", " Go", "rust", ""]'),
                                ("Remote", None, "Perl, , Perl ,Lua"), (None, "Surat", None)],
                               "gd string, nk string, tags string")
    rows = df.select(E.split_comma_location("gd", remote_is_none=True).alias("g"),
                     E.naukri_location("nk").alias("n"), E.split_skills("tags").alias("s")).collect()
    assert tuple(rows[0]["g"]) == ("Canada", "Halifax", "NS", "Halifax, NS, Canada")
    assert rows[1]["g"] is None
    assert tuple(rows[0]["n"]) == ("INDIA", "Kochi", "Kerala", "Kochi/Cochin, Kerala")
    assert tuple(rows[1]["n"]) == ("INDIA", None, None, None)
    assert [r["s"] for r in rows] == [["Rust", "Go", "rust"], ["Perl", "Lua"], None]


def test_emails_and_urls(spark):
    # Addresses below are made up for the test.
    df = spark.createDataFrame([("Mail A@x.example, a@x.example or A@x.example.", "not a url"),
                                (None, "htp:/broken"), ("x@y.examples1", "https://ok.example/a b"),
                                (None, "https://[::1]/"), (None, "https://h.example:99999/"), (None, "https://h.example:65535/")],
                               "t string, u string")
    rows = df.select(extract_emails("t").alias("e"), is_absolute_url(F.col("u")).alias("ok")).collect()
    assert rows[0]["e"] == ["A@x.example", "a@x.example"]
    assert rows[1]["e"] == []
    assert [r["ok"] for r in rows] == [False, True, True, True, False, True]


def test_html_text_and_pages():
    assert document_text("<p>a</p><p>b &amp; c</p><script>var x = '</p>';</script>&nbsp;&copy; T") == \
        "ab & cvar x = '</p>'; © T"
    assert document_text("") is None
    def card(link, inner):
        return f'<div class="job base-search-card"><a class="base-card__full-link" href="{link}">x</a>{inner}</div>'

    # Made-up cards: everything present, only what is needed, no link, no title.
    page = "<main>" + card("https://jobs.example/view/night-baker-77?src=a", (
        '<h3 class="base-search-card__title">Night  baker</h3><h4 class="base-search-card__subtitle">'
        '<a href="/company/crumb">Crumb &amp; Co</a></h4>'
        '<span class="job-search-card__location">Leeds,\n UK</span><time datetime="2026-01-09">old</time>')) + card(
        "https://jobs.example/view/pilot-8", '<h3 class="base-search-card__title">Pilot<b>s</h3>') + (
        '<div class="base-search-card"><h3 class="base-search-card__title">Nowhere</h3></div>') + card(
        "https://jobs.example/view/ghost-9", "")
    cards = {c["card_id"]: c for c in linkedin_cards(page)}
    assert {"77", "8"} <= set(cards) and not any("Nowhere" in (c["title"] or "") for c in cards.values())
    assert cards["77"]["company"] == "Crumb & Co" and cards["77"]["location_text"] == "Leeds, UK"
    assert cards["8"]["title"] == "Pilots"
    detail = ('<html><body><img class="artdeco-entity-image" data-delayed-url="" src="https://img.example/l.png">'
              '<div class="show-more-less-html__markup x"><p>Hi<br>there</p></div>'
              '<ul><li><h3 class="description__job-criteria-subheader">Employment type</h3>'
              '<span class="description__job-criteria-text">Full-time</span></li>'
              '<li><h3>Industries</h3><span class="description__job-criteria-text"> IT </span></li></ul>'
              '<code id="applyUrl"><!--"https://l.example/apply?url=https%3A%2F%2Fjobs.example%2Fa%3Fb%3D1&amp;x=y"--></code>')
    d = linkedin_detail(detail)
    assert d["employment_type"] == "Full-time" and d["industry"] == "IT" and d["seniority"] is None
    assert d["logo"] == "https://img.example/l.png"
    assert d["description_html"] == '<div class="show-more-less-html__markup x"><p>Hi<br>there</p></div>'
    assert d["apply_code"].startswith("<!--")


def test_apply_url_decoding(spark):
    df = spark.createDataFrame([('<!--"https://l.example/apply?url=https%3A%2F%2Fj.example%2Fa%2Bb&amp;h=1"-->',),
                                ('<!--"https://l.example/apply?url=%zz"-->',), ("no url",)], "c string")
    got = [r["u"] for r in df.select(E.linkedin_apply_url("c").alias("u")).collect()]
    assert got == ["https://j.example/a+b&amp;h=1", "%zz", None]


def test_description_markup_is_closed_and_escaped():
    from jobsift.functions.html import linkedin_detail
    # Invented markup with an open list, a bare ampersand and a comment.
    page = ('<div class="show-more-less-html__markup x"><ul><li>Plan & build<li>a &lt; b<br/><!--n--></ul>'
            '<a href="/x?a=1&b=2">go</a></div>')
    assert linkedin_detail(page)["description_html"] == (
        '<div class="show-more-less-html__markup x"><ul><li>Plan &amp; build</li><li>a &lt; b<br><!--n--></li></ul>'
        '<a href="/x?a=1&amp;b=2">go</a></div>')
    nested = '<div class="show-more-less-html__markup">' + "<b>" * 5_000 + "deep"
    assert linkedin_detail(nested)["description_html"].endswith("deep" + "</b>" * 5_000 + "</div>")
