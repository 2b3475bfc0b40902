"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant computes a job's result directly from the input tables,
registered as views named captures, searches and job_posts.  The tests run
the Spark job and the SQL side by side and compare the rows.  Timestamps are
compared as instants; dates are UTC dates.
"""

from __future__ import annotations

# ECMAScript white space as an RE2 character class, and a trim built on it.
_WS = r"[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]"


def _trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _utc_date(expr: str) -> str:
    return f"CAST(timezone('UTC', {expr}) AS DATE)"


_DISTINCT_POSTS = "(SELECT DISTINCT ON (run_id, site, page_no, pos) * FROM job_posts)"

_CURRENT = """(SELECT * FROM (SELECT *, coalesce(id, job_url) AS posting_key FROM job_posts)
  QUALIFY row_number() OVER (PARTITION BY site, posting_key
                             ORDER BY captured_at DESC, run_id DESC, page_no DESC, pos DESC) = 1)"""

ANNUALIZED_PAY = f"""
WITH p AS (SELECT run_id, site, page_no, pos, compensation AS c,
                  CASE compensation.interval WHEN 'hourly' THEN 2080 WHEN 'daily' THEN 260
                       WHEN 'weekly' THEN 52 WHEN 'monthly' THEN 12 WHEN 'yearly' THEN 1 END AS k
           FROM {_DISTINCT_POSTS})
SELECT run_id, site, page_no, pos,
       CASE WHEN c IS NOT NULL AND k IS NOT NULL AND c.min_amount IS NOT NULL AND c.max_amount IS NOT NULL
            THEN {{'interval': 'yearly', 'min_amount': floor(c.min_amount * k + 0.5),
                  'max_amount': floor(c.max_amount * k + 0.5), 'currency': c.currency,
                  'salary_source': c.salary_source}}
            ELSE c END AS compensation
FROM p
"""

_JOB_KEYED = f"""(SELECT *, CASE WHEN site = 'indeed' THEN job_url
                              WHEN site IN ('linkedin', 'glassdoor') THEN id
                              ELSE coalesce(id, job_url) END AS job_key
                 FROM {_DISTINCT_POSTS})"""

_FIRST_SEEN = f"""(SELECT * FROM {_JOB_KEYED}
  QUALIFY row_number() OVER (PARTITION BY run_id, site, job_key ORDER BY page_no, pos) = 1)"""

FIRST_SEEN_JOBS = f"""
SELECT run_id, site, job_key, page_no, pos, id, title, job_url, captured_at FROM {_FIRST_SEEN}
"""

SLICED_JOBS = f"""
WITH f AS (SELECT f.*, coalesce(s."offset", 0) AS off, coalesce(s.start_rank, 0) AS sr,
                  coalesce(s.results_wanted, 15) AS lim
           FROM {_FIRST_SEEN} f LEFT JOIN searches s USING (run_id)
           WHERE {_trim("coalesce(f.title, '')")} <> ''),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id, site ORDER BY page_no, pos) - 1 AS n,
             greatest(off - sr, 0) AS skip FROM f)
SELECT run_id, site, job_key, page_no, pos, CAST(n - skip AS INTEGER) AS rank FROM r
WHERE n >= skip AND n < skip + lim AND lim > 0 AND NOT (site = 'glassdoor' AND off >= 900)
"""

_KEPT = "SELECT run_id, site, page_no, pos, id FROM job_posts"


def _word_anywhere(word: str) -> str:
    return (f"(contains(lower(coalesce(title, '')), '{word}') OR contains(lower(coalesce(company, '')), '{word}')"
            f" OR contains(lower(coalesce(description, '')), '{word}')"
            f" OR len(list_filter(coalesce(skills, []::VARCHAR[]), lambda s: contains(lower(coalesce(s, '')), '{word}'))) > 0)")


KEYWORD_MATCHES = f"{_KEPT} WHERE {_word_anywhere('data')} AND {_word_anywhere('engineer')}"


def _place_part(part: str) -> str:
    return " OR ".join(f"coalesce(lower({_trim(f'location.{f}')}) = '{part}', false)"
                       for f in ("city", "state", "country"))


LOCATION_MATCHES = f"{_KEPT} WHERE ({_place_part('austin')}) AND ({_place_part('tx')})"

RECENT_POSTINGS = f"""{_KEPT}
WHERE date_posted IS NOT NULL
  AND date_posted >= TIMESTAMPTZ '2026-03-01 00:00:00+00'
      - to_hours(CASE WHEN site IN ('glassdoor', 'naukri') THEN greatest(24 // 24, 1) * 24 ELSE 24 END)
"""

JOB_TYPE_MATCHES = f"{_KEPT} WHERE coalesce(list_contains(job_type, 'fulltime'), false)"

REMOTE_POSTINGS = f"{_KEPT} WHERE is_remote IS TRUE"

SITE_MATCHES = f"{_KEPT} WHERE site IN ('linkedin', 'naukri')"

EASY_APPLY_POSTINGS = """
SELECT j.run_id, j.site, j.page_no, j.pos, j.id
FROM job_posts j LEFT JOIN searches s USING (run_id)
WHERE (j.site = 'glassdoor' AND CASE WHEN json_valid(j.metadata)
                                     THEN json_type(j.metadata, '$.easyApply') = 'BOOLEAN'
                                          AND json_extract_string(j.metadata, '$.easyApply') = 'true'
                                     ELSE false END)
   OR (j.site = 'indeed' AND s.easy_apply IS TRUE AND s.hours_old IS NULL)
   OR (j.site = 'linkedin' AND s.easy_apply IS TRUE)
"""

LISTED_COMPANY_POSTINGS = """
SELECT run_id, site, page_no, pos, id, company_url FROM job_posts
WHERE company_url IN (SELECT u FROM (SELECT unnest(company_urls) AS u FROM searches) WHERE u IS NOT NULL)
"""

CURRENT_POSTINGS = f"""
WITH k AS (SELECT *, coalesce(id, job_url) AS posting_key FROM job_posts),
agg AS (SELECT site, posting_key, min(captured_at) AS first_seen_at, count(DISTINCT run_id) AS times_seen
        FROM k GROUP BY site, posting_key)
SELECT c.site, c.posting_key, id, title, company, compensation, job_url, description, date_posted,
       run_id, page_no, pos, captured_at, first_seen_at, times_seen
FROM {_CURRENT} c JOIN agg USING (site, posting_key)
"""

NEW_POSTINGS_PER_DAY = f"""
WITH d AS (SELECT site, coalesce(id, job_url) AS k, {_utc_date("captured_at")} AS day, captured_at
           FROM {_DISTINCT_POSTS}),
firsts AS (SELECT site, k, min(captured_at) AS f FROM d GROUP BY site, k),
fresh AS (SELECT site, {_utc_date("f")} AS day, count(*) AS n FROM firsts GROUP BY ALL)
SELECT d.site, d.day, CAST(coalesce(any_value(fresh.n), 0) AS BIGINT) AS new_postings,
       count(*) AS captures, count(DISTINCT d.k) AS distinct_postings
FROM d LEFT JOIN fresh USING (site, day) GROUP BY d.site, d.day
"""

EXPIRED_POSTINGS = """
WITH k AS (SELECT *, coalesce(id, job_url) AS posting_key FROM job_posts)
SELECT site, posting_key, title, company, min(captured_at) OVER (PARTITION BY site, posting_key) AS first_seen_at,
       captured_at AS last_seen_at
FROM k
QUALIFY row_number() OVER (PARTITION BY site, posting_key
                           ORDER BY captured_at DESC, run_id DESC, page_no DESC, pos DESC) = 1
    AND captured_at < (SELECT max(captured_at) - to_hours(7 * 24) FROM job_posts)
"""

COMPANY_POSTING_COUNTS = f"""
WITH c AS (SELECT *, {_trim("company")} AS nm FROM {_CURRENT}),
c2 AS (SELECT *, lower(nm) AS ck FROM c WHERE nm IS NOT NULL AND nm <> ''),
names AS (SELECT ck, nm FROM (SELECT ck, nm, count(*) AS n FROM c2 GROUP BY ck, nm)
          QUALIFY row_number() OVER (PARTITION BY ck ORDER BY n DESC, nm) = 1)
SELECT c2.ck AS company_key, names.nm AS name, count(*) AS postings, count(DISTINCT site) AS sites,
       count(*) FILTER (WHERE is_remote) AS remote_postings,
       count(*) FILTER (WHERE compensation IS NOT NULL AND compensation.min_amount IS NOT NULL) AS with_pay
FROM c2 JOIN names USING (ck) GROUP BY c2.ck, names.nm
"""


def _place(field: str) -> str:
    return f"upper(nullif({_trim(f'location.{field}')}, ''))"


POSTINGS_BY_LOCATION = f"""
SELECT {_place("country")} AS country, {_place("state")} AS state, {_place("city")} AS city,
       count(*) AS postings, count(*) FILTER (WHERE is_remote) AS remote_postings
FROM {_CURRENT} GROUP BY ALL
"""

REMOTE_SHARE_BY_MONTH = f"""
WITH d AS (SELECT *, coalesce(id, job_url) AS k, CAST(date_trunc('month', {_utc_date("captured_at")}) AS DATE) AS m
           FROM job_posts),
l AS (SELECT site, m, k, is_remote FROM d
      QUALIFY row_number() OVER (PARTITION BY site, m, k
                                 ORDER BY captured_at DESC, run_id DESC, page_no DESC, pos DESC) = 1)
SELECT site, m AS month, count(*) AS postings, count(*) FILTER (WHERE is_remote) AS remote,
       CAST(count(*) FILTER (WHERE is_remote) AS DOUBLE) / count(*) AS remote_share
FROM l GROUP BY site, m
"""

PAY_QUALITY_REPORT = f"""
SELECT site, count(*) AS rows,
       count(*) FILTER (WHERE compensation IS NOT NULL) AS with_pay,
       count(*) FILTER (WHERE compensation IS NOT NULL AND compensation.min_amount IS NULL) AS null_min,
       count(*) FILTER (WHERE compensation.min_amount = 0) AS zero_min,
       count(*) FILTER (WHERE compensation.min_amount > compensation.max_amount) AS inverted,
       count(*) FILTER (WHERE compensation IS NOT NULL AND compensation.interval IS NULL) AS no_interval,
       count(*) FILTER (WHERE compensation IS NOT NULL
                        AND NOT coalesce(regexp_full_match(compensation.currency, '[A-Z]{{3}}'), false)) AS odd_currency
FROM {_DISTINCT_POSTS} GROUP BY site
"""

SKILLS_DEMAND = f"""
WITH cur AS (SELECT * FROM {_CURRENT} WHERE site = 'naukri' AND skills IS NOT NULL),
s AS (SELECT DISTINCT posting_key, month, lower({_trim("x")}) AS skill
      FROM (SELECT posting_key, CAST(date_trunc('month', {_utc_date("captured_at")}) AS DATE) AS month,
                   unnest(skills) AS x FROM cur)),
n AS (SELECT month, skill, count(*) AS postings FROM s WHERE skill IS NOT NULL AND skill <> '' GROUP BY ALL)
SELECT month, skill, postings, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY postings DESC, skill) AS rank FROM n)
WHERE rank <= 20
"""

POSTING_VERSIONS = f"""
WITH d AS (SELECT site, coalesce(id, job_url) AS posting_key, captured_at, run_id, page_no, pos, title, compensation
           FROM {_DISTINCT_POSTS}),
o AS (SELECT *, CASE WHEN row_number() OVER w = 1 OR title IS DISTINCT FROM lag(title) OVER w
                          OR compensation IS DISTINCT FROM lag(compensation) OVER w THEN 1 ELSE 0 END AS st
      FROM d WINDOW w AS (PARTITION BY site, posting_key ORDER BY captured_at, run_id, page_no, pos)),
v AS (SELECT *, sum(st) OVER (PARTITION BY site, posting_key ORDER BY captured_at, run_id, page_no, pos
                              ROWS UNBOUNDED PRECEDING) AS version FROM o),
g AS (SELECT site, posting_key, CAST(version AS INTEGER) AS version,
             first(title ORDER BY captured_at, run_id, page_no, pos) AS title,
             first(compensation ORDER BY captured_at, run_id, page_no, pos) AS compensation,
             min(captured_at) AS valid_from, count(*) AS captures
      FROM v GROUP BY ALL)
SELECT site, posting_key, version, title, compensation, valid_from,
       lead(valid_from) OVER (PARTITION BY site, posting_key ORDER BY version) AS valid_to, captures
FROM g
"""

INDEED_COUNTRY_DOMAINS = f"""
WITH k AS (SELECT run_id, upper({_trim("coalesce(country, 'USA')")}) AS ck FROM searches),
m AS (SELECT * FROM (VALUES ('USA', 'www', 'US'), ('US', 'www', 'US'), ('UNITED STATES', 'www', 'US'),
                            ('UK', 'uk', 'GB'), ('UNITED KINGDOM', 'uk', 'GB'), ('CANADA', 'ca', 'CA'),
                            ('CA', 'ca', 'CA'), ('INDIA', 'in', 'IN'), ('IN', 'in', 'IN'),
                            ('MEXICO', 'mx', 'MX'), ('MX', 'mx', 'MX'), ('GERMANY', 'de', 'DE'),
                            ('DE', 'de', 'DE'), ('FRANCE', 'fr', 'FR'), ('FR', 'fr', 'FR')) AS t(ck, sub, code)),
f AS (SELECT k.run_id, k.ck, m.sub, m.code,
             lower(left(regexp_replace(k.ck, '[^A-Z]', '', 'g'), 2)) AS two FROM k LEFT JOIN m USING (ck))
SELECT run_id, ck AS country_key,
       coalesce(code, upper(CASE WHEN two <> '' THEN two ELSE 'us' END)) AS country_code,
       'https://' || coalesce(sub, CASE WHEN two <> '' THEN two ELSE 'us' END) || '.indeed.com' AS base_url
FROM f
"""

_FAILURES = """(
WITH c AS (SELECT DISTINCT ON (capture_id) * FROM captures),
e AS (SELECT *, site = 'glassdoor' AND kind IN ('search', 'detail') AS gd,
             CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN json_extract(body, '$[0]') END AS env
      FROM c),
e2 AS (SELECT *, CASE WHEN env IS NOT NULL AND json_type(env) = 'OBJECT'
                           AND json_type(env, '$.errors') = 'ARRAY'
                      THEN list_transform(CAST(json_extract(env, '$.errors') AS JSON[]),
                                          lambda m: coalesce(json_extract_string(m, '$.message'), '')) END AS errs
       FROM e),
e3 AS (SELECT *, gd AND (env IS NULL OR json_type(env) = 'NULL' OR coalesce(len(errs), 0) > 0) AS env_bad,
              CASE WHEN gd AND coalesce(len(errs), 0) > 0 THEN array_to_string(errs, '; ') END AS env_msg
       FROM e2),
f AS (SELECT *, coalesce(error_message, env_msg) AS msg FROM e3
      WHERE status IS NULL OR status < 200 OR status > 299 OR error_name IS NOT NULL
            OR error_message IS NOT NULL OR env_bad),
g AS (SELECT *, CASE WHEN status = 429 THEN 'RATE_LIMITED' WHEN status = 403 THEN 'BLOCKED'
                     WHEN status < 200 OR status > 299 THEN 'NETWORK_ERROR'
                     WHEN error_name = 'AbortError' THEN 'TIMEOUT'
                     WHEN contains(lower(coalesce(msg, '')), 'cloudflare') OR contains(lower(coalesce(msg, '')), 'just a moment')
                          OR contains(lower(coalesce(msg, '')), 'enablejs') OR contains(lower(coalesce(msg, '')), 'blocked')
                          THEN 'BLOCKED'
                     WHEN contains(lower(coalesce(msg, '')), 'not implemented') THEN 'UNKNOWN'
                     WHEN error_name IS NOT NULL OR msg IS NOT NULL THEN 'PARSER_ERROR'
                     ELSE 'UNKNOWN' END AS code
      FROM f)
SELECT capture_id, run_id, site, kind, page_no, code,
       code IN ('RATE_LIMITED', 'BLOCKED', 'TIMEOUT') OR coalesce(status >= 500, false) AS retriable,
       CASE WHEN site = 'indeed' AND kind = 'search' THEN 'error' ELSE 'warning' END AS severity,
       status AS status_code, msg AS message
FROM g)"""

CAPTURE_FAILURES = f"SELECT * FROM {_FAILURES}"

RETRY_CANDIDATES = f"""
WITH c AS (SELECT DISTINCT ON (capture_id) * FROM captures),
a AS (SELECT c.run_id, c.site, c.kind, c.page_no, c.job_key, c.capture_id, c.fetched_at, f.code, f.retriable
      FROM c LEFT JOIN {_FAILURES} f USING (capture_id)),
l AS (SELECT *, count(*) OVER (PARTITION BY run_id, site, kind, page_no, job_key) AS attempts FROM a
      QUALIFY row_number() OVER (PARTITION BY run_id, site, kind, page_no, job_key
                                 ORDER BY fetched_at DESC, capture_id DESC) = 1)
SELECT run_id, site, kind, page_no, job_key, code, attempts, fetched_at AS last_fetched_at
FROM l WHERE retriable
"""

RUN_SITE_ACTIVITY = f"""
WITH c AS (SELECT DISTINCT ON (capture_id) * FROM captures)
SELECT run_id, site, count(*) FILTER (WHERE kind = 'search') AS search_pages,
       count(*) FILTER (WHERE kind = 'detail') AS detail_requests, count(f.capture_id) AS failed,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       greatest(epoch_ms(max(fetched_at)) - epoch_ms(min(started_at)), 0) AS duration_ms
FROM c LEFT JOIN (SELECT capture_id FROM {_FAILURES}) f USING (capture_id) GROUP BY run_id, site
"""

PREPARED_SEARCHES = """
WITH s AS (SELECT *, coalesce(sites, ['indeed', 'linkedin', 'glassdoor', 'naukri']) AS req FROM searches),
x AS (SELECT * FROM (SELECT *, unnest(req) AS site, generate_subscripts(req, 1) AS i FROM s)
      QUALIFY row_number() OVER (PARTITION BY run_id, site ORDER BY i) = 1),
y AS (SELECT *,
        search_term IS NULL OR search_term = ''
        OR len(list_filter(req, lambda v: v IS NULL OR v NOT IN ('indeed', 'linkedin', 'glassdoor', 'naukri'))) > 0
        OR coalesce(job_type NOT IN ('fulltime', 'parttime', 'internship', 'contract'), false)
        OR coalesce(description_format NOT IN ('markdown', 'html'), false)
        OR coalesce(hours_old < 0, false) OR coalesce("offset" < 0, false) OR coalesce(start_rank < 0, false)
        OR coalesce(results_wanted < 1, false) AS bad,
        (site = 'indeed' AND CAST(hours_old IS NOT NULL AS INT)
                             + CAST(job_type IS NOT NULL OR coalesce(is_remote, false) AS INT)
                             + CAST(coalesce(easy_apply, false) AS INT) > 1)
        OR (site = 'linkedin' AND hours_old IS NOT NULL AND coalesce(easy_apply, false)) AS conflict
      FROM x)
SELECT run_id, site, search_term, upper(coalesce(country, 'USA')) AS country,
       coalesce(results_wanted, 15) AS results_wanted, coalesce("offset", 0) AS "offset",
       coalesce(description_format, 'markdown') AS description_format,
       coalesce(is_remote, false) AS is_remote, coalesce(easy_apply, false) AS easy_apply,
       coalesce(strict, false) AS strict,
       CASE WHEN bad THEN 'INVALID_INPUT' WHEN conflict THEN 'UNSUPPORTED_COMBINATION' END AS code,
       CASE WHEN bad THEN 'error' WHEN conflict THEN CASE WHEN coalesce(strict, false) THEN 'error' ELSE 'warning' END END
         AS severity
FROM y
"""

POSTING_SORT_ORDER = """
SELECT run_id, site, page_no, pos, date_posted, title,
       row_number() OVER (ORDER BY run_id, site, date_posted DESC NULLS LAST, title COLLATE en_us, page_no, pos) AS seq
FROM job_posts
"""

DISTINCT_CAPTURES = "SELECT DISTINCT ON (capture_id) * FROM captures"

SITE_HEALTH = f"""
WITH c AS (SELECT DISTINCT ON (capture_id) * FROM captures)
SELECT c.site, to_timestamp(floor(epoch(c.fetched_at) / 900) * 900) AS window_start, count(*) AS requests,
       count(f.capture_id) AS failed, count(*) FILTER (WHERE f.code = 'RATE_LIMITED') AS rate_limited,
       count(*) FILTER (WHERE f.code = 'BLOCKED') AS blocked
FROM c LEFT JOIN {_FAILURES} f USING (capture_id) GROUP BY ALL
"""

def _collapsed(expr: str) -> str:
    return f"lower({_trim(f"regexp_replace({expr}, '{_WS}+', ' ', 'g')")})"


# Connected components by reachability: every node reaches the labels of all
# nodes of its component through shared links; the least one names it.
DUPLICATE_CLUSTERS = f"""
WITH RECURSIVE cur AS {_CURRENT},
links AS (
  SELECT site || ':' || posting_key AS node, 'apply' || chr(0) || external_apply_url AS link
  FROM cur WHERE external_apply_url IS NOT NULL
  UNION SELECT site || ':' || posting_key, 'direct' || chr(0) || job_url_direct
  FROM cur WHERE job_url_direct IS NOT NULL
  UNION SELECT site || ':' || posting_key,
               'text' || chr(0) || {_collapsed("company")} || chr(0) || {_collapsed("title")}
               || chr(0) || {_collapsed("location.city")}
  FROM cur WHERE company IS NOT NULL AND title IS NOT NULL AND location.city IS NOT NULL),
adjacent AS (SELECT DISTINCT a.node AS a, b.node AS b FROM links a JOIN links b USING (link)),
reach(node, label) AS (
  SELECT a, a FROM adjacent WHERE a = b
  UNION SELECT adjacent.b, reach.label FROM reach JOIN adjacent ON reach.node = adjacent.a),
comp AS (SELECT node, min(label) AS cluster_id FROM reach GROUP BY node),
sized AS (SELECT node, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM comp)
SELECT c.site, c.posting_key, s.cluster_id, s.cluster_size
FROM cur c JOIN sized s ON s.node = c.site || ':' || c.posting_key
WHERE s.cluster_size > 1
"""

# Every address in the raw description, left to right, repeats dropped with
# the first kept (case-sensitive).  The greedy top-level domain always ends
# before a non-letter, so the pattern needs no look-ahead here.
EXTRACTED_EMAILS = f"""
SELECT run_id, site, page_no, pos,
       CASE WHEN description IS NULL THEN []::VARCHAR[]
            ELSE list_filter(m, lambda x, i: list_position(m, x) = i) END AS emails
FROM (SELECT *, regexp_extract_all(description, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\\.[a-zA-Z]{{2,}}') AS m
      FROM {_DISTINCT_POSTS})
"""

# Readable job elements (JSON objects) of usable Naukri search pages, with
# their place among all the page's elements.
_NAUKRI_JOBS = """(
  WITH pages AS (
    SELECT DISTINCT ON (capture_id) capture_id, body FROM captures
    WHERE site = 'naukri' AND kind = 'search' AND status BETWEEN 200 AND 299 AND error_name IS NULL
      AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.jobDetails') = 'ARRAY'),
  els AS (
    SELECT capture_id, unnest(range(CAST(json_array_length(body, '$.jobDetails') AS BIGINT))) AS pos, body
    FROM pages)
  SELECT capture_id, CAST(pos AS INTEGER) AS pos, json_extract(body, '$.jobDetails[' || pos || ']') AS el
  FROM els WHERE json_type(json_extract(body, '$.jobDetails[' || pos || ']')) = 'OBJECT')"""

NAUKRI_SKILLS = f"""
WITH tags AS (
  SELECT capture_id, pos, json_extract_string(el, '$.jobId') AS job_id,
         CASE WHEN json_type(el, '$.tagsAndSkills') = 'ARRAY'
              THEN CAST(json_extract_string(el, '$.tagsAndSkills[*]') AS VARCHAR[])
              WHEN json_type(el, '$.tagsAndSkills') = 'VARCHAR'
              THEN string_split(json_extract_string(el, '$.tagsAndSkills'), ',') END AS items
  FROM {_NAUKRI_JOBS}),
clean AS (
  SELECT capture_id, pos, job_id,
         list_filter(list_transform(items, lambda s: {_trim("s")}), lambda s: s IS NOT NULL AND s <> '') AS l
  FROM tags)
SELECT capture_id, pos, job_id,
       CASE WHEN len(l) > 0 THEN list_filter(l, lambda x, i: list_position(l, x) = i) END AS skills
FROM clean
"""

NAUKRI_WORK_MODES = f"""
WITH j AS (
  SELECT capture_id, pos, json_extract_string(el, '$.jobId') AS job_id,
         json_extract_string(el, '$.title') AS title, json_extract_string(el, '$.jobDescription') AS d,
         json_extract_string(list_filter(CAST(json_extract(el, '$.placeholders[*]') AS JSON[]),
                                         lambda p: lower(json_extract_string(p, '$.type')) = 'location')[1],
                             '$.label') AS loc
  FROM {_NAUKRI_JOBS}),
t AS (SELECT *, lower(coalesce(loc, '') || ' ' || coalesce(title, '') || ' ' || coalesce(d, '')) AS txt FROM j)
SELECT capture_id, pos, job_id,
       CASE WHEN contains(txt, 'hybrid') THEN 'Hybrid'
            WHEN contains(txt, 'remote') OR contains(txt, 'work from home') OR contains(txt, 'wfh') THEN 'Remote'
            WHEN d IS NULL OR d = '' THEN NULL
            ELSE 'Work from office' END AS work_from_home_type
FROM t
"""

NAUKRI_PAGE_JOBS = """
WITH pages AS (
  SELECT DISTINCT ON (capture_id) capture_id, run_id, page_no, body FROM captures
  WHERE site = 'naukri' AND kind = 'search' AND status BETWEEN 200 AND 299 AND error_name IS NULL
    AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.jobDetails') = 'ARRAY'),
els AS (
  SELECT capture_id, run_id, page_no, body,
         unnest(range(CAST(json_array_length(body, '$.jobDetails') AS BIGINT))) AS pos
  FROM pages),
e AS (SELECT *, json_extract(body, '$.jobDetails[' || pos || ']') AS el,
             json_extract_string(body, '$.totalJobs') AS total FROM els)
SELECT capture_id, run_id, page_no, CAST(pos AS INTEGER) AS pos,
       coalesce(json_type(el) = 'OBJECT', false) AS readable,
       CASE WHEN json_type(el) = 'OBJECT' THEN json_extract_string(el, '$.jobId') END AS job_id,
       CASE WHEN json_type(el) = 'OBJECT' THEN json_extract_string(el, '$.title') END AS title,
       CASE WHEN regexp_full_match(total, '[0-9]+') THEN TRY_CAST(total AS BIGINT) END AS total_jobs
FROM e
"""

# Non-null jobs of usable Indeed search pages; the two unnests run side by
# side, pairing each job with its place.
INDEED_PAGE_JOBS = r"""
WITH pages AS (
  SELECT DISTINCT ON (capture_id) capture_id, run_id, page_no, body FROM captures
  WHERE site = 'indeed' AND kind = 'search' AND status BETWEEN 200 AND 299 AND error_name IS NULL
    AND json_valid(body) AND json_type(body, '$.data.jobSearch') = 'OBJECT'),
jobs AS (
  SELECT capture_id, run_id, page_no,
         CASE WHEN json_type(body, '$.data.jobSearch.pageInfo.nextCursor') NOT IN ('OBJECT', 'ARRAY', 'NULL')
              THEN json_extract_string(body, '$.data.jobSearch.pageInfo.nextCursor') END AS next_cursor,
         list_filter(list_transform(CASE WHEN json_type(body, '$.data.jobSearch.results') = 'ARRAY'
                                         THEN CAST(json_extract(body, '$.data.jobSearch.results[*]') AS JSON[]) END,
                                    lambda r: json_extract(r, '$.job')),
                     lambda j: json_type(j) = 'OBJECT') AS js
  FROM pages),
rows AS (SELECT capture_id, run_id, page_no, next_cursor, unnest(js) AS j, unnest(range(len(js))) AS pos FROM jobs)
SELECT capture_id, run_id, page_no, CAST(pos AS INTEGER) AS pos,
       json_extract_string(j, '$.key') AS job_key, json_extract_string(j, '$.title') AS title,
       CASE WHEN json_type(j, '$.datePublished') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.datePublished') AS BIGINT) END AS date_published,
       next_cursor
FROM rows
"""

# Listings of usable Glassdoor search pages: envelope 0 must be an object
# without errors; the next cursor is the one numbered page_no + 1.
GLASSDOOR_PAGE_LISTINGS = f"""
WITH pages AS (
  SELECT DISTINCT ON (capture_id) capture_id, run_id, page_no, json_extract(body, '$[0]') AS env FROM captures
  WHERE site = 'glassdoor' AND kind = 'search' AND status BETWEEN 200 AND 299 AND error_name IS NULL
    AND json_valid(body) AND json_type(body) = 'ARRAY'),
ok AS (
  SELECT * FROM pages
  WHERE json_type(env) = 'OBJECT'
    AND coalesce(json_array_length(env, '$.errors'), 0) = 0),
lists AS (
  SELECT capture_id, run_id, page_no, env,
         list_filter(CASE WHEN json_type(env, '$.data.jobListings.jobListings') = 'ARRAY'
                          THEN CAST(json_extract(env, '$.data.jobListings.jobListings[*]') AS JSON[]) END,
                     lambda x: json_type(x) = 'OBJECT') AS ls,
         list_filter(CASE WHEN json_type(env, '$.data.jobListings.paginationCursors') = 'ARRAY'
                          THEN CAST(json_extract(env, '$.data.jobListings.paginationCursors[*]') AS JSON[]) END,
                     lambda c: TRY_CAST(json_extract_string(c, '$.pageNumber') AS INTEGER) = page_no + 1) AS cs
  FROM ok),
rows AS (SELECT *, unnest(ls) AS l, unnest(range(len(ls))) AS pos FROM lists)
SELECT capture_id, run_id, page_no, CAST(pos AS INTEGER) AS pos,
       nullif({_trim("json_extract_string(l, '$.jobview.job.listingId')")}, '') AS listing_id,
       coalesce(json_extract_string(l, '$.jobview.job.jobTitleText'), json_extract_string(l, '$.jobview.header.jobTitleText')) AS title,
       CASE WHEN json_type(env, '$.data.jobListings.totalJobsCount') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(env, '$.data.jobListings.totalJobsCount') AS BIGINT) END AS total_jobs,
       json_extract_string(cs[1], '$.cursor') AS next_cursor
FROM rows
"""

# Full descriptions of Glassdoor detail captures, with the response's errors
# or a failed request (a missing status included) as the warning.
GLASSDOOR_DETAILS = f"""
WITH d AS (
  SELECT DISTINCT ON (capture_id) capture_id, run_id, job_key, status, error_name,
         CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN json_extract(body, '$[0]') END AS env
  FROM captures WHERE site = 'glassdoor' AND kind = 'detail'),
m AS (
  SELECT *, coalesce(status BETWEEN 200 AND 299 AND error_name IS NULL, false) AS ok,
         CASE WHEN json_type(env, '$.errors') = 'ARRAY'
              THEN list_transform(CAST(json_extract(env, '$.errors[*]') AS JSON[]),
                                  lambda e: coalesce(json_extract_string(e, '$.message'), '')) END AS msgs,
         {_trim("json_extract_string(env, '$.data.jobview.job.description')")} AS text
  FROM d)
SELECT capture_id, run_id, job_key,
       CASE WHEN ok AND regexp_full_match(coalesce(job_key, ''), '[0-9]+') AND text <> '' THEN text END AS description,
       CASE WHEN NOT ok THEN 'detail fetch failed'
            WHEN len(msgs) > 0 THEN array_to_string(msgs, '; ') END AS warning
FROM m
"""

# The place each Glassdoor run searched.  Warning texts are free wording, so
# only the id and type are stated; a run with any problem has neither.
GLASSDOOR_SEARCH_PLACES = f"""
WITH wants AS (
  SELECT run_id, is_remote, location FROM searches
  WHERE sites IS NULL OR list_contains(sites, 'glassdoor')),
looks AS (
  SELECT DISTINCT ON (run_id) run_id, capture_id, status, error_name,
         CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN json_extract(body, '$[0]') END AS c
  FROM captures WHERE site = 'glassdoor' AND kind = 'location' ORDER BY run_id, capture_id),
r AS (
  SELECT w.run_id, coalesce(w.is_remote, false) OR coalesce({_trim("w.location")}, '') = '' AS anywhere,
         l.capture_id IS NOT NULL AND coalesce(l.status BETWEEN 200 AND 299, false) AND l.error_name IS NULL AS ok,
         CASE upper({_trim("json_extract_string(l.c, '$.locationType')")}) WHEN 'C' THEN 'CITY' WHEN 'CITY' THEN 'CITY' WHEN 'S' THEN 'STATE'
              WHEN 'STATE' THEN 'STATE' WHEN 'N' THEN 'COUNTRY' WHEN 'COUNTRY' THEN 'COUNTRY' END AS t,
         nullif({_trim("json_extract_string(l.c, '$.locationId')")}, '') AS id
  FROM wants w LEFT JOIN looks l USING (run_id))
SELECT run_id,
       CASE WHEN anywhere THEN '11047' WHEN ok AND t IS NOT NULL AND regexp_full_match(coalesce(id, ''), '[0-9]+') THEN id END AS location_id,
       CASE WHEN anywhere THEN 'STATE' WHEN ok AND t IS NOT NULL AND regexp_full_match(coalesce(id, ''), '[0-9]+') THEN t END AS location_type
FROM r
"""

CONSOLIDATED_JOBS = f"""
WITH clusters AS ({DUPLICATE_CLUSTERS}),
cur AS (SELECT c.*, site || ':' || posting_key AS node, min(first_at) AS first_seen_at
        FROM {_CURRENT} c
        JOIN (SELECT site, coalesce(id, job_url) AS posting_key, min(captured_at) AS first_at FROM job_posts GROUP BY ALL) f
        USING (site, posting_key) GROUP BY ALL),
named AS (SELECT cur.*, coalesce(cluster_id, node) AS job_id FROM cur LEFT JOIN clusters USING (site, posting_key))
SELECT job_id,
  first(title ORDER BY captured_at DESC, node) FILTER (WHERE {_trim("title")} <> '') AS title,
  first(company ORDER BY captured_at DESC, node) FILTER (WHERE {_trim("company")} <> '') AS company,
  first(location ORDER BY captured_at DESC, node) FILTER (WHERE location IS NOT NULL) AS location,
  first(description ORDER BY captured_at DESC, node) FILTER (WHERE {_trim("description")} <> '') AS description,
  first(compensation ORDER BY captured_at DESC, node) FILTER (WHERE compensation IS NOT NULL) AS compensation,
  first(date_posted ORDER BY captured_at DESC, node) FILTER (WHERE date_posted IS NOT NULL) AS date_posted,
  list_sort(list(DISTINCT site)) AS sites, list_sort(list(DISTINCT job_url)) AS job_urls, count(*) AS postings,
  min(first_seen_at) AS first_seen_at, max(captured_at) AS last_seen_at
FROM named GROUP BY job_id
"""

POSTING_LIFETIMES = f"""
WITH cur AS ({CURRENT_POSTINGS}),
aged AS (SELECT site, CAST(floor((epoch_us(captured_at) - epoch_us(least(coalesce(date_posted, first_seen_at), first_seen_at)))
                                 / 86400e6) AS INT) AS age_days,
                captured_at < (SELECT max(captured_at) - to_hours(7 * 24) FROM job_posts) AS closed
         FROM cur),
ages AS (SELECT site, age_days, count(*) AS reached, count(*) FILTER (WHERE closed) AS closed FROM aged GROUP BY ALL),
risk AS (SELECT site, age_days, closed, (SELECT sum(reached) FROM ages o WHERE o.site = a.site AND o.age_days >= a.age_days) AS at_risk
         FROM ages a WHERE closed > 0)
SELECT site, age_days, CAST(at_risk AS BIGINT) AS at_risk, closed,
       (SELECT product(1 - o.closed / o.at_risk) FROM risk o WHERE o.site = r.site AND o.age_days <= r.age_days) AS survival
FROM risk r
"""

_TEXTS = ("id title company company_url company_logo company_industry job_url job_url_direct work_from_home_type description "
          "description_format job_level job_function experience_range listing_type external_apply_url").split()
_LISTS = "job_type skills emails".split()
_PLAIN = "company_rating company_reviews_count vacancy_count is_remote date_posted".split()
_FILLED = {
    **{f: f"coalesce({_trim(f)} <> '', false)" for f in _TEXTS}, **{f: f"{f} IS NOT NULL" for f in _PLAIN},
    **{f: f"coalesce(len(list_filter({f}, lambda x: coalesce({_trim('x')} <> '', false))) > 0, false)" for f in _LISTS},
    "location": " OR ".join(f"coalesce({_trim(f'location.{f}')} <> '', false)" for f in ("country", "city", "state", "display")),
    "compensation": "compensation.min_amount IS NOT NULL OR compensation.max_amount IS NOT NULL OR " + " OR ".join(
        f"coalesce({_trim(f'compensation.{f}')} <> '', false)" for f in ("interval", "currency", "salary_source")),
    "metadata": f"""coalesce({_trim("metadata")} <> '' AND NOT regexp_matches(metadata, '^\\s*\\{{\\s*\\}}\\s*$'), false)""",
}

FIELD_COVERAGE = f"""
WITH flags AS (SELECT site, CAST(date_trunc('week', {_utc_date("captured_at")}) AS DATE) AS week,
                      unnest([{", ".join(f"{{'field': '{f}', 'filled': {test}}}" for f, test in _FILLED.items())}]) AS f
               FROM {_DISTINCT_POSTS}),
counts AS (SELECT site, week, f.field AS field, count(*) AS postings, count(*) FILTER (WHERE f.filled) AS filled FROM flags GROUP BY ALL)
SELECT *, filled / postings AS share, lag(filled / postings) OVER (PARTITION BY site, field ORDER BY week) AS previous_share
FROM counts
"""
