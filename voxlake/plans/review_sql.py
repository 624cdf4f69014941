"""DuckDB SQL stating what the review jobs return, used to test them.

Each constant is one self-contained query over the landed tables registered
as views under their own names (``review_pages``, ``products``). Timestamps
are returned as naive UTC values.
"""

# Current fetch of every review page.
CURRENT_REVIEW_PAGES_SQL = """
SELECT crawl_id, page_no, fetch_id, app_id, status,
       make_timestamp(epoch_us(fetched_at)) AS fetched_at,
       make_timestamp(epoch_us(landed_at)) AS landed_at, body
FROM (SELECT *, row_number() OVER (PARTITION BY crawl_id, page_no
                                   ORDER BY fetched_at DESC, fetch_id DESC) AS rn
      FROM review_pages)
WHERE rn = 1
"""

# Current pages with their first bad reason, cursor state and record array.
_CLASSIFIED = f"""
WITH cur AS ({CURRENT_REVIEW_PAGES_SQL}),
parsed AS (
  SELECT *, (status IS NULL OR status < 200 OR status > 299 OR body IS NULL) AS failed,
         CASE WHEN body IS NOT NULL AND json_valid(body) THEN body::JSON END AS doc
  FROM cur),
fields AS (
  SELECT *, CASE WHEN json_type(doc) = 'OBJECT' THEN doc END AS obj FROM parsed),
parts AS (
  SELECT *, json_extract(obj, '$.success') AS success, json_extract(obj, '$.reviews') AS reviews,
         json_extract(obj, '$.cursor') AS cursor FROM fields)
SELECT crawl_id, page_no, fetch_id, app_id, status, fetched_at,
  CASE WHEN failed THEN 'failed'
       WHEN obj IS NULL THEN 'not_json'
       WHEN NOT coalesce(CASE json_type(success)
              WHEN 'BOOLEAN' THEN success::BOOLEAN
              WHEN 'BIGINT' THEN success::DOUBLE <> 0
              WHEN 'UBIGINT' THEN success::DOUBLE <> 0
              WHEN 'DOUBLE' THEN success::DOUBLE <> 0
              WHEN 'VARCHAR' THEN json_extract_string(success, '$') <> ''
              WHEN 'ARRAY' THEN json_array_length(success) > 0
              WHEN 'OBJECT' THEN len(json_keys(success)) > 0
              ELSE false END, false) THEN 'unsuccessful'
       WHEN json_type(reviews) IS DISTINCT FROM 'ARRAY' OR json_array_length(reviews) = 0
            THEN 'no_reviews'
  END AS reason,
  cursor IS NULL OR json_type(cursor) = 'NULL'
    OR (json_type(cursor) = 'VARCHAR' AND json_extract_string(cursor, '$') = '') AS cursor_missing,
  CASE WHEN json_type(reviews) = 'ARRAY' THEN json_array_length(reviews) END AS n_records,
  reviews
FROM parts
"""

# Pages the pager reads: at most ten, stopping before a bad or missing page
# and after a page without a cursor.
REVIEW_PAGE_CUTOFF_SQL = f"""
WITH c AS ({_CLASSIFIED}),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY crawl_id ORDER BY page_no) AS seq
  FROM c WHERE page_no >= 1),
stops AS (
  SELECT crawl_id,
         min(CASE WHEN reason IS NOT NULL OR page_no <> seq THEN seq END) AS first_bad,
         min(CASE WHEN cursor_missing THEN page_no END) AS first_no_cursor
  FROM numbered GROUP BY crawl_id)
SELECT n.crawl_id, n.page_no, n.app_id, n.fetch_id, n.n_records::BIGINT AS n_records
FROM numbered n JOIN stops s USING (crawl_id)
WHERE n.page_no <= 10 AND n.page_no = n.seq
  AND (s.first_bad IS NULL OR n.seq < s.first_bad)
  AND (s.first_no_cursor IS NULL OR n.page_no <= s.first_no_cursor)
"""

INVALID_REVIEW_PAGES_SQL = f"""
SELECT crawl_id, page_no, app_id, fetch_id, status, reason
FROM ({_CLASSIFIED}) WHERE reason IS NOT NULL
"""

_RECORDS = f"""
WITH k AS ({REVIEW_PAGE_CUTOFF_SQL}),
c AS ({_CLASSIFIED}),
pages AS (SELECT c.crawl_id, c.app_id, c.page_no, c.fetched_at, c.reviews, c.n_records
          FROM c JOIN k USING (crawl_id, page_no)),
exploded AS (SELECT crawl_id, app_id, page_no, fetched_at,
                    unnest(range(n_records::BIGINT)) AS pos, reviews FROM pages)
SELECT crawl_id, app_id, page_no, pos::INTEGER AS pos, fetched_at,
       json_extract(reviews, '$[' || pos || ']') AS rec
FROM exploded
"""

_NUMERIC = "('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')"

_CHECKED = f"""
WITH r AS ({_RECORDS}),
f AS (SELECT *, json_extract(rec, '$.timestamp_created') AS ts,
             json_extract(rec, '$.author') AS author,
             json_extract(rec, '$.author.playtime_forever') AS play FROM r)
SELECT *,
  CASE WHEN json_type(rec) <> 'OBJECT' THEN 'not_object'
       WHEN ts IS NULL OR json_type(ts) NOT IN {_NUMERIC} OR ts::DOUBLE = 0
            OR ts::DOUBLE < -62135596800 OR ts::DOUBLE > 253402300799 THEN 'bad_timestamp'
       WHEN author IS NULL OR json_type(author) <> 'OBJECT' THEN 'no_author'
       WHEN play IS NOT NULL AND json_type(play) NOT IN {_NUMERIC} THEN 'bad_playtime'
  END AS reason
FROM f
"""

INVALID_REVIEW_RECORDS_SQL = f"""
SELECT crawl_id, page_no, pos, app_id, reason FROM ({_CHECKED}) WHERE reason IS NOT NULL
"""


def _text(path: str, default: str | None) -> str:
    v = f"json_extract(rec, '{path}')"
    absent = "NULL" if default is None else f"'{default}'"
    return (f"CASE WHEN {v} IS NULL THEN {absent} "
            f"WHEN json_type({v}) = 'VARCHAR' THEN json_extract_string(rec, '{path}') END")


def _count(path: str) -> str:
    v = f"json_extract(rec, '{path}')"
    return (f"CASE WHEN {v} IS NULL THEN 0::BIGINT "
            f"WHEN json_type({v}) IN {_NUMERIC} THEN ({v})::DOUBLE::BIGINT END")


# The typed review table.
NORMALIZED_REVIEWS_SQL = f"""
SELECT crawl_id, app_id, page_no, pos, fetched_at,
  {_text('$.recommendationid', None)} AS recommendationid,
  {_text('$.author.userid', 'Unknown')} AS author,
  {_count('$.author.playtime_forever')} AS playtime,
  {_text('$.review', '')} AS content,
  {_text('$.language', 'unknown')} AS language,
  make_timestamp((ts::DOUBLE * 1000000)::BIGINT) AS timestamp,
  {_count('$.votes_up')} AS votes_up,
  {_count('$.votes_funny')} AS votes_funny,
  coalesce(json_type(json_extract(rec, '$.voted_up')) = 'BOOLEAN'
           AND json_extract(rec, '$.voted_up')::BOOLEAN, false) AS recommended,
  {_count('$.comment_count')} AS comment_count
FROM ({_CHECKED}) WHERE reason IS NULL
"""

_UPDATED = f"""
CASE WHEN json_type(json_extract(rec, '$.timestamp_updated')) IN {_NUMERIC}
      AND json_extract(rec, '$.timestamp_updated')::DOUBLE
          BETWEEN -62135596800 AND 253402300799
     THEN make_timestamp((json_extract(rec, '$.timestamp_updated')::DOUBLE * 1000000)::BIGINT)
END"""

# Current version of every review id: greatest updated (NULL lowest), then
# fetched_at, then position; seen counts the copies.
REVIEW_UPSERT_LATEST_SQL = f"""
WITH v AS (
  SELECT n.*, u.updated FROM ({NORMALIZED_REVIEWS_SQL}) n
  JOIN (SELECT crawl_id, page_no, pos, {_UPDATED} AS updated FROM ({_CHECKED})
        WHERE reason IS NULL) u USING (crawl_id, page_no, pos)
  WHERE recommendationid IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY recommendationid ORDER BY updated DESC NULLS LAST,
           fetched_at DESC, crawl_id DESC, page_no DESC, pos DESC) AS rn,
         count(*) OVER (PARTITION BY recommendationid) AS seen
  FROM v)
SELECT recommendationid, app_id, author, playtime, content, language, timestamp, updated,
       votes_up, votes_funny, recommended, comment_count, crawl_id, fetched_at, seen::BIGINT AS seen
FROM ranked WHERE rn = 1
"""

CURRENT_RECOMMENDATION_SUMMARY_SQL = f"""
WITH cur AS ({REVIEW_UPSERT_LATEST_SQL}),
ids AS (SELECT app_id FROM products UNION SELECT app_id FROM cur)
SELECT ids.app_id, coalesce(s.n, 0)::BIGINT AS reviews, coalesce(s.rec, 0)::BIGINT AS recommended,
       (coalesce(s.n, 0) - coalesce(s.rec, 0))::BIGINT AS not_recommended,
       coalesce(round_even(s.rec::DOUBLE / s.n::DOUBLE * 100 * 10, 0) / 10, 0.0)
         AS recommend_percent,
       coalesce(s.ed, 0)::BIGINT AS edited
FROM ids LEFT JOIN (
  SELECT app_id, count(*) AS n, count(*) FILTER (WHERE recommended) AS rec,
         count(*) FILTER (WHERE updated > timestamp) AS ed FROM cur GROUP BY app_id) s
  USING (app_id)
WHERE ids.app_id IS NOT NULL
"""

_N = f"(SELECT * FROM ({NORMALIZED_REVIEWS_SQL}))"


def _pct(p: str, n: str) -> str:
    return f"(round_even(({p})::DOUBLE / ({n})::DOUBLE * 100 * 10, 0) / 10)"


COLLECT_REVIEWS_SQL = f"""
SELECT * FROM {_N}
WHERE timestamp BETWEEN TIMESTAMP '2025-03-01 00:00:00' AND TIMESTAMP '2025-03-31 23:59:59.999999'
  AND playtime >= 120
"""

FILTER_PERIOD_SQL = f"""
SELECT * FROM {_N}
WHERE timestamp BETWEEN TIMESTAMP '2025-02-10 12:00:00' AND TIMESTAMP '2025-02-20 12:00:00'
"""

FILTER_MIN_PLAYTIME_SQL = f"SELECT * FROM {_N} WHERE playtime >= 120"

FILTER_RECENT_SQL = f"""
SELECT * FROM {_N}
WHERE timestamp BETWEEN TIMESTAMP '2025-03-01 12:00:00' AND TIMESTAMP '2025-03-31 12:00:00'
"""

FILTER_DATE_RANGE_SQL = f"""
SELECT * FROM {_N}
WHERE timestamp >= TIMESTAMP '2025-01-08' AND timestamp < TIMESTAMP '2025-01-22'
"""

DAILY_REVIEW_COUNTS_SQL = f"""
SELECT app_id, CAST(timestamp AS DATE) AS date, count(*)::BIGINT AS count
FROM {_N} GROUP BY ALL
"""

DAILY_POSITIVE_RATIO_SQL = f"""
SELECT app_id, CAST(timestamp AS DATE) AS date,
       {_pct('count(*) FILTER (WHERE recommended)', 'count(*)')} AS positive_ratio
FROM {_N} GROUP BY ALL
"""


def _daily_sentiment(source: str) -> str:
    return f"""
SELECT app_id, date, total, positive, total - positive AS negative, r AS positive_ratio,
       printf('%.1f', r) || '%' AS positive_label
FROM (SELECT app_id, CAST(timestamp AS DATE) AS date, count(*)::BIGINT AS total,
             (count(*) FILTER (WHERE recommended))::BIGINT AS positive,
             {_pct('count(*) FILTER (WHERE recommended)', 'count(*)')} AS r
      FROM {source} GROUP BY ALL)
"""


DAILY_SENTIMENT_SQL = _daily_sentiment(_N)

PERIOD_DAILY_SENTIMENT_SQL = _daily_sentiment(
    f"(SELECT * FROM {_N} WHERE timestamp >= TIMESTAMP '2025-01-08' "
    f"AND timestamp < TIMESTAMP '2025-01-22' AND playtime >= 120)")

LANGUAGE_SENTIMENT_SQL = f"""
SELECT app_id, language, total, positive, total - positive AS negative,
       {_pct('positive', 'total')} AS positive_ratio
FROM (SELECT app_id, language, count(*)::BIGINT AS total,
             (count(*) FILTER (WHERE recommended))::BIGINT AS positive
      FROM {_N} WHERE language IS NOT NULL GROUP BY ALL)
"""

TOP_LANGUAGES_SQL = f"""
SELECT * FROM (SELECT *, (row_number() OVER (PARTITION BY app_id
                         ORDER BY total DESC, language))::INTEGER AS rank
               FROM ({LANGUAGE_SENTIMENT_SQL}))
WHERE rank <= 10
"""

LANGUAGE_TABLE_SQL = f"""
SELECT app_id, language, total, positive, negative, positive_ratio,
       printf('%.1f', positive_ratio) || '%' AS positive_label,
       (row_number() OVER (PARTITION BY app_id ORDER BY total DESC, language))::INTEGER AS rank
FROM ({LANGUAGE_SENTIMENT_SQL})
"""

REVIEW_LANGUAGE_COUNTS_SQL = f"""
SELECT app_id, language, count,
       (row_number() OVER (PARTITION BY app_id ORDER BY count DESC, language))::INTEGER AS rank
FROM (SELECT app_id, language, count(*)::BIGINT AS count FROM {_N}
      WHERE language IS NOT NULL GROUP BY ALL)
"""

_PRODUCTS = f"(SELECT app_id FROM products UNION SELECT app_id FROM {_N})"

REVIEW_SUMMARY_SQL = f"""
SELECT p.app_id, coalesce(s.n, 0)::BIGINT AS total_reviews,
       coalesce(s.play / 60, 0)::DOUBLE AS avg_playtime, coalesce(s.votes, 0)::DOUBLE AS avg_votes,
       coalesce(s.comments, 0)::BIGINT AS total_comments
FROM {_PRODUCTS} p LEFT JOIN (
  SELECT app_id, count(*) AS n, avg(playtime) AS play, avg(votes_up) AS votes,
         sum(comment_count) AS comments FROM {_N} GROUP BY app_id) s USING (app_id)
WHERE p.app_id IS NOT NULL
"""

RECOMMENDATION_SUMMARY_SQL = f"""
SELECT p.app_id, coalesce(s.rec, 0)::BIGINT AS recommended,
       (coalesce(s.n, 0) - coalesce(s.rec, 0))::BIGINT AS not_recommended,
       coalesce({_pct('s.rec', 's.n')}, 0.0) AS recommend_percent
FROM {_PRODUCTS} p LEFT JOIN (
  SELECT app_id, count(*) AS n, count(*) FILTER (WHERE recommended) AS rec
  FROM {_N} GROUP BY app_id) s USING (app_id)
WHERE p.app_id IS NOT NULL
"""

_COLLECTED = f"({COLLECT_REVIEWS_SQL})"

DISTINCT_LANGUAGES_SQL = f"""
SELECT app_id, language,
       (row_number() OVER (PARTITION BY app_id ORDER BY f))::INTEGER AS first_rank,
       f.crawl_id AS first_crawl_id, f.page_no AS first_page_no, f.pos AS first_pos
FROM (SELECT app_id, language, min({{'crawl_id': crawl_id, 'page_no': page_no, 'pos': pos}}) AS f
      FROM {_COLLECTED} GROUP BY ALL)
"""

REVIEW_LISTING_SQL = f"""
SELECT crawl_id, page_no, pos, app_id, author, timestamp, playtime / 60 AS hours,
       printf('%.1f', playtime / 60) AS hours_label, language, content, votes_up, votes_funny,
       row_number() OVER (PARTITION BY app_id ORDER BY crawl_id, page_no, pos) AS rank
FROM {_COLLECTED}
"""

CRAWL_REVIEW_SUMMARY_SQL = f"""
SELECT c.crawl_id, c.app_id, coalesce(s.n, 0)::BIGINT AS total_reviews,
       coalesce(s.play / 60, 0)::DOUBLE AS avg_playtime, coalesce(s.votes, 0)::DOUBLE AS avg_votes,
       coalesce(s.comments, 0)::BIGINT AS total_comments, coalesce(s.rec, 0)::BIGINT AS recommended,
       (coalesce(s.n, 0) - coalesce(s.rec, 0))::BIGINT AS not_recommended,
       coalesce({_pct('s.rec', 's.n')}, 0.0) AS recommend_percent
FROM (SELECT crawl_id, min(app_id) AS app_id FROM review_pages GROUP BY crawl_id) c
LEFT JOIN (SELECT crawl_id, count(*) AS n, avg(playtime) AS play, avg(votes_up) AS votes,
                  sum(comment_count) AS comments, count(*) FILTER (WHERE recommended) AS rec
           FROM {_COLLECTED} GROUP BY crawl_id) s USING (crawl_id)
"""

REVIEW_PAGE_COUNTS_SQL = f"""
SELECT k.crawl_id, k.page_no, k.app_id, k.n_records AS found,
       coalesce(v.n, 0)::BIGINT AS valid, coalesce(c.n, 0)::BIGINT AS kept
FROM ({REVIEW_PAGE_CUTOFF_SQL}) k
LEFT JOIN (SELECT crawl_id, page_no, count(*) AS n FROM {_N} GROUP BY ALL) v
  USING (crawl_id, page_no)
LEFT JOIN (SELECT crawl_id, page_no, count(*) AS n FROM {_COLLECTED} GROUP BY ALL) c
  USING (crawl_id, page_no)
"""

CRAWL_HEALTH_SQL = f"""
WITH f AS (
  SELECT crawl_id, min(app_id) AS app_id, count(DISTINCT fetch_id)::BIGINT AS fetches,
         (count(DISTINCT fetch_id) FILTER (WHERE status IS NULL OR status < 200 OR status > 299
                                           OR body IS NULL))::BIGINT AS failed_fetches,
         count(DISTINCT page_no)::BIGINT AS pages
  FROM review_pages GROUP BY crawl_id),
k AS (SELECT crawl_id, count(*)::BIGINT AS kept_pages, sum(n_records)::BIGINT AS records
      FROM ({REVIEW_PAGE_CUTOFF_SQL}) GROUP BY crawl_id),
c AS ({_CLASSIFIED})
SELECT f.crawl_id, f.app_id, f.fetches, f.failed_fetches, f.pages,
       coalesce(k.kept_pages, 0) AS kept_pages, coalesce(k.records, 0) AS records,
       CASE WHEN coalesce(k.kept_pages, 0) = 10 THEN 'max_pages'
            WHEN coalesce(k.kept_pages, 0) >= 1 AND (SELECT any_value(cursor_missing) FROM c
                 WHERE c.crawl_id = f.crawl_id AND c.page_no = k.kept_pages) THEN 'no_cursor'
            WHEN NOT EXISTS (SELECT 1 FROM c WHERE c.crawl_id = f.crawl_id
                             AND c.page_no = coalesce(k.kept_pages, 0) + 1) THEN 'missing_page'
            ELSE 'bad_page' END AS stop_reason
FROM f LEFT JOIN k USING (crawl_id)
"""

REVIEW_PAGES_LATEST_SQL = CURRENT_REVIEW_PAGES_SQL

WEEKLY_REVIEW_TREND_SQL = f"""
WITH w AS (
  SELECT app_id, CAST(date_trunc('week', CAST(timestamp AS DATE)) AS DATE) AS week_start,
         count(*)::BIGINT AS reviews, (count(*) FILTER (WHERE recommended))::BIGINT AS positive
  FROM {_N} GROUP BY ALL)
SELECT app_id, week_start, reviews, positive, {_pct('positive', 'reviews')} AS positive_ratio,
       (reviews - CASE WHEN lag(week_start) OVER o IS NULL THEN NULL
                       WHEN lag(week_start) OVER o = week_start - 7 THEN lag(reviews) OVER o
                       ELSE 0 END)::BIGINT AS reviews_change
FROM w
WINDOW o AS (PARTITION BY app_id ORDER BY week_start)
"""
