"""DuckDB SQL stating what the forum page jobs return, used to test them.

Each constant is one self-contained query over the landed tables registered
as views under their own names. Timestamps are returned as naive UTC values.
"""

# Current fetch of every listing page.
LISTING_PAGES_LATEST_SQL = """
SELECT crawl_id, page_no, fetch_id, app_id, status,
       make_timestamp(epoch_us(fetched_at)) AS fetched_at, html
FROM (SELECT *, row_number() OVER (PARTITION BY crawl_id, page_no
                                   ORDER BY fetched_at DESC, fetch_id DESC) AS rn
      FROM listing_pages)
WHERE rn = 1
"""

# Current fetch of every topic page, URLs compared exactly.
THREAD_PAGES_LATEST_SQL = """
SELECT url, fetch_id, status, make_timestamp(epoch_us(fetched_at)) AS fetched_at, html
FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rn
      FROM thread_pages)
WHERE rn = 1
"""

# Current listing pages one to five that did not fail.
LISTING_PAGE_SCAN_SQL = f"""
SELECT crawl_id, page_no, app_id, fetch_id FROM ({LISTING_PAGES_LATEST_SQL})
WHERE page_no BETWEEN 1 AND 5 AND status BETWEEN 200 AND 299 AND html IS NOT NULL
"""
