"""voxlake: store-review and forum-discussion analytics as Spark jobs.

The package turns landed crawl output (review JSON pages, forum listing and
topic HTML pages) into typed tables and reports, for many products at once.
Every operator is a DataFrame-to-DataFrame function that Spark plans and
distributes; see README.md for the module map.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
