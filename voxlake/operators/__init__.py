"""DataFrame-to-DataFrame operators: page merges, review ingest and reports,
forum extraction, keywords and language identification."""
