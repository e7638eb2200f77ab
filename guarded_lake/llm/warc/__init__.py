"""WARC support: `records` implements the format, `normalise` makes archives seekable, and `pages` stores crawled pages."""
