"""License detection: `notices` holds the templates, `wording` does exact word matching, and `scan` searches a corpus."""
