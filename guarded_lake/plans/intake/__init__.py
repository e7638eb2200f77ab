"""File ingestion: land delivered files, verify their integrity, and read them."""
