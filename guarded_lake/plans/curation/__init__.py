"""Load deliveries into the curated zone and quarantine, and purge rows when their retention period expires."""
