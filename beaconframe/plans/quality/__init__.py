"""Data quality audits of what the permissive load rules drop, set to null or accept."""
