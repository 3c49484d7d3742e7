"""Weekly pipeline: load CSV deliveries into raw, staging and analytics tables, and query them."""
