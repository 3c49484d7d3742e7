"""Multi-week history tables: merged food log, profile versions and weekly statuses."""
