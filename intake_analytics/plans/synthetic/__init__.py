"""Seeded synthetic data for load tests, and defect injection to test the cleaning rules."""
