"""Data quality checks and profiling for deliveries and the effects of cleaning."""
