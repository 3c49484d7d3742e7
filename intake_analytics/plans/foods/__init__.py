"""Food analysis jobs: name matching, portion sizes and co-occurrence."""
