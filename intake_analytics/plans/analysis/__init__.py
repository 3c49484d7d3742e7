"""Reports for coaches on compliance, engagement, daily intake and meal habits."""
