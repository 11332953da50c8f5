"""Restaurant customer analytics: cohorts, households, locations, segments, preferences and repeat-order prediction."""
