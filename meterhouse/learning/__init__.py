"""Machine learning models trained on trip data: durations, unrecorded tips, demand and zone types."""
