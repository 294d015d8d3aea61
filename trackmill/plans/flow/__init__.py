"""Reports on ticket workflow transitions and durations."""
