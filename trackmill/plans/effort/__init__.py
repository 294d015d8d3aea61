"""Reports on the allocation and cost of logged time."""
