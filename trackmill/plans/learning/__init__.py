"""Models trained on historical tickets to triage new ones."""
