"""Analyses of member activity and collaboration on boards."""
