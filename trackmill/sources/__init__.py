"""Readers for raw tables, and readers and writers for the tables that jobs maintain."""
