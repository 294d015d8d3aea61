"""Jobs that write and maintain tables, handling late-arriving, duplicate and malformed input."""
