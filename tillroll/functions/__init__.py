"""Native Column expressions: annotation parsing, text rules, PNG headers, geometry."""
