"""Named business measures, defined once and evaluated with any grouping and filter."""
