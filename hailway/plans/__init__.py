"""DataFrame transformations that build the fact table, marts and reports."""
