"""Column-expression building blocks: parsing, funnel rules, device ids, slot tags, app names."""
