"""DataFrame-to-DataFrame operators: decoding, profiles, enrichment."""
