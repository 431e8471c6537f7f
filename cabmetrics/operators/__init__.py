"""DataFrame-to-DataFrame operators: enrichment, deduplication, filters, audits and checks."""
