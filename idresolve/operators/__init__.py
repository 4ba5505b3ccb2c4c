"""DataFrame-to-DataFrame operators: lookups, classification, audits and reports."""
