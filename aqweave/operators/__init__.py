"""DataFrame operators: ingest, alignment, statistics, warnings, trends, audits."""
