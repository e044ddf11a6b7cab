"""Table-in, table-out operators: look-ups, matching, the ledger, filters and reports."""
