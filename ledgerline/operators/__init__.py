"""DataFrame operators: snapshots, cleaning, totals, reports, serving."""
