"""DataFrame-to-DataFrame operators: cleaning, checks, history, star schema, reports."""
