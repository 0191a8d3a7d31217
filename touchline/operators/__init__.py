"""DataFrame operators: counters, metrics, scores, rosters and reports."""
