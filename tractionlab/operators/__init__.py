"""DataFrame-to-DataFrame operators: rollups, axes, growth, cohorts, reports."""
