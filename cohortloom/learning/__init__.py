"""Models fitted to a cohort: risk scores, propensity scores, trajectory clusters and treatment comparisons."""
