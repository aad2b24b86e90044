"""Cohort analytics: comorbidity, markers, treatment, cost and patient histories."""
