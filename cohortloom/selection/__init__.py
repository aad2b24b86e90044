"""Patient selection: inclusion rules, quotas, exact-size sampling, and filtering tables to the selected cohort."""
