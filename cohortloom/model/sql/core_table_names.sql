-- The nine core tables.
SELECT unnest(['person', 'observation_period', 'visit_occurrence', 'condition_occurrence', 'drug_exposure',
               'measurement', 'procedure_occurrence', 'observation', 'death']) AS table_name
