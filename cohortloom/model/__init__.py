"""The common data model: person-centric tables with integer keys and standard concepts."""
