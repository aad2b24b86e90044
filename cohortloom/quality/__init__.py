"""Data quality checks and profiles for staged data and stored models. Review them before relying on any result."""
