"""Clinical data preparation and cohort analytics on Apache Spark."""

from cohortloom.errors import PreconditionError
from cohortloom.sources.dataset import Dataset
from cohortloom.sources.store import TableStore
from cohortloom.study import Study
from cohortloom.vocabulary.concepts import Vocabulary

__all__ = ["Dataset", "PreconditionError", "Study", "TableStore", "Vocabulary"]
