"""Label lookups against small mappings from a job's configuration."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def translate(key: Column, labels: Mapping, sql_type: str = "string") -> Column:
    """Look up a string or integer ``key`` in ``labels``, returning null if it is not found."""
    # A JSON literal reaches the JVM in a single call, and Catalyst constant-folds it into a map.
    label_map = F.from_json(F.lit(json.dumps(dict(labels))), f"map<string,{sql_type}>")
    return F.try_element_at(label_map, key.cast("string"))
