"""Run ad hoc SQL queries against stored tables."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def run_sql(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    sql: str,
    parameters: Sequence = (),
) -> DataFrame:
    """Run a query against ``tables``, binding ``parameters`` to its ``?`` placeholders.

    The tables are exposed as common table expressions, so no temporary view is left in the session and
    write statements fail to parse.
    """
    tokens = set(re.findall(r"\w+", sql.lower()))
    referenced_tables = {name: tables[name] for name in tables if name in tokens}
    ctes = ", ".join(
        f"`{name}` AS (SELECT * FROM {{{name}}})" for name in referenced_tables
    )
    query = f"(\n{sql.strip().rstrip(';')}\n)"
    if referenced_tables:
        query = f"WITH {ctes} " + query.replace("{", "{{").replace("}", "}}")
    return spark.sql(query, args=list(parameters), **referenced_tables)
