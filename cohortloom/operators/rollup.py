"""Roll coded rows up a concept hierarchy without shuffling the exploded rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.operators.joins import skew_safe_join
from cohortloom.runtime.scratch import materialize
from cohortloom.runtime.sizes import fits_broadcast


def with_root_concepts(
    df: DataFrame,
    hierarchy: DataFrame,
    on: str,
    partition_key: str,
    skew_like: DataFrame,
) -> DataFrame:
    """Explode each row into one row per ``root_concept_id`` that ``hierarchy`` lists for the join key ``on``.

    Rows are repartitioned by ``partition_key`` before the explode, so grouping the result by that key and root needs
    no shuffle. Pre-aggregate the input to a few rows per partition key and code to bound the skew from hot keys.
    """
    roots = materialize(
        hierarchy.groupBy(on).agg(F.collect_set("root_concept_id").alias("_roots"))
    )
    if fits_broadcast(roots):
        joined = df.repartition(partition_key).join(F.broadcast(roots), on)
    else:
        joined = skew_safe_join(df, roots, on, skew_like=skew_like).repartition(
            partition_key
        )
    return joined.withColumn("root_concept_id", F.explode("_roots")).drop("_roots")
