"""Detect duplicate profiles that belong to the same person."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, nullif, posexplode

from matchmart.functions.names import match_key
from matchmart.operators.components import connected_components
from matchmart.operators.joins import join_skewed
from matchmart.people.profiles import drop_null_ids


def _match_key_or_null(column: str) -> Column:
    return nullif(match_key(column), lit(""))


def cluster_duplicate_profiles(profiles: DataFrame) -> DataFrame:
    """Return each ``person_id`` with its cluster id (the cluster's minimum id) and cluster size.

    Two ids are linked if they share a birthdate and either a name or a full name, and clusters are
    the resulting connected components. Ids with the same match key are linked to their minimum id
    rather than pairwise, so n matching profiles produce n edges.
    """
    valid_profiles = drop_null_ids(profiles)
    key_cols = ["birthdate", "kind", "text"]
    profile_keys = valid_profiles.select(
        "id",
        _match_key_or_null("birthdate").alias("birthdate"),
        posexplode(
            array(_match_key_or_null("name"), _match_key_or_null("full_name"))
        ).alias("kind", "text"),
    ).dropna()
    shared_keys = (
        profile_keys.groupBy(*key_cols)
        .agg(F.min("id").alias("least"), F.max("id").alias("greatest"))
        .filter(col("least") < col("greatest"))
    )
    components = connected_components(
        join_skewed(profile_keys, shared_keys, key_cols), "id", "least"
    )
    duplicates = components.toDF("person_id", "cluster_id")
    cluster_sizes = duplicates.groupBy("cluster_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    clustered_df = (
        valid_profiles.select(col("id").alias("person_id"))
        .distinct()
        .join(duplicates, "person_id", "left")
        .withColumn("cluster_id", coalesce("cluster_id", "person_id"))
    )
    return join_skewed(clustered_df, cluster_sizes, ["cluster_id"], "left").fillna(
        {"cluster_size": 1}
    )
