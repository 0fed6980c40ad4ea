"""Record linkage: citizen ids that are probably the same person.

Two ids are linked when data lines of each share a non-NULL email (lower
case, surrounding white space removed) or a non-NULL normalized name
(lower case, inner white space runs collapsed, trimmed) with the same valid
birth date. Clusters are the connected components of these links.

Links are never enumerated pairwise: each shared key links its ids to the
key's smallest id (a star), which has the same components with one edge per
id. That id is found by an aggregate and written, so that adaptive execution can
split the join for a key that very many ids share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.text import WHITESPACE_CLASS, strip_ws
from lakeworks.operators.components import connected_components
from lakeworks.plans.citizen_records import citizen_records
from lakeworks.session import checkpoint_root, stored
from lakeworks.sources.tables import read_table


def link_keys(records: DataFrame) -> DataFrame:
    """Distinct (key, id) pairs from one pass over the records.

    A key is a normalized email, or a normalized name with a valid birth
    date. An id with no key keeps one row with a NULL key, so the pairs also
    list every id.
    """
    email = F.nullif(F.lower(strip_ws(F.col("email"))), F.lit(""))
    name = F.nullif(F.lower(strip_ws(F.regexp_replace("name", f"{WHITESPACE_CLASS}+", " "))), F.lit(""))
    name_key = F.when(name.isNotNull() & F.col("birth_date").isNotNull(),
                      F.concat(F.lit("n:"), name, F.lit("|"), F.col("birth_date").cast("string")))
    keys = F.filter(F.array(F.concat(F.lit("e:"), email), name_key), lambda k: k.isNotNull())
    return records.select(F.explode_outer(keys).alias("key"), "id").distinct()


def star_edges(keys: DataFrame) -> DataFrame:
    """Edges from every id of a key to the key's smallest id."""
    keyed = keys.where(F.col("key").isNotNull())
    # Written first: joined as a plain table, a key that very many ids share can be split over tasks.
    smallest = stored(keyed.groupBy("key").agg(F.min("id").alias("root")), "key-roots")
    return (keyed.join(smallest, "key").where(F.col("id") != F.col("root"))
            .select(F.col("id").alias("src"), F.col("root").alias("dst")))


def cluster_ids(records: DataFrame) -> DataFrame:
    """(id, cluster_id, size) for every id of the records.

    The (key, id) pairs are checkpointed once: the records are parsed a
    single time, and every later step reads the much smaller pairs.
    """
    checkpoint_root(records.sparkSession)
    pairs = link_keys(records).checkpoint(eager=True)
    comps = connected_components(star_edges(pairs))
    ids = pairs.select("id").distinct()
    assigned = ids.join(comps.withColumnRenamed("node", "id"), "id", "left").select(
        "id", F.coalesce("component", "id").alias("cluster_id"))
    sizes = stored(assigned.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size")), "cluster-sizes")
    return assigned.join(sizes, "cluster_id").select("id", "cluster_id", "size")


def citizen_record_linkage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of citizen ids linked by email or by name and birth date."""
    return cluster_ids(citizen_records(read_table(spark, tables_dir, "citizen_lines")))
