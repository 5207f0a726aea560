"""Graph analysis of shared phones. Patients are linked through phone nodes, so patient pairs are never built."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    lit,
    nullif,
    struct,
    when,
)

from ringbook.functions.cases import is_active, normalize_phone
from ringbook.functions.ledger import is_completed
from ringbook.functions.logic import holds
from ringbook.operators.cohorts import get_trial_arms
from ringbook.operators.graph import connected_components, find_nearest_source
from ringbook.operators.joins import lookup_join
from ringbook.programme import COUNTRY_PREFIX
from ringbook.staging import checkpoint


def get_patient_phones(patients: DataFrame, calls: DataFrame) -> DataFrame:
    """Return the ``pid`` and ``phone`` of every case and ledger row. Missing or empty phones become null.

    Case rows have an ``active`` flag, and ledger rows have a ``reached`` flag.
    """
    current_phones = patients.select(
        "pid", normalize_phone(col("phone")).alias("phone"), is_active().alias("active")
    )
    historical_phones = calls.select("pid", "phone", is_completed().alias("reached"))
    all_phones = current_phones.unionByName(historical_phones, allowMissingColumns=True)
    return all_phones.withColumn("phone", nullif("phone", lit(COUNTRY_PREFIX)))


def find_phone_sharing_groups(
    patients: DataFrame, calls: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Group patients connected by shared phones, and flag groups at risk of spillover between trial arms."""
    patient_phones = get_patient_phones(patients, calls)
    primary_phones = patient_phones.groupBy("pid").agg(
        F.min("phone").alias("home"), _has_multiple_phones().alias("bridges")
    )
    primary_phones = checkpoint(
        primary_phones.join(
            get_trial_arms(assignments).select("pid", "arm"), "pid", "left"
        )
    )

    # Assign each patient to the component of their primary (lowest) phone number. Only patients with multiple
    # phones create edges between phones, so connected components runs on a small subgraph.
    edges = lookup_join(
        patient_phones, primary_phones.filter("bridges"), ["pid"], "inner"
    ).filter(col("phone") != col("home"))
    components = connected_components(
        edges.select("phone", "home").distinct().toDF("a", "b")
    )

    members = lookup_join(
        primary_phones, components.withColumnRenamed("node", "home"), ["home"]
    )
    members = members.withColumn("component", coalesce("component", "home"))
    groups = (
        members.dropna(subset="home")
        .groupBy("component")
        .agg(
            F.min("pid").alias("group_id"),
            count("*").alias("n_members"),
            (F.min("arm") != F.max("arm")).alias("mixed_arms"),
        )
        .filter(col("n_members") > 1)
    )
    return lookup_join(members, groups, ["component"]).select(
        "pid",
        coalesce("group_id", "pid").alias("group_id"),
        coalesce("n_members", lit(1)).alias("n_members"),
        holds(col("mixed_arms")).alias("mixed_arms"),
    )


def compute_relay_hops(patients: DataFrame, calls: DataFrame) -> DataFrame:
    """For each listed, active patient who was never reached, find the nearest reached patient via shared phones."""
    patient_phones = get_patient_phones(patients, calls)
    patient_flags = patient_phones.groupBy("pid").agg(
        holds(bool_or("reached")).alias("reached"),
        (bool_or("active") & ~bool_or("reached")).alias("wanted"),
        _has_multiple_phones().alias("bridges"),
    )
    relevant_patients = patient_flags.filter(
        col("reached") | col("wanted") | col("bridges")
    )
    edges = checkpoint(
        lookup_join(
            patient_phones.select("pid", "phone").distinct(),
            relevant_patients,
            ["pid"],
            "inner",
        )
    )
    sources = edges.filter("reached").groupBy("phone").agg(F.min("pid").alias("source"))
    unreached_edges = checkpoint(
        lookup_join(edges.filter(~col("reached")), sources, ["phone"])
    )

    # The join above covers the first hop and resolves most patients. Longer paths go through patients with
    # multiple phones and take two edges per hop: patient to phone, then phone to patient.
    patient_node = concat(lit("patient "), "pid")
    phone_node = concat(lit("phone "), "phone")
    multi_phone_edges = unreached_edges.filter("bridges").dropna(subset="phone")
    one_hop_by_patient = multi_phone_edges.dropna(subset="source").groupBy(
        patient_node.alias("node")
    )
    unresolved_edges = multi_phone_edges.filter(col("source").isNull()).select(
        patient_node.alias("a"), phone_node.alias("b")
    )
    nearest_sources = find_nearest_source(
        unresolved_edges, one_hop_by_patient.agg(F.min("source").alias("source"))
    )

    def build_path_struct(hops: Column) -> Column:
        path = struct(hops.cast("int").alias("hops"), col("source").alias("relay_pid"))
        return when(col("source").isNotNull(), path)

    direct_paths = unreached_edges.filter("wanted").select(
        "pid", phone_node.alias("node"), build_path_struct(lit(1)).alias("direct")
    )
    indirect_paths = nearest_sources.select(
        "node", build_path_struct((col("distance") + 3) / 2).alias("indirect")
    )
    return (
        lookup_join(direct_paths, indirect_paths, ["node"])
        .groupBy("pid")
        .agg(F.min(coalesce("direct", "indirect")).alias("shortest"))
        .select("pid", "shortest.*")
    )


def _has_multiple_phones() -> Column:
    return F.min("phone") != F.max("phone")
