"""Employee records that belong to the same person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffgrid.operators.components import connected_components
from staffgrid.plans.quality import IDENTIFIER_FIELDS
from staffgrid.session import reliable_checkpoint
from staffgrid.sources.tables import Tables


#: Names with up to so many wrong, missing or additional characters may be the same.
TYPING_ERRORS = 2
#: Up to so many names with one birth date in a tenant are compared all with all. That costs a name no more than its
#: shortened forms would, of which there are over a hundred, each a row to shuffle.
FEW_NAMES = 1000


def _identifiers() -> Column:
    """The values that link records, by field: without spaces and in lower case."""
    return F.array(*[F.lower(F.replace(F.col(c), F.lit(" "), F.lit(""))) for c in IDENTIFIER_FIELDS])


def duplicate_person_groups(t: Tables) -> DataFrame:
    """Records of a tenant connected by shared contact details or identifiers, deleted records included.

    Two records are linked when they hold the same value in the same field, without spaces and in lower case; links
    of links count too. ``group_id`` is the lowest id of the group and ``linked_fields`` names the fields in which
    this record itself shares its value.

    Every holder of a value is linked to the value's lowest id alone, so a value that many records hold costs one
    link a record, not one a pair.
    """
    held = t.employee.select("id", "organization_id_fk", F.posexplode(_identifiers()).alias("field", "value")).filter(
        F.col("value") != "")
    key = ["organization_id_fk", "field", "value"]
    # Written out, so that the join can split a value held by a large share of all records.
    shared = reliable_checkpoint(held.groupBy(*key).agg(F.min("id").alias("lowest"), F.max("id").alias("highest"))
                                 .filter("lowest != highest").drop("highest"))
    links = reliable_checkpoint(held.join(shared, key).select("id", "organization_id_fk", "field", "lowest"))
    groups = reliable_checkpoint(connected_components(links.select(F.col("id").alias("a"), F.col("lowest").alias("b"))))
    sizes = reliable_checkpoint(groups.groupBy("component").agg(F.count("*").alias("group_size")))
    names = F.array(*[F.lit(c) for c in IDENTIFIER_FIELDS])
    records = links.groupBy("id", "organization_id_fk").agg(F.array_sort(F.collect_set("field")).alias("_fields"))
    return (records.join(groups, F.col("id") == F.col("node")).join(sizes, "component")
            .select("id", "organization_id_fk", F.col("component").alias("group_id"), "group_size",
                    F.transform("_fields", lambda i: F.get(names, i)).alias("linked_fields")))


def _shortened(name: Column) -> Column:
    """The name without each one of its characters."""
    return F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.concat(
        F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))


def misspelt_person_matches(t: Tables) -> DataFrame:
    """Pairs of records of a tenant with one birth date and nearly one name that share no identifier.

    Names are first and last name in lower case without outer spaces; ``distance`` counts the characters to insert,
    delete or replace. Names of a birth date that few share are compared all with all. Where many share it, names meet by
    their forms that lack at most two characters: two names at most two apart have such a form in common. Records of
    equal names meet as one name.
    """
    part = [F.trim(F.lower(c)) for c in ("fname", "lname")]
    named = t.employee.where((part[0] != "") & (part[1] != "") & F.col("dob").isNotNull()).select(
        "id", "organization_id_fk", "dob", F.concat_ws(" ", *part).alias("name"), _identifiers().alias("held"))
    key = ["organization_id_fk", "dob"]
    # Written out, so that later joins can split a name or date that many records have.
    names = reliable_checkpoint(named.groupBy(*key, "name").agg(F.count("*").alias("records")))
    sizes = reliable_checkpoint(names.groupBy(*key).agg(F.count("*").alias("names")).where("names > 1"))
    distance = F.levenshtein("name", "other", TYPING_ERRORS)
    few = names.join(sizes.where(F.col("names") <= FEW_NAMES), key, "left_semi").select(*key, "name")
    other = few.select(*[F.col(c).alias(f"_{c}") for c in key], F.col("name").alias("other"))
    # The distance is part of the join, so that only pairs of similar names leave it.
    met = few.join(other, (few["organization_id_fk"] == other["_organization_id_fk"]) & (few["dob"] == other["_dob"])
                   & (F.col("name") < F.col("other")) & (F.abs(F.length("name") - F.length("other")) <= TYPING_ERRORS)
                   & (distance >= 0)).select(*key, "name", "other")
    forms = F.array(F.array(F.col("name")), _shortened(F.col("name")),
                    F.flatten(F.transform(_shortened(F.col("name")), _shortened)))
    keyed = reliable_checkpoint(names.join(sizes.where(F.col("names") > FEW_NAMES), key, "left_semi").select(
        *key, "name", F.explode(F.array_distinct(F.transform(F.flatten(forms), lambda form: F.xxhash64(form)))).alias("form")))
    other = keyed.select(*key, "form", F.col("name").alias("other"))
    close = keyed.join(other, [*key, "form"]).where("name < other").select(*key, "name", "other").distinct().unionByName(
        met).withColumn("distance", distance).where("distance >= 0")
    equal = names.where("records > 1").select(*key, "name", F.col("name").alias("other"), F.lit(0).alias("distance"))
    near = reliable_checkpoint(close.unionByName(equal))
    one = named.select(*key, "name", F.col("id").alias("id_1"), F.col("held").alias("held_1"))
    two = named.select(*key, F.col("name").alias("other"), F.col("id").alias("id_2"), F.col("held").alias("held_2"))
    shared = F.exists(F.arrays_zip("held_1", "held_2"), lambda v: F.coalesce((v["held_1"] == v["held_2"]) & (v["held_1"] != ""), F.lit(False)))
    pairs = near.join(one, [*key, "name"]).join(two, [*key, "other"]).where(
        ((F.col("distance") > 0) | (F.col("id_1") < F.col("id_2"))) & ~shared)
    first = F.col("id_1") < F.col("id_2")
    return pairs.select(
        F.least("id_1", "id_2").alias("id_a"), F.greatest("id_1", "id_2").alias("id_b"), "organization_id_fk",
        F.when(first, F.col("name")).otherwise(F.col("other")).alias("name_a"),
        F.when(first, F.col("other")).otherwise(F.col("name")).alias("name_b"), "distance")
