"""The catalogue's full-text index: which words occur in which subsection membership."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.plans.participation import visit_list

# A term is a longest run of letters, marks and decimal digits.
TERM = r"[\p{L}\p{M}\p{Nd}]+"


def terms(*texts: str) -> Column:
    """The lower-cased terms of several text columns; nulls have none."""
    found = [F.coalesce(F.regexp_extract_all(t, F.lit(TERM), F.lit(0)), F.array().cast("array<string>")) for t in texts]
    return F.transform(F.concat(*found), F.lower)


def count_terms(rows: DataFrame, key: str, *texts: str) -> DataFrame:
    """(``key``, term, occurrences) over all rows of a key."""
    return rows.select(key, F.explode(terms(*texts)).alias("term")).groupBy(key, "term").agg(F.count(F.lit(1)).alias("occurrences"))


def search_index(sub_section: DataFrame, bridge: DataFrame, variable: DataFrame, variant: DataFrame, variable_enum: DataFrame) -> DataFrame:
    """(term, id, occurrences) for every term of every subsection membership.

    A membership's text is its subsection's name, the texts of its variable, the
    names of the visits that measure it and the labels of its answer options.
    Every row is split into terms once. Only terms and counts are joined with the
    memberships, grouped by term and membership, so that a very common term is
    spread over many tasks.
    """
    names = count_terms(variant.withColumnRenamed("id", "variant_id"), "variant_id", "name")
    visits = variable.select("id", F.explode(visit_list("variants")).alias("variant_id")).distinct()
    parts = [
        count_terms(variable, "id", "name", "label", "definition_en", "definition_nl"),
        visits.join(names, "variant_id").select("id", "term", "occurrences"),
        count_terms(variable_enum.withColumnRenamed("variable", "id"), "id", "label_nl", "label_en"),
    ]
    of_variable = reduce(DataFrame.unionByName, parts).groupBy("id", "term").agg(F.sum("occurrences").alias("occurrences"))
    of_subsection = count_terms(sub_section, "id", "name")
    found = [
        bridge.select(F.col("id").alias("member"), F.col(reference).alias("id")).join(counts, "id").select("term", F.col("member").alias("id"), "occurrences")
        for reference, counts in (("variable_id", of_variable), ("subsection_id", of_subsection))
    ]
    return found[0].unionByName(found[1]).groupBy("term", "id").agg(F.sum("occurrences").alias("occurrences"))
