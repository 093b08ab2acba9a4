"""Browse views, count-only views and label lookups over the built tables.

Participant-level tables are only ever exposed through counts here: no view
returns a participant number or code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.operators.relational import first_by_order

# Subcohort names accepted by ``cohort_count`` and the column each one filters.
SUBCOHORT_COLUMNS = {
    "gwas": "subcohortgwas_group",
    "ugli": "subcohortugli_group",
    "deep": "subcohortdeep_group",
    "dag3": "subcohortdag3_group",
}


# ------------------------------------------------------------------ nesting


def nest_subvariables(variable: DataFrame) -> DataFrame:
    """(id, subvariables): each variable id with the sorted distinct ids of its direct children.

    Children are grouped per parent before the join, and only parents that
    are variables keep a row; a variable without children gets [].
    """
    ids = variable.select("id").where(F.col("id").isNotNull()).distinct()
    children = (
        variable.where(F.col("subvariable_of").isNotNull())
        .select(F.col("subvariable_of").alias("__parent"), F.col("id").alias("__child"))
        .where(F.col("__child").isNotNull())
        .distinct()
        .groupBy("__parent")
        .agg(F.array_sort(F.collect_list("__child")).alias("__children"))
    )
    joined = ids.join(children, F.col("id") == F.col("__parent"), "left")
    empty = F.array().cast("array<bigint>")
    return joined.select("id", F.coalesce("__children", empty).alias("subvariables"))


def nest_options(variable: DataFrame, variable_enum: DataFrame) -> DataFrame:
    """(id, options): each variable id with its answer options sorted by code, label_nl, label_en.

    Structs compare field by field with nulls first, so ``array_sort`` gives
    exactly that order. Options of unknown variables are dropped by the join.
    """
    ids = variable.select("id").where(F.col("id").isNotNull()).distinct()
    grouped = variable_enum.groupBy(F.col("variable").alias("__variable")).agg(
        F.array_sort(F.collect_list(F.struct("code", "label_nl", "label_en"))).alias("__options")
    )
    joined = ids.join(grouped, F.col("id") == F.col("__variable"), "left")
    empty = F.array().cast("array<struct<code:bigint,label_nl:string,label_en:string>>")
    return joined.select("id", F.coalesce("__options", empty).alias("options"))


# ------------------------------------------------------ computed attributes


def subsection_agg(bridge: DataFrame) -> DataFrame:
    """The bridge with its declared computed attribute: the subsection id as text."""
    return bridge.select("id", "subsection_id", "variable_id", F.col("subsection_id").cast("string").alias("subsection_agg"))


def auto_id_enum(variable_enum_rows: DataFrame, release: str) -> DataFrame:
    """Answer options with a unique, rerun-stable string key.

    The key is the release name and the option's file position, which is
    unique within a release; it needs no shuffle and does not depend on how
    the rows are partitioned.
    """
    key = F.concat(F.lit(f"{release}:"), F.col("_line").cast("string"))
    return variable_enum_rows.select(key.alias("id"), "variable", "code", "label_nl", "label_en")


# ------------------------------------------------------------------- counts


def count_by_subsection(bridge_with_agg: DataFrame) -> DataFrame:
    """(subsection_agg, variable_count): bridge rows per subsection."""
    return bridge_with_agg.groupBy("subsection_agg").agg(F.count(F.lit(1)).alias("variable_count"))


def count_by_variant(who_when: DataFrame) -> DataFrame:
    """(variant_id, link_count, participant_count) per visit type.

    The distinct count is planned as two aggregations: first on
    (variant_id, ll_nr), which spreads a hot visit type over many tasks,
    then a partial count per visit type.
    """
    return who_when.groupBy("variant_id").agg(
        F.count(F.lit(1)).alias("link_count"),
        F.count_distinct("ll_nr").alias("participant_count"),
    )


def approx_count_by_variant(who_when: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(variant_id, link_count, approx_participants) with a HyperLogLog++ distinct estimate.

    A single partial aggregation with fixed-size sketches, so no (variant,
    participant) shuffle is needed. ``rsd`` is the relative standard
    deviation of the estimate.
    """
    return who_when.groupBy("variant_id").agg(
        F.count(F.lit(1)).alias("link_count"),
        F.approx_count_distinct("ll_nr", rsd).cast("double").alias("approx_participants"),
    )


def _linked_participants(who_when: DataFrame, variant_id: int | None = None) -> DataFrame:
    links = who_when
    if variant_id is not None:
        links = links.where(F.col("variant_id") == F.lit(variant_id))
    return links.select(F.col("ll_nr").alias("__linked")).distinct()


def cohort_count(
    who: DataFrame,
    who_when: DataFrame,
    gender: str | None = None,
    age_group_at_1a: int | None = None,
    subcohort: str | None = None,
    variant_id: int | None = None,
) -> DataFrame:
    """(participant_count): participants meeting every given filter; one row, no participant data."""
    rows = who
    if gender is not None:
        rows = rows.where(F.col("gender_group") == F.lit(gender))
    if age_group_at_1a is not None:
        rows = rows.where(F.col("age_group_at_1a") == F.lit(age_group_at_1a))
    if subcohort is not None:
        if subcohort not in SUBCOHORT_COLUMNS:
            raise ValueError(f"unknown subcohort {subcohort!r}; expected one of {sorted(SUBCOHORT_COLUMNS)}")
        rows = rows.where(F.col(SUBCOHORT_COLUMNS[subcohort]) == F.lit("1"))
    if variant_id is not None:
        linked = _linked_participants(who_when, variant_id)
        rows = rows.join(linked, F.col("ll_nr") == F.col("__linked"), "left_semi")
    return rows.agg(F.count(F.lit(1)).alias("participant_count"))


def cohort_counts_by_group(who: DataFrame, who_when: DataFrame) -> DataFrame:
    """(gender_group, age_group_at_1a, participant_count, linked_count); null is a group of its own."""
    linked = _linked_participants(who_when)
    flagged = who.join(linked, F.col("ll_nr") == F.col("__linked"), "left")
    return flagged.groupBy("gender_group", "age_group_at_1a").agg(
        F.count(F.lit(1)).alias("participant_count"),
        F.count("__linked").alias("linked_count"),
    )


def count_by_assessment(who_when: DataFrame, variant: DataFrame) -> DataFrame:
    """(assessment_id, link_count, participant_count) through each link's visit type.

    The visit-type table is bounded by the number of visit types, so Spark's
    size check broadcasts it and the links are not shuffled for the join.
    """
    variants = variant.select(F.col("id").alias("__vid"), "assessment_id")
    joined = who_when.join(variants, F.col("variant_id") == F.col("__vid"), "left")
    return joined.groupBy("assessment_id").agg(
        F.count(F.lit(1)).alias("link_count"),
        F.count_distinct("ll_nr").alias("participant_count"),
    )


# ------------------------------------------------------------ browse views


def section_tree_nested(
    section: DataFrame, sub_section: DataFrame, tree: DataFrame, bridge: DataFrame
) -> DataFrame:
    """(id, name, subsections): each section with its subsections (id, name, variable_count), sorted by id."""
    counts = bridge.groupBy(F.col("subsection_id").alias("__sid")).agg(F.count(F.lit(1)).alias("variable_count"))
    subs = sub_section.join(counts, F.col("id") == F.col("__sid"), "left").select(
        F.col("id").alias("__sub_id"),
        F.col("name").alias("__sub_name"),
        F.coalesce("variable_count", F.lit(0)).alias("__count"),
    )
    edges = tree.select(F.col("section_id").alias("__section"), F.col("subsection_id").alias("__edge_sub")).distinct()
    nested = (
        edges.join(subs, F.col("__edge_sub") == F.col("__sub_id"), "inner")
        .groupBy("__section")
        .agg(
            F.array_sort(
                F.collect_list(
                    F.struct(
                        F.col("__sub_id").alias("id"),
                        F.col("__sub_name").alias("name"),
                        F.col("__count").alias("variable_count"),
                    )
                )
            ).alias("__subs")
        )
    )
    empty = F.array().cast("array<struct<id:bigint,name:string,variable_count:bigint>>")
    return section.join(nested, F.col("id") == F.col("__section"), "left").select(
        "id", "name", F.coalesce("__subs", empty).alias("subsections")
    )


def first_name_per_id(variable_rows: DataFrame) -> DataFrame:
    """(__name_id, __name): per variable id, the name on its first row in file order."""
    named = first_by_order(
        variable_rows.where(F.col("id").isNotNull()), ["id"], "name", ["_line"], out="__name"
    )
    return named.withColumnRenamed("id", "__name_id")


def resolve_labels(bridge: DataFrame, variable_rows: DataFrame) -> DataFrame:
    """The bridge with each variable reference shown by the variable's name."""
    names = first_name_per_id(variable_rows)
    joined = bridge.join(names, F.col("variable_id") == F.col("__name_id"), "left")
    return joined.select("id", "subsection_id", "variable_id", F.col("__name").alias("variable_label"))


def lookup_search(variable: DataFrame, term: str) -> DataFrame:
    """Variable rows whose id (in decimal), name or label contains ``term``, ignoring case."""
    needle = F.lit(term.lower())
    hit = (
        F.lower(F.col("id").cast("string")).contains(needle)
        | F.lower(F.col("name")).contains(needle)
        | F.lower(F.col("label")).contains(needle)
    )
    return variable.where(F.coalesce(hit, F.lit(False))).select("id", "name", "label")


def denormalize_memberships(
    sub_section: DataFrame, bridge: DataFrame, variable_rows: DataFrame, variant_rows: DataFrame
) -> DataFrame:
    """Each membership with its subsection and variable nested, references resolved two levels deep.

    Visit lists are resolved once per distinct (variable id, variants text):
    the list is exploded with positions, joined to the first variant row of
    each id, and re-collected in list order. Lists are bounded by the number
    of visit types.
    """
    subs = sub_section.select(
        F.col("id").alias("__sub_id"),
        F.struct(F.col("id"), F.col("name"), F.col("wiki")).alias("subsection"),
    )
    parents = first_name_per_id(variable_rows).select(
        F.col("__name_id").alias("__parent_id"), F.col("__name").alias("parent_name")
    )
    first_variant = first_by_order(
        variant_rows.where(F.col("id").isNotNull()).select("id", F.struct("name", "assessment_id").alias("__v"), "_line"),
        ["id"],
        "__v",
        ["_line"],
    ).select(F.col("id").alias("__variant_id"), "__v")
    lists = variable_rows.select(F.col("id").alias("__list_vid"), F.col("variants").alias("__list_text")).distinct()
    elements = lists.select(
        "__list_vid",
        "__list_text",
        F.posexplode(F.split(F.nullif(F.col("__list_text"), F.lit("")), ",")).alias("__pos", "__element"),
    ).withColumn("__element_id", F.col("__element").cast("bigint"))
    resolved = (
        elements.join(first_variant, F.col("__element_id") == F.col("__variant_id"), "left")
        .groupBy("__list_vid", "__list_text")
        .agg(
            F.array_sort(
                F.collect_list(
                    F.struct(
                        F.col("__pos").alias("pos"),
                        F.struct(
                            F.col("__element_id").alias("id"),
                            F.col("__v.name").alias("name"),
                            F.col("__v.assessment_id").alias("assessment_id"),
                        ).alias("item"),
                    )
                )
            ).alias("__items")
        )
        .select("__list_vid", "__list_text", F.transform("__items", lambda x: x["item"]).alias("__variants"))
    )
    variant_type = "array<struct<id:bigint,name:string,assessment_id:bigint>>"
    variables = (
        variable_rows.join(parents, F.col("subvariable_of") == F.col("__parent_id"), "left")
        .join(
            resolved,
            (F.col("id") == F.col("__list_vid")) & F.col("variants").eqNullSafe(F.col("__list_text")),
            "left",
        )
        .select(
            F.col("id").alias("__var_id"),
            F.struct(
                F.col("id"),
                F.col("name"),
                F.col("label"),
                F.col("subvariable_of"),
                F.col("parent_name"),
                F.coalesce("__variants", F.array().cast(variant_type)).alias("variants"),
            ).alias("variable"),
        )
    )
    memberships = bridge.select(F.col("id"), F.col("subsection_id"), F.col("variable_id"))
    joined = memberships.join(subs, F.col("subsection_id") == F.col("__sub_id"), "left").join(
        variables, F.col("variable_id") == F.col("__var_id"), "left"
    )
    return joined.select("id", "subsection", "variable")


def subsection_coverage(
    sub_section: DataFrame, bridge: DataFrame, variable: DataFrame, variable_enum: DataFrame
) -> DataFrame:
    """(subsection_id, name, variable_count, with_visits, with_options, with_definition) per subsection.

    Per member variable: whether any of its rows has a visit list or an
    English definition, and whether it has any answer option. Flags are
    reduced per variable id (partial aggregates) before joining the bridge,
    and subsections without members get zeros.
    """
    flags = variable.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("__fid")).agg(
        F.max(F.col("variants").isNotNull().cast("int")).alias("__visits"),
        F.max(F.col("definition_en").isNotNull().cast("int")).alias("__definition"),
    )
    options = variable_enum.select(F.col("variable").alias("__oid")).where(F.col("__oid").isNotNull()).distinct()
    members = (
        bridge.join(flags, F.col("variable_id") == F.col("__fid"), "left")
        .join(options, F.col("variable_id") == F.col("__oid"), "left")
        .groupBy(F.col("subsection_id").alias("__sid"))
        .agg(
            F.count(F.lit(1)).alias("variable_count"),
            F.sum(F.coalesce("__visits", F.lit(0))).cast("bigint").alias("with_visits"),
            F.count("__oid").alias("with_options"),
            F.sum(F.coalesce("__definition", F.lit(0))).cast("bigint").alias("with_definition"),
        )
    )
    joined = sub_section.join(members, F.col("id") == F.col("__sid"), "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        F.col("id").alias("subsection_id"),
        "name",
        *[F.coalesce(c, zero).alias(c) for c in ("variable_count", "with_visits", "with_options", "with_definition")],
    )


def variables_by_assessment(whatwhen_raw: DataFrame, variant: DataFrame) -> DataFrame:
    """(assessment_id, link_count, variable_count, variant_count) per assessment round.

    Each measurement link takes the assessment round of every visit-type row
    with its VARIANT_ID; links with a null, unknown or round-less visit type
    go to a null round. The visit-type table is bounded by the number of
    visit types, so Spark's size check broadcasts it.
    """
    variants = variant.select(F.col("id").alias("__vid"), "assessment_id")
    links = whatwhen_raw.select("VARIABLE_ID", "VARIANT_ID")
    joined = links.join(variants, F.col("VARIANT_ID") == F.col("__vid"), "left")
    return joined.groupBy("assessment_id").agg(
        F.count(F.lit(1)).alias("link_count"),
        F.count_distinct("VARIABLE_ID").alias("variable_count"),
        F.count_distinct("VARIANT_ID").alias("variant_count"),
    )
