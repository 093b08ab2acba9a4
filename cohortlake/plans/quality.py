"""Quality reports on the raw inputs of one release: what the builders drop or choose.

The participant report is private: it names participant codes and must never
be published with the catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _reason_rows(counts: DataFrame, reasons: list[str]) -> DataFrame:
    """Turns a one-row frame with one count column per reason into (reason, link_count) rows."""
    pairs = F.array(*[F.struct(F.lit(r).alias("reason"), F.col(r).alias("link_count")) for r in reasons])
    return counts.select(F.inline(pairs))


def duplicate_participant_report(crosswalk: DataFrame) -> DataFrame:
    """(participant_id, row_count, ll_nrs): codes listed more than once, with each copy's number.

    Codes are counted first (a partial aggregate); only repeated codes are
    then joined back and collected, so the lists hold only repeats.
    """
    repeated = (
        crosswalk.groupBy(F.col("participant_id").alias("__pid"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )
    copies = crosswalk.join(repeated, F.col("participant_id") == F.col("__pid"), "left_semi")
    return copies.groupBy("participant_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.array_sort(F.collect_list("ll_nr")).alias("ll_nrs"),
    )


def dropped_link_counts(whowhen_raw: DataFrame, who_raw: DataFrame) -> DataFrame:
    """(reason, link_count) for links that re-keying drops: null code, or a code no participant has."""
    codes = who_raw.select(F.col("PARTICIPANT_ID").alias("__code")).where(F.col("__code").isNotNull()).distinct()
    links = whowhen_raw.select("PARTICIPANT_ID")
    flagged = links.join(codes, F.col("PARTICIPANT_ID") == F.col("__code"), "left")
    counts = flagged.agg(
        F.count_if(F.col("PARTICIPANT_ID").isNull()).alias("null_participant"),
        F.count_if(F.col("PARTICIPANT_ID").isNotNull() & F.col("__code").isNull()).alias("unknown_participant"),
    )
    return _reason_rows(counts, ["null_participant", "unknown_participant"])


def dropped_variant_links(whatwhen_raw: DataFrame, variable_raw: DataFrame) -> DataFrame:
    """(reason, link_count) for variable-visit links left out of the variants lists."""
    ids = variable_raw.select(F.col("VARIABLE_ID").alias("__vid")).where(F.col("__vid").isNotNull()).distinct()
    flagged = whatwhen_raw.select("VARIABLE_ID", "VARIANT_ID").join(
        ids, F.col("VARIABLE_ID") == F.col("__vid"), "left"
    )
    counts = flagged.agg(
        F.count_if(F.col("VARIANT_ID").isNull()).alias("null_variant"),
        F.count_if(F.col("VARIANT_ID").isNotNull() & F.col("__vid").isNull()).alias("unknown_variable"),
    )
    return _reason_rows(counts, ["null_variant", "unknown_variable"])


def wiki_conflicts(variable_raw: DataFrame, sub_section: DataFrame) -> DataFrame:
    """(name, wiki_count, chosen): primary-role subsection names whose rows carry several wiki links.

    Null counts as a value of its own. ``chosen`` is the link the published
    subsection keeps.
    """
    primary = variable_raw.where(F.col("SUBSECTION_NAME").isNotNull()).select(
        F.col("SUBSECTION_NAME").alias("name"), F.col("WIKI_HYPERLINK").alias("wiki")
    )
    counted = primary.groupBy("name").agg(
        (F.count_distinct("wiki") + F.max(F.col("wiki").isNull().cast("int"))).alias("wiki_count")
    )
    conflicts = counted.where(F.col("wiki_count") > 1)
    chosen = sub_section.select(F.col("name").alias("__name"), F.col("wiki").alias("chosen"))
    return conflicts.join(chosen, F.col("name") == F.col("__name"), "left").select(
        "name", F.col("wiki_count").cast("bigint").alias("wiki_count"), "chosen"
    )


# Variable attributes compared between releases, in output order.
DIFF_COLUMNS = (
    "VARIABLE_NAME",
    "LABEL",
    "SUBVARIABLE_OF",
    "SECTION_NAME",
    "SUBSECTION_NAME",
    "ALT_SECTION_NAME",
    "ALT_SUBSECTION_NAME",
)


def release_diff(variables: DataFrame, old: str, new: str) -> DataFrame:
    """(variable_id, change, changed_fields, old_name, new_name): variables added, removed or changed.

    ``variables`` holds the raw variable rows of both releases. Each id is
    represented by its first row in file order per release. Both releases are
    reduced in one grouped aggregation (``min_by`` ignores rows whose ordering
    value is null, which picks each release's side), so no join is needed and
    a hot id is reduced map-side.
    """
    values = F.struct(*[F.col(c) for c in DIFF_COLUMNS])
    line = F.col("LINE_NO")
    sides = variables.where(F.col("RELEASE").isin(old, new)).groupBy(F.col("VARIABLE_ID").alias("variable_id")).agg(
        F.min_by(values, F.when(F.col("RELEASE") == F.lit(old), line)).alias("__old"),
        F.min_by(values, F.when(F.col("RELEASE") == F.lit(new), line)).alias("__new"),
        F.max((F.col("RELEASE") == F.lit(old)).cast("int")).alias("__in_old"),
        F.max((F.col("RELEASE") == F.lit(new)).cast("int")).alias("__in_new"),
    )
    differs = F.filter(
        F.array(
            *[
                F.when(~F.col(f"__old.{c}").eqNullSafe(F.col(f"__new.{c}")), F.lit(c.lower()))
                for c in DIFF_COLUMNS
            ]
        ),
        lambda x: x.isNotNull(),
    )
    change = (
        F.when(F.col("__in_old") == 0, F.lit("added"))
        .when(F.col("__in_new") == 0, F.lit("removed"))
        .when(F.size(differs) > 0, F.lit("changed"))
    )
    empty = F.array().cast("array<string>")
    return (
        sides.select(
            "variable_id",
            change.alias("change"),
            F.when((F.col("__in_old") == 1) & (F.col("__in_new") == 1), differs).otherwise(empty).alias("changed_fields"),
            F.col("__old.VARIABLE_NAME").alias("old_name"),
            F.col("__new.VARIABLE_NAME").alias("new_name"),
        )
        .where(F.col("change").isNotNull())
    )


def orphan_references(enumeration_raw: DataFrame, whatwhen_raw: DataFrame, variable_raw: DataFrame) -> DataFrame:
    """(variable_id, option_count, visit_link_count) for variable ids that options or visit links name
    but no variable row of the release holds.

    Both inputs are counted per id first (partial aggregates), so the anti
    join sees one row per referenced id however many rows point at it.
    """
    refs = enumeration_raw.select(
        F.col("VARIABLE_ID").alias("variable_id"), F.lit(1).alias("o"), F.lit(0).alias("w")
    ).unionByName(whatwhen_raw.select(F.col("VARIABLE_ID").alias("variable_id"), F.lit(0).alias("o"), F.lit(1).alias("w")))
    counts = (
        refs.where(F.col("variable_id").isNotNull())
        .groupBy("variable_id")
        .agg(F.sum("o").cast("bigint").alias("option_count"), F.sum("w").cast("bigint").alias("visit_link_count"))
    )
    known = variable_raw.select(F.col("VARIABLE_ID").alias("__vid")).where(F.col("__vid").isNotNull()).distinct()
    return counts.join(known, F.col("variable_id") == F.col("__vid"), "left_anti")
