"""One function per job. Each takes the session and the folder holding the raw
tables (``root``), plus optional parameters, and returns a DataFrame.

Release-scoped jobs build for ``release`` when given, else for the release that
``release_select`` chooses (the greatest name in text order).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.functions import null_if_token
from cohortlake.operators.closure import transitive_closure
from cohortlake.operators.numbering import materialize
from cohortlake.operators.visit_sets import count_pairs, visit_sets
from cohortlake.plans import cover, dictionary, disclosure, gate, history, participation, publish, quality, quarantine, search, validation, views
from cohortlake.plans.catalogue import TABLE_NAMES, Catalogue
from cohortlake.session import remove_own_folder, scratch_path
from cohortlake.sources import delimited, raw
from cohortlake.streaming import variant_counts


def _catalogue(spark: SparkSession, root: str, release: str | None) -> Catalogue:
    return Catalogue(spark, root, release)


# ----------------------------------------------------------- the twelve tables


def age_group(spark: SparkSession, root: str, release: str | None = None) -> DataFrame:
    """Age-band lookup (id, name)."""
    return _catalogue(spark, root, release).age_group


def gender_group(spark: SparkSession, root: str, release: str | None = None) -> DataFrame:
    """Gender lookup (id, name) with lower-cased names."""
    return _catalogue(spark, root, release).gender_group


def assessment(spark: SparkSession, root: str, release: str | None = None) -> DataFrame:
    """Assessment-round lookup (id, name)."""
    return _catalogue(spark, root, release).assessment


def variant(spark: SparkSession, root: str, release: str | None = None) -> DataFrame:
    """Visit types (id, name, assessment_id)."""
    return _catalogue(spark, root, release).variant


def variable_enum(spark: SparkSession, root: str, release: str | None = None) -> DataFrame:
    """Answer options exactly as given."""
    return _catalogue(spark, root, release).variable_enum


def section(spark: SparkSession, root: str, release: str | None = None) -> DataFrame:
    """Section dimension numbered by name."""
    return _catalogue(spark, root, release).section


def sub_section(spark: SparkSession, root: str, release: str | None = None) -> DataFrame:
    """Subsection dimension numbered by name, with its wiki link."""
    return _catalogue(spark, root, release).sub_section


def tree(spark: SparkSession, root: str, release: str | None = None) -> DataFrame:
    """Section-to-subsection edges numbered by the id pair."""
    return _catalogue(spark, root, release).tree


def subsection_variable(spark: SparkSession, root: str, release: str | None = None) -> DataFrame:
    """Subsection-to-variable bridge numbered by the id pair."""
    return _catalogue(spark, root, release).subsection_variable


def variable(spark: SparkSession, root: str, release: str | None = None) -> DataFrame:
    """Variables with their visit list and subsection list."""
    return _catalogue(spark, root, release).variable


def who(spark: SparkSession, root: str, release: str | None = None) -> DataFrame:
    """Participants under gap-free numbers in file order, without participant codes."""
    return _catalogue(spark, root, release).who


def who_when(spark: SparkSession, root: str, release: str | None = None) -> DataFrame:
    """Participant-visit links re-keyed to participant numbers."""
    return _catalogue(spark, root, release).who_when


def participant_crosswalk(spark: SparkSession, root: str, release: str | None = None) -> DataFrame:
    """Private mapping from participant code to participant number."""
    return _catalogue(spark, root, release).crosswalk


# ------------------------------------------------------------------ releases


def release_select(spark: SparkSession, root: str, pinned: str | None = None) -> DataFrame:
    """The release to build, as one row."""
    return raw.release_select_frame(spark, root, pinned)


def release_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Rows per release and raw table, with the five latest releases flagged."""
    return raw.release_inventory(spark, root)


def null_token_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Every release of the raw variable table with null tokens turned into nulls in its text columns."""
    columns = ["LINE_NO", "RELEASE", *raw.TEXT_COLUMNS["cat_variable"]]
    return raw.normalize_tokens(raw.read_all(spark, root, "cat_variable").select(*columns), "cat_variable")


# ---------------------------------------------------------------- validation


def conform_types(spark: SparkSession, root: str, release: str | None = None) -> DataFrame:
    """Values of the twelve tables that do not fit their declared type."""
    return validation.conform_types(_catalogue(spark, root, release).tables())


def check_required(spark: SparkSession, root: str, release: str | None = None) -> DataFrame:
    """Nulls in required attributes of the twelve tables."""
    return validation.check_required(_catalogue(spark, root, release).tables())


def check_unique(spark: SparkSession, root: str, release: str | None = None) -> DataFrame:
    """Key values held by more than one row."""
    return validation.check_unique(_catalogue(spark, root, release).tables())


def check_references(spark: SparkSession, root: str, release: str | None = None) -> DataFrame:
    """References whose target row does not exist."""
    return validation.check_references(_catalogue(spark, root, release).tables())


def expand_multi_reference(spark: SparkSession, root: str, release: str | None = None) -> DataFrame:
    """One link row per element of each variable's variants list, flagging missing visit types."""
    cat = _catalogue(spark, root, release)
    return validation.expand_multi_reference(cat.variable, cat.variant)


def validation_report(spark: SparkSession, root: str, release: str | None = None) -> DataFrame:
    """All declared-schema violations of the twelve tables; publishing needs it empty."""
    return validation.validation_report(_catalogue(spark, root, release).tables())


def variable_ancestry(spark: SparkSession, root: str, release: str | None = None) -> DataFrame:
    """Every ancestor of every variable along the parent pointers, with its distance."""
    return transitive_closure(_catalogue(spark, root, release).variable, "id", "subvariable_of")


# --------------------------------------------------------------------- views


def nest_subvariables(spark: SparkSession, root: str, release: str | None = None) -> DataFrame:
    """Direct subvariables of each variable."""
    return views.nest_subvariables(_catalogue(spark, root, release).variable)


def nest_options(spark: SparkSession, root: str, release: str | None = None) -> DataFrame:
    """Each variable's answer options as a sorted nested list."""
    cat = _catalogue(spark, root, release)
    return views.nest_options(cat.variable, cat.variable_enum)


def subsection_agg(spark: SparkSession, root: str, release: str | None = None) -> DataFrame:
    """The bridge with the subsection id as text."""
    return views.subsection_agg(_catalogue(spark, root, release).subsection_variable)


def auto_id_enum(spark: SparkSession, root: str, release: str | None = None) -> DataFrame:
    """Answer options with a unique, rerun-stable string key."""
    cat = _catalogue(spark, root, release)
    return views.auto_id_enum(cat.variable_enum_rows, cat.release)


def count_by_subsection(spark: SparkSession, root: str, release: str | None = None) -> DataFrame:
    """Variables per subsection."""
    return views.count_by_subsection(views.subsection_agg(_catalogue(spark, root, release).subsection_variable))


def count_by_variant(spark: SparkSession, root: str, release: str | None = None) -> DataFrame:
    """Participant links and distinct participants per visit type."""
    return views.count_by_variant(_catalogue(spark, root, release).counted_links)


def approx_count_by_variant(spark: SparkSession, root: str, release: str | None = None) -> DataFrame:
    """Exact link counts and approximate distinct participants per visit type."""
    return views.approx_count_by_variant(_catalogue(spark, root, release).counted_links)


def cohort_count(
    spark: SparkSession,
    root: str,
    release: str | None = None,
    gender: str | None = None,
    age_group_at_1a: int | None = None,
    subcohort: str | None = None,
    variant_id: int | None = None,
) -> DataFrame:
    """The number of participants meeting every given filter, as one row."""
    cat = _catalogue(spark, root, release)
    return views.cohort_count(cat.counted_who, cat.counted_links, gender, age_group_at_1a, subcohort, variant_id)


def cohort_counts_by_group(spark: SparkSession, root: str, release: str | None = None) -> DataFrame:
    """Participants and linked participants per gender and first age band."""
    cat = _catalogue(spark, root, release)
    return views.cohort_counts_by_group(cat.counted_who, cat.counted_links)


def count_by_assessment(spark: SparkSession, root: str, release: str | None = None) -> DataFrame:
    """Participant links and distinct participants per assessment round."""
    cat = _catalogue(spark, root, release)
    return views.count_by_assessment(cat.counted_links, cat.variant)


def section_tree_nested(spark: SparkSession, root: str, release: str | None = None) -> DataFrame:
    """Each section with its subsections and their variable counts."""
    cat = _catalogue(spark, root, release)
    return views.section_tree_nested(cat.section, cat.sub_section, cat.tree, cat.subsection_variable)


def resolve_labels(spark: SparkSession, root: str, release: str | None = None) -> DataFrame:
    """The bridge with each variable shown by its name."""
    cat = _catalogue(spark, root, release)
    return views.resolve_labels(cat.subsection_variable, cat.variable_rows)


def lookup_search(spark: SparkSession, root: str, release: str | None = None, term: str = "in") -> DataFrame:
    """Variables whose id, name or label contains ``term``, ignoring case."""
    return views.lookup_search(_catalogue(spark, root, release).variable, term)


def denormalize_memberships(spark: SparkSession, root: str, release: str | None = None) -> DataFrame:
    """Each membership with its subsection and variable nested two levels deep."""
    cat = _catalogue(spark, root, release)
    return views.denormalize_memberships(cat.sub_section, cat.subsection_variable, cat.variable_rows, cat.variant_rows)


# ------------------------------------------------------------------- quality


def duplicate_participant_report(spark: SparkSession, root: str, release: str | None = None) -> DataFrame:
    """Private: participant codes listed more than once, with the numbers each copy got."""
    return quality.duplicate_participant_report(_catalogue(spark, root, release).crosswalk)


def dropped_link_counts(spark: SparkSession, root: str, release: str | None = None) -> DataFrame:
    """Participant links dropped by re-keying, by reason."""
    cat = _catalogue(spark, root, release)
    return quality.dropped_link_counts(
        cat.raw("cat_whowhen", ["PARTICIPANT_ID"]), cat.raw("cat_who", ["PARTICIPANT_ID"])
    )


def dropped_variant_links(spark: SparkSession, root: str, release: str | None = None) -> DataFrame:
    """Variable-visit links left out of the variants lists, by reason."""
    cat = _catalogue(spark, root, release)
    return quality.dropped_variant_links(cat.whatwhen_raw, cat.raw("cat_variable", ["VARIABLE_ID"]))


def wiki_conflicts(spark: SparkSession, root: str, release: str | None = None) -> DataFrame:
    """Subsections whose rows disagree on their wiki link, with the link kept."""
    cat = _catalogue(spark, root, release)
    return quality.wiki_conflicts(cat.raw("cat_variable", ["SUBSECTION_NAME", "WIKI_HYPERLINK"]), cat.sub_section)


# ------------------------------------------------------------- text files


def csv_release_scan(spark: SparkSession, path: str, table: str = "cat_variable") -> DataFrame:
    """A raw comma-separated input file read by header name with the table's declared types.

    Null tokens in text columns read as null, except in the answer options.
    """
    text = delimited.as_given if table == "cat_enumeration" else null_if_token
    return delimited.read_by_header(spark, path, raw.INPUT_TYPES[table], text=text)


def csv_bad_line_rejects(
    spark: SparkSession,
    path: str,
    table: str = "cat_who",
    strict: bool = False,
    quarantine: str | None = None,
) -> DataFrame:
    """(LINE_NO) of each input line with more fields than the header.

    Strict mode raises ``BadLinesError`` when there is any. Lenient mode
    writes the bad lines, with their parsed values and raw text, to the
    ``quarantine`` folder (default: a new folder under the shared checkpoint
    folder) and returns their line numbers from there; nothing is published.
    """
    types = raw.INPUT_TYPES[table]
    if strict:
        delimited.read_strict(spark, path, types)
        return spark.createDataFrame([], "LINE_NO bigint")
    _, bad = delimited.split_bad_lines(spark, path, types)
    quarantine = quarantine or scratch_path(spark, "quarantine")
    bad.write.parquet(quarantine)
    return spark.read.parquet(quarantine).select("LINE_NO")


def tsv_roundtrip(
    spark: SparkSession, root: str, release: str | None = None, path: str | None = None
) -> DataFrame:
    """Exports the variable table as tab-separated text and reads it back.

    Without ``path`` the export goes to a new folder under the shared
    checkpoint folder.
    """
    table = _catalogue(spark, root, release).variable
    target = path or scratch_path(spark, "variable-tsv")
    delimited.write_tsv(table, target)
    return delimited.read_tsv(spark, target, delimited.column_types(table))


# ------------------------------------------------------------- nightly job


def _outcome_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    rows = [(name, int(counts[name])) for name in TABLE_NAMES]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def catalogue_build(
    spark: SparkSession,
    root: str,
    pinned: str | None = None,
    target: str | None = None,
    refuse: str = "return",
) -> DataFrame:
    """(table_name, row_count) of the twelve tables built for the chosen release.

    The tables are published under ``target`` as one new version only when
    the validation report is empty; otherwise the current version stays.
    Without ``target`` the job publishes into a new folder under the shared
    checkpoint folder. ``refuse="raise"`` raises ``PublishRefused`` with the
    number of violations instead of returning the counts of refused tables.
    """
    release = raw.select_release(spark, root, pinned)
    cat = Catalogue(spark, root, release)
    target = target or scratch_path(spark, "catalogue")
    try:
        outcome = publish.publish_catalogue(spark, cat.tables(), target, release, refuse)
    finally:
        cat.discard_intermediate()
    return _outcome_frame(spark, outcome.row_counts)


def catalogue_restart(
    spark: SparkSession, root: str, pinned: str | None = None, target: str | None = None
) -> DataFrame:
    """Reruns the nightly job after a stop at any point.

    A stopped run leaves at most a version folder without a manifest, which
    readers never open, so the rerun simply builds and publishes a fresh
    version; numbering depends only on the input, so it gets the same ids.
    """
    return catalogue_build(spark, root, pinned, target)


def release_guard(
    spark: SparkSession,
    root: str,
    new: str | None = None,
    old: str | None = None,
    max_loss: float = 10,
    target: str | None = None,
    refuse: str = "return",
) -> DataFrame:
    """Builds release ``new`` only when no raw table lost over ``max_loss`` percent of the records of ``old``.

    Returns, for each raw table, its records in both releases, those lost and
    added, and whether it is accepted. An accepted release goes on to
    ``catalogue_build``, which publishes under ``target``. A refused one is
    neither built nor published, so the published version stays current; with
    ``refuse="raise"`` the job then ends with ``ReleaseRefused``. ``new`` defaults
    to the chosen release and ``old`` to the one before it by name; a first release
    has lost nothing.
    """
    new = new if new is not None else raw.select_release(spark, root)
    old = old if old is not None else raw.previous_release(spark, root, new)
    found = materialize(gate.compare_releases(spark, root, new, old, max_loss), "release-comparison")
    lacking = sorted(r["table_name"] for r in found.where("not accepted").collect())
    if not lacking:
        catalogue_build(spark, root, new, target, refuse)
    elif refuse == "raise":
        raise gate.ReleaseRefused(f"release {new!r} lost over {max_loss}% of the records of {old!r} in {', '.join(lacking)}; nothing built")
    return found


def catalogue_quarantine(
    spark: SparkSession, root: str, pinned: str | None = None, target: str | None = None, aside: str | None = None
) -> DataFrame:
    """Publishes the fault-free part of a release; returns (entity, key, cause) of every row set aside.

    The rest is validated again and published under ``target`` as one version.
    The rows set aside are stored in the folder ``aside``, one table each, with
    the release's full violation report in ``violations``; they are never
    published. Both folders default to new ones under the shared checkpoint folder.
    """
    release = raw.select_release(spark, root, pinned)
    cat = Catalogue(spark, root, release)
    aside = aside or scratch_path(spark, "set-aside")
    try:
        tables = cat.tables()
        settled = quarantine.settle_tables(tables, cat.scratch)
        stored = publish.stage_tables(quarantine.rows_aside(settled), aside)
        validation.validation_report(tables).write.parquet(f"{aside}/violations")
        publish.publish_catalogue(spark, quarantine.sound_part(settled), target or scratch_path(spark, "catalogue"), release, "raise")
    finally:
        cat.discard_intermediate()
    keys = [
        rows.select(F.lit(name).alias("entity"), F.col(rows.columns[0]).cast("string").alias("key"), F.col(quarantine.CAUSE).alias("cause"))
        for name, rows in stored.items()
    ]
    return reduce(DataFrame.unionByName, keys)


def catalogue_debug_run(
    spark: SparkSession, root: str, pinned: str | None = None, report_path: str | None = None
) -> DataFrame:
    """(table_name, row_count, violation_count) without publishing anything.

    The tables are written once to a scratch folder, validated from there,
    and the full violation report is written to ``report_path`` (default: a
    new folder under the shared checkpoint folder) for inspection.
    """
    return _debug_run(Catalogue(spark, root, raw.select_release(spark, root, pinned)), report_path)


def _debug_run(cat: Catalogue, report_path: str | None) -> DataFrame:
    spark = cat.spark
    staging = scratch_path(spark, "debug-tables")
    staged = publish.stage_tables(cat.tables(), staging)
    cat.discard_intermediate()
    report_path = report_path or scratch_path(spark, "violations")
    validation.validation_report(staged).write.parquet(report_path)
    written = spark.read.parquet(report_path)
    per_entity = {
        r["entity"]: r["n"]
        for r in written.groupBy("entity").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    counts = publish.row_counts(staged)
    remove_own_folder(spark, staging)
    rows = [(name, counts[name], int(per_entity.get(name, 0))) for name in TABLE_NAMES]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, violation_count bigint")


def csv_catalogue_build(
    spark: SparkSession, folder: str, release: str, target: str | None = None, refuse: str = "return"
) -> DataFrame:
    """The nightly job for a release that arrives as comma-separated files.

    Builds, validates and publishes as ``catalogue_build`` does, and returns
    the tables' tab-separated records (table_name, record_no, record), also
    when publishing is refused. A line with more fields than its header
    raises ``BadLinesError``.
    """
    cat = Catalogue.from_files(spark, folder, release)
    try:
        publish.publish_catalogue(spark, cat.tables(), target or scratch_path(spark, "catalogue"), release, refuse)
        return materialize(cat.tsv_records(), "records")
    finally:
        cat.discard_intermediate()


def csv_debug_build(
    spark: SparkSession, folder: str, release: str, report_path: str | None = None, rejects: str | None = None
) -> DataFrame:
    """``catalogue_debug_run`` for comma-separated files; lines with too many fields are skipped.

    The skipped lines are written to ``rejects`` with their file (default: a
    new folder under the shared checkpoint folder).
    """
    return _debug_run(Catalogue.from_files(spark, folder, release, rejects or scratch_path(spark, "rejects")), report_path)


# ---------------------------------------------------------------- streaming


def count_by_variant_stream(
    spark: SparkSession,
    root: str,
    release: str | None = None,
    output: str | None = None,
    checkpoint: str | None = None,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Per-visit counts kept by a streaming query over the participant-link files.

    Reads the link table of ``root`` as a file stream (``files_per_batch``
    files per micro-batch), processes all that is present, and returns the
    current counts. Rerunning with the same ``output`` and ``checkpoint``
    resumes after the last completed batch and counts new files only. Each
    release has its own folder in both, so a new release starts from 0.
    """
    cat = _catalogue(spark, root, release)
    links = raw.stream_all(spark, root, "cat_whowhen", files_per_batch).where(
        F.col("RELEASE") == F.lit(cat.release)
    )
    output = f"{output or scratch_path(spark, 'variant-counts')}/{cat.release}"
    checkpoint = f"{checkpoint or scratch_path(spark, 'variant-counts-state')}/{cat.release}"
    query = variant_counts.start(links, cat.crosswalk, output, checkpoint)
    query.awaitTermination()
    return variant_counts.read_counts(spark, output)


def release_diff(
    spark: SparkSession, root: str, release: str | None = None, previous: str | None = None
) -> DataFrame:
    """Variables added, removed or changed between ``previous`` and ``release``.

    ``release`` defaults to the chosen release and ``previous`` to the
    greatest release name before it. Null tokens count as null before
    comparing.
    """
    new = release if release is not None else raw.select_release(spark, root)
    old = previous if previous is not None else raw.previous_release(spark, root, new)
    if old is None:
        raise ValueError(f"no release before {new!r}")
    columns = ["LINE_NO", "RELEASE", "VARIABLE_ID", *quality.DIFF_COLUMNS]
    variables = raw.normalize_tokens(
        raw.read_all(spark, root, "cat_variable").where(F.col("RELEASE").isin(old, new)).select(*columns),
        "cat_variable",
    )
    return quality.release_diff(variables, old, new)


def orphan_options(spark: SparkSession, root: str, release: str | None = None) -> DataFrame:
    """Variable ids named by answer options or visit links but missing from the release, with counts."""
    cat = _catalogue(spark, root, release)
    return quality.orphan_references(
        cat.raw("cat_enumeration", ["VARIABLE_ID"], normalize=False),
        cat.raw("cat_whatwhen", ["VARIABLE_ID"]),
        cat.raw("cat_variable", ["VARIABLE_ID"]),
    )


def subsection_coverage(spark: SparkSession, root: str, release: str | None = None) -> DataFrame:
    """Per subsection: member variables, and how many have visits, answer options and a definition."""
    cat = _catalogue(spark, root, release)
    return views.subsection_coverage(cat.sub_section, cat.subsection_variable, cat.variable, cat.variable_enum)


def variables_by_assessment(spark: SparkSession, root: str, release: str | None = None) -> DataFrame:
    """Measurement links, distinct variables and visit types per assessment round."""
    cat = _catalogue(spark, root, release)
    return views.variables_by_assessment(cat.whatwhen_raw, cat.variant)


# ---------------------------------------------------------- across releases


def variable_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every variable over all releases, with the releases in which it was valid."""
    return history.variable_history(raw.normalize_tokens(raw.read_all(spark, root, "cat_variable"), "cat_variable"))


def release_id_map(spark: SparkSession, root: str, new: str | None = None, old: str | None = None) -> DataFrame:
    """Private: each section, subsection and participant number of release ``old`` with its number in ``new``.

    ``new`` defaults to the chosen release and ``old`` to the one before it by
    name; without one there are no rows. Participants are matched by code, which
    is neither returned nor published.
    """
    new = new if new is not None else raw.select_release(spark, root)
    old = old if old is not None else raw.previous_release(spark, root, new)
    if old is None:
        return spark.createDataFrame([], "entity string, old_id bigint, new_id bigint")
    before, after = _catalogue(spark, root, old), _catalogue(spark, root, new)
    found = history.map_numbers(before.section, after.section, "section", "id", "name")
    found = found.unionByName(history.map_numbers(before.sub_section, after.sub_section, "sub_section", "id", "name"))
    return found.unionByName(history.map_numbers(before.participants, after.participants, "who", "ll_nr", "PARTICIPANT_ID"))


# ------------------------------------------------------------ participation


def _visit_sets(cat: Catalogue, *by: str) -> DataFrame:
    return visit_sets(cat.raw("cat_whowhen", ["PARTICIPANT_ID", "VARIANT_ID"]), cat.raw("cat_who", ["PARTICIPANT_ID", *by]), by)


def variable_participants(spark: SparkSession, root: str, release: str | None = None) -> DataFrame:
    """Participants who came to any visit at which a variable was measured, per variable."""
    cat = _catalogue(spark, root, release)
    return participation.variable_participants(cat.variable_visits, _visit_sets(cat))


def complete_participants(spark: SparkSession, root: str, release: str | None = None) -> DataFrame:
    """Per variable made up of subvariables, the participants who have all, or some, of its parts."""
    cat = _catalogue(spark, root, release)
    return participation.complete_participants(cat.variable_visits, _visit_sets(cat))


def visit_overlap(spark: SparkSession, root: str, release: str | None = None) -> DataFrame:
    """Participants who came to both of any two visit types."""
    return count_pairs(_visit_sets(_catalogue(spark, root, release)))


def participation_flow(spark: SparkSession, root: str, release: str | None = None) -> DataFrame:
    """Participants who joined, continued, returned, paused or dropped out at each assessment round."""
    cat = _catalogue(spark, root, release)
    return participation.participation_flow(_visit_sets(cat), cat.variant)


def subsection_reach(spark: SparkSession, root: str, release: str | None = None, sketches: str | None = None) -> DataFrame:
    """About how many participants came to any visit that measures a subsection.

    The summaries of all visit types are stored in the folder ``sketches``
    (default: a new folder under the shared checkpoint folder) and answer the
    question alone. An existing folder is used as it is.
    """
    cat = _catalogue(spark, root, release)
    path = sketches or scratch_path(spark, "visit-sketches")
    if not publish.exists(spark, f"{path}/_SUCCESS"):
        participation.visit_sketches(cat.counted_links).write.parquet(path)
    return participation.subsection_reach(cat.sub_section, cat.subsection_variable, cat.variable_visits, spark.read.parquet(path))


def visit_cover(spark: SparkSession, root: str, release: str | None = None) -> DataFrame:
    """Per subsection, a short list of visit types that together measure all of its variables."""
    cat = _catalogue(spark, root, release)
    return cover.visit_cover(cat.subsection_variable, cat.variable_visits)


def safe_visit_counts(spark: SparkSession, root: str, release: str | None = None, minimum: int = 10) -> DataFrame:
    """Participants per visit type, gender and age band, with counts below ``minimum`` protected."""
    sets = _visit_sets(_catalogue(spark, root, release), "GENDER", "AGE_GROUP_AT1A")
    return disclosure.safe_visit_counts(sets, minimum)


# ------------------------------------------------------- search and dictionary


def search_index(spark: SparkSession, root: str, release: str | None = None) -> DataFrame:
    """Which words occur in each subsection membership, its variable, visit types and answer options."""
    cat = _catalogue(spark, root, release)
    return search.search_index(cat.sub_section, cat.subsection_variable, cat.variable, cat.variant, cat.variable_enum)


def data_dictionary(spark: SparkSession, root: str, release: str | None = None) -> DataFrame:
    """The declared schema of the twelve tables, with the nulls and distinct values of each column."""
    return dictionary.data_dictionary(_catalogue(spark, root, release).tables())
