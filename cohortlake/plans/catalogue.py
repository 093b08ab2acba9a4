"""The twelve catalogue tables of one release, built lazily from the raw tables.

Every builder is a pure function of DataFrames; ``Catalogue`` wires them to the
raw scans of one release and builds each table at most once, so tables that
depend on each other (sub_section feeds tree, subsection_variable and
variable; the participant crosswalk feeds who and who_when) share one plan and
one numbering.

Gap-free numbers come from ``dense_number``, which materialises the numbered
rows once in the shared checkpoint folder; everything else stays a lazy plan
for Catalyst to optimise.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.functions import join_present_ids
from cohortlake.operators.numbering import dense_number
from cohortlake.operators.relational import distinct_id_lists, first_by_order, lookup, stack_roles
from cohortlake.plans.validation import joined_keys
from cohortlake.session import remove_own_folder, scratch_path
from cohortlake.sources.delimited import tsv_record
from cohortlake.sources.raw import read_release, select_release
from cohortlake.sources.release_files import read_release_files

TABLE_NAMES = (
    "age_group",
    "gender_group",
    "assessment",
    "section",
    "sub_section",
    "tree",
    "subsection_variable",
    "variable_enum",
    "variant",
    "variable",
    "who",
    "who_when",
)

# Tables whose first column is a gap-free number from 0.
NUMBERED_TABLES = ("section", "sub_section", "tree", "subsection_variable", "who", "who_when")

WHO_COLUMNS = (
    "ll_nr",
    "gender_group",
    "age_group_at_1a",
    "age_group_at_2a",
    "age_group_at_3a",
    "year_of_birth",
    "subcohortgwas_group",
    "subcohortugli_group",
    "subcohortdeep_group",
    "subcohortdag3_group",
)

VARIABLE_COLUMNS = (
    "id",
    "name",
    "label",
    "variants",
    "definition_en",
    "definition_nl",
    "subvariable_of",
    "subsections",
)


# ---------------------------------------------------------------- lookups


def build_lookup(raw: DataFrame, key: str, label: str, lower: bool = False) -> DataFrame:
    """(id, name, _line) from a raw lookup table; repeats kept, null tokens already null."""
    name = F.lower(F.col(label)) if lower else F.col(label)
    return raw.select(F.col(key).cast("bigint").alias("id"), name.alias("name"), F.col("LINE_NO").alias("_line"))


def build_variant(raw_variant: DataFrame) -> DataFrame:
    """(id, name, assessment_id, _line): visit types with their assessment round and file position."""
    return raw_variant.select(
        F.col("VARIANT_ID").alias("id"),
        F.col("NAME").alias("name"),
        F.col("ASSESSMENT_ID").alias("assessment_id"),
        F.col("LINE_NO").alias("_line"),
    )


def build_variable_enum(raw_enum: DataFrame) -> DataFrame:
    """Answer options exactly as given (no null tokens), with their file position kept as ``_line``."""
    return raw_enum.select(
        F.col("VARIABLE_ID").alias("variable"),
        F.col("ENUMERATION_CODE").alias("code"),
        F.col("ENUMERATION_NL").alias("label_nl"),
        F.col("ENUMERATION_EN").alias("label_en"),
        F.col("LINE_NO").alias("_line"),
    )


# ------------------------------------------------------------- taxonomy


def build_section(variables: DataFrame, folder: str | None = None) -> DataFrame:
    """(id, name): distinct non-null section names of both roles, numbered by name."""
    names = (
        variables.select(F.explode(F.array("SECTION_NAME", "ALT_SECTION_NAME")).alias("name"))
        .where(F.col("name").isNotNull())
        .distinct()
    )
    return dense_number(names, ["name"], "id", "section", folder).select("id", "name")


def build_sub_section(variables: DataFrame, folder: str | None = None) -> DataFrame:
    """(id, name, wiki): distinct subsection names of both roles, numbered by name.

    The wiki is that of the first row in file order holding the name in the
    primary role, else the first holding it in the alternate role, null or not.
    """
    placed = stack_roles(
        variables,
        [{"name": "SUBSECTION_NAME"}, {"name": "ALT_SUBSECTION_NAME"}],
        keep=["LINE_NO", "WIKI_HYPERLINK"],
    ).where(F.col("name").isNotNull())
    wiki = first_by_order(placed, ["name"], "WIKI_HYPERLINK", ["role", "LINE_NO"], out="wiki")
    return dense_number(wiki, ["name"], "id", "sub_section", folder).select("id", "name", "wiki")


def build_tree(
    variables: DataFrame, section: DataFrame, sub_section: DataFrame, folder: str | None = None
) -> DataFrame:
    """(id, section_id, subsection_id): complete pairs from each role, never mixing roles."""
    pairs = (
        stack_roles(
            variables,
            [
                {"section": "SECTION_NAME", "subsection": "SUBSECTION_NAME"},
                {"section": "ALT_SECTION_NAME", "subsection": "ALT_SUBSECTION_NAME"},
            ],
        )
        .where(F.col("section").isNotNull() & F.col("subsection").isNotNull())
        .select("section", "subsection")
        .distinct()
    )
    with_ids = lookup(pairs, section, "section", "name", "id", "section_id")
    with_ids = lookup(with_ids, sub_section, "subsection", "name", "id", "subsection_id")
    edges = with_ids.select("section_id", "subsection_id").distinct()
    return dense_number(edges, ["section_id", "subsection_id"], "id", "tree", folder).select(
        "id", "section_id", "subsection_id"
    )


def build_subsection_variable(
    variables: DataFrame, sub_section: DataFrame, folder: str | None = None
) -> DataFrame:
    """(id, subsection_id, variable_id): distinct memberships from both roles, numbered by the pair."""
    members = (
        stack_roles(
            variables,
            [{"subsection": "SUBSECTION_NAME"}, {"subsection": "ALT_SUBSECTION_NAME"}],
            keep=["VARIABLE_ID"],
        )
        .where(F.col("subsection").isNotNull())
        .select("subsection", F.col("VARIABLE_ID").alias("variable_id"))
        .distinct()
    )
    with_ids = lookup(members, sub_section, "subsection", "name", "id", "subsection_id")
    pairs = with_ids.select("subsection_id", "variable_id").distinct()
    return dense_number(pairs, ["subsection_id", "variable_id"], "id", "subsection_variable", folder).select(
        "id", "subsection_id", "variable_id"
    )


def build_variable(variables: DataFrame, whatwhen: DataFrame, sub_section: DataFrame) -> DataFrame:
    """One row per raw variable row, with its visit list and subsection list.

    ``variants``: distinct visit ids sorted as text, null without links; the
    lists are aggregated before the join. ``subsections``: primary then
    alternate subsection id, neither sorted nor de-duplicated, '' with neither.
    Keeps the file position as ``_line`` for builders that need file order.
    """
    lists = distinct_id_lists(whatwhen, "VARIABLE_ID", "VARIANT_ID", "variants").withColumnRenamed(
        "VARIABLE_ID", "__vid"
    )
    rows = lookup(variables, sub_section, "SUBSECTION_NAME", "name", "id", "__sub1")
    rows = lookup(rows, sub_section, "ALT_SUBSECTION_NAME", "name", "id", "__sub2")
    rows = rows.join(lists, F.col("VARIABLE_ID") == F.col("__vid"), "left")
    return rows.select(
        F.col("VARIABLE_ID").alias("id"),
        F.col("VARIABLE_NAME").alias("name"),
        F.col("LABEL").alias("label"),
        F.col("variants"),
        F.col("DEFINITION_EN").alias("definition_en"),
        F.col("DEFINITION_NL").alias("definition_nl"),
        F.col("SUBVARIABLE_OF").alias("subvariable_of"),
        join_present_ids("__sub1", "__sub2").alias("subsections"),
        F.col("LINE_NO").alias("_line"),
    )


# ----------------------------------------------------------- participants


def number_participants(who_raw: DataFrame, folder: str | None = None) -> DataFrame:
    """Participant rows numbered ``ll_nr`` by file position, participant code kept.

    This single numbered table is the source of both the published ``who`` and
    the private crosswalk, so the two always agree.
    """
    return dense_number(who_raw, ["LINE_NO"], "ll_nr", "participants", folder)


def build_who(numbered: DataFrame) -> DataFrame:
    """The published participant table: numbers and attributes, never the participant code."""
    return numbered.select(
        "ll_nr",
        F.col("GENDER").alias("gender_group"),
        F.col("AGE_GROUP_AT1A").alias("age_group_at_1a"),
        F.col("AGE_GROUP_AT2A").alias("age_group_at_2a"),
        F.col("AGE_GROUP_AT3A").alias("age_group_at_3a"),
        F.col("DATE_OF_BIRTH").alias("year_of_birth"),
        F.col("SUBCOHORTGWAS").alias("subcohortgwas_group"),
        F.col("SUBCOHORTUGLI").alias("subcohortugli_group"),
        F.col("SUBCOHORTDEEP").alias("subcohortdeep_group"),
        F.col("SUBCOHORTDAG3").alias("subcohortdag3_group"),
    )


def build_crosswalk(numbered: DataFrame) -> DataFrame:
    """(participant_id, ll_nr) for rows with a participant code; private, never published."""
    return numbered.where(F.col("PARTICIPANT_ID").isNotNull()).select(
        F.col("PARTICIPANT_ID").alias("participant_id"), "ll_nr"
    )


def rekey_links(whowhen: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """(ll_nr, _line, variant_id): each link paired with every participant row of equal code.

    An inner equi-join: unknown and null codes drop out, repeated links and
    repeated participants fan out. A hot participant code is split by AQE's
    skew-join handling; a small crosswalk is broadcast at run time.
    """
    links = whowhen.where(F.col("PARTICIPANT_ID").isNotNull()).select(
        F.col("PARTICIPANT_ID").alias("__pid"), F.col("LINE_NO").alias("_line"), F.col("VARIANT_ID").alias("variant_id")
    )
    return links.join(crosswalk, F.col("__pid") == F.col("participant_id"), "inner").select(
        "ll_nr", "_line", "variant_id"
    )


def build_who_when(rekeyed: DataFrame, folder: str | None = None) -> DataFrame:
    """(id, ll_nr, variant_id) numbered by participant number, then link file position."""
    return dense_number(rekeyed, ["ll_nr", "_line"], "id", "who_when", folder).select("id", "ll_nr", "variant_id")


# --------------------------------------------------------------- catalogue


class Catalogue:
    """All tables of one release, each built on first use and then reused."""

    def __init__(self, spark: SparkSession, root: str, release: str | None = None):
        self.spark = spark
        self.root = root
        self._files: dict[str, DataFrame] | None = None
        self.release = release if release is not None else select_release(spark, root)
        # Numbered intermediate tables of this catalogue live under one folder of
        # the shared checkpoint folder, so a job that no longer needs them can
        # remove exactly what it made.
        self.scratch = scratch_path(spark, "catalogue")

    @classmethod
    def from_files(cls, spark: SparkSession, folder: str, release: str, rejects: str | None = None) -> Catalogue:
        """The catalogue of a release given as comma-separated files; see ``read_release_files``."""
        cat = cls(spark, folder, release)
        try:
            cat._files = read_release_files(spark, folder, cat.scratch, rejects)
        except Exception:
            cat.discard_intermediate()
            raise
        return cat

    def discard_intermediate(self) -> None:
        """Removes this catalogue's numbered intermediate tables; its tables are unusable afterwards."""
        remove_own_folder(self.spark, self.scratch)

    def raw(self, table: str, columns=None, normalize: bool = True) -> DataFrame:
        if self._files is not None:
            return self._files[table].select(*(columns or "*"))
        return read_release(self.spark, self.root, table, self.release, columns, normalize)

    # raw inputs -------------------------------------------------------
    @property
    def variables_raw(self) -> DataFrame:
        return self.raw("cat_variable")

    @property
    def whatwhen_raw(self) -> DataFrame:
        return self.raw("cat_whatwhen", ["LINE_NO", "VARIABLE_ID", "VARIANT_ID"])

    # lookups ------------------------------------------------------------
    @cached_property
    def age_group_rows(self) -> DataFrame:
        return build_lookup(self.raw("cat_agegroup", ["LINE_NO", "AGEGROUP_ID", "LABEL"]), "AGEGROUP_ID", "LABEL")

    @cached_property
    def age_group(self) -> DataFrame:
        return self.age_group_rows.select("id", "name")

    @cached_property
    def gender_group_rows(self) -> DataFrame:
        return build_lookup(self.raw("cat_gender", ["LINE_NO", "GENDER_ID", "LABEL"]), "GENDER_ID", "LABEL", lower=True)

    @cached_property
    def gender_group(self) -> DataFrame:
        return self.gender_group_rows.select("id", "name")

    @cached_property
    def assessment_rows(self) -> DataFrame:
        return build_lookup(self.raw("cat_assessment", ["LINE_NO", "ASSESSMENT_ID", "NAME"]), "ASSESSMENT_ID", "NAME")

    @cached_property
    def assessment(self) -> DataFrame:
        return self.assessment_rows.select("id", "name")

    @cached_property
    def variant_rows(self) -> DataFrame:
        """Variants with their file position ``_line``."""
        return build_variant(self.raw("cat_variant", ["LINE_NO", "VARIANT_ID", "NAME", "ASSESSMENT_ID"]))

    @cached_property
    def variant(self) -> DataFrame:
        return self.variant_rows.select("id", "name", "assessment_id")

    @cached_property
    def variable_enum_rows(self) -> DataFrame:
        raw = self.raw(
            "cat_enumeration",
            ["LINE_NO", "VARIABLE_ID", "ENUMERATION_CODE", "ENUMERATION_NL", "ENUMERATION_EN"],
            normalize=False,
        )
        return build_variable_enum(raw)

    @cached_property
    def variable_enum(self) -> DataFrame:
        return self.variable_enum_rows.select("variable", "code", "label_nl", "label_en")

    # taxonomy -----------------------------------------------------------
    @cached_property
    def section(self) -> DataFrame:
        return build_section(self.raw("cat_variable", ["SECTION_NAME", "ALT_SECTION_NAME"]), self.scratch)

    @cached_property
    def sub_section(self) -> DataFrame:
        cols = ["LINE_NO", "SUBSECTION_NAME", "ALT_SUBSECTION_NAME", "WIKI_HYPERLINK"]
        return build_sub_section(self.raw("cat_variable", cols), self.scratch)

    @cached_property
    def tree(self) -> DataFrame:
        cols = ["SECTION_NAME", "SUBSECTION_NAME", "ALT_SECTION_NAME", "ALT_SUBSECTION_NAME"]
        return build_tree(self.raw("cat_variable", cols), self.section, self.sub_section, self.scratch)

    @cached_property
    def subsection_variable(self) -> DataFrame:
        cols = ["VARIABLE_ID", "SUBSECTION_NAME", "ALT_SUBSECTION_NAME"]
        return build_subsection_variable(self.raw("cat_variable", cols), self.sub_section, self.scratch)

    @cached_property
    def variable_rows(self) -> DataFrame:
        """Published variable columns plus the raw file position ``_line``."""
        return build_variable(self.variables_raw, self.whatwhen_raw, self.sub_section)

    @cached_property
    def variable(self) -> DataFrame:
        return self.variable_rows.select(*VARIABLE_COLUMNS)

    @cached_property
    def variable_visits(self) -> DataFrame:
        """(id, variants, subvariable_of) of every variable row, without numbering subsections."""
        variables = self.raw("cat_variable", ["VARIABLE_ID", "SUBVARIABLE_OF"])
        lists = distinct_id_lists(self.whatwhen_raw, "VARIABLE_ID", "VARIANT_ID", "variants")
        rows = variables.join(lists, "VARIABLE_ID", "left")
        return rows.select(F.col("VARIABLE_ID").alias("id"), "variants", F.col("SUBVARIABLE_OF").alias("subvariable_of"))

    # participants -------------------------------------------------------
    @cached_property
    def participants(self) -> DataFrame:
        return number_participants(self.raw("cat_who"), self.scratch)

    @cached_property
    def who(self) -> DataFrame:
        return build_who(self.participants)

    @cached_property
    def crosswalk(self) -> DataFrame:
        return build_crosswalk(self.participants)

    @cached_property
    def who_when_links(self) -> DataFrame:
        """Re-keyed links before numbering: (ll_nr, _line, variant_id)."""
        return rekey_links(self.raw("cat_whowhen", ["LINE_NO", "PARTICIPANT_ID", "VARIANT_ID"]), joined_keys(self.crosswalk))

    # For counts, file positions tell participants apart as well as gap-free numbers do,
    # so nothing is sorted and no participant code is written.
    @cached_property
    def counted_participants(self) -> DataFrame:
        """Participant rows with their file position as ``ll_nr``."""
        return self.raw("cat_who").withColumnRenamed("LINE_NO", "ll_nr")

    @cached_property
    def counted_who(self) -> DataFrame:
        return build_who(self.counted_participants)

    @cached_property
    def counted_links(self) -> DataFrame:
        """(ll_nr, _line, variant_id) with file positions as ``ll_nr``."""
        whowhen = self.raw("cat_whowhen", ["LINE_NO", "PARTICIPANT_ID", "VARIANT_ID"])
        return rekey_links(whowhen, build_crosswalk(self.counted_participants))

    @cached_property
    def who_when(self) -> DataFrame:
        return build_who_when(self.who_when_links, self.scratch)

    def table(self, name: str) -> DataFrame:
        if name not in TABLE_NAMES:
            raise KeyError(name)
        return getattr(self, name)

    # Numbered tables in dependency order; each wave's tables are independent
    # of one another and are built as concurrent Spark jobs.
    NUMBERING_WAVES = (("section", "sub_section", "participants"), ("tree", "subsection_variable", "who_when"))

    def build_numbered(self) -> None:
        """Builds every numbered table now, wave by wave."""
        for wave in self.NUMBERING_WAVES:
            with ThreadPoolExecutor(max_workers=len(wave)) as pool:
                list(pool.map(lambda name: getattr(self, name), wave))

    def tsv_records(self) -> DataFrame:
        """(table_name, record_no, record): every table's tab-separated export, one row per record.

        Record 0 is the header. Numbered tables follow their numbers, the
        others the position in their input file.
        """
        parts = []
        for name, table in self.tables().items():
            order = next((c for c in ("ll_nr", "id") if name in NUMBERED_TABLES and c == table.columns[0]), "_line")
            rows = table if order != "_line" else getattr(self, f"{name}_rows")
            header = self.spark.range(1).select(F.lit(0).cast("bigint").alias("record_no"), F.lit("\t".join(table.columns)).alias("record"))
            records = rows.select((F.col(order) + 1).alias("record_no"), tsv_record(table.columns).alias("record"))
            parts.append(header.unionByName(records).select(F.lit(name).alias("table_name"), "record_no", "record"))
        return reduce(DataFrame.unionByName, parts)

    def tables(self) -> dict[str, DataFrame]:
        self.build_numbered()
        return {name: self.table(name) for name in TABLE_NAMES}
