"""The declared schema of the twelve published tables.

One entry per table: its columns in published order, each with a declared
type, whether it is required, and the table it refers to. The validation
checks, the export and the nested views all read this one definition.

Declared types:

- ``int``: a 32-bit integer; ids and references are declared this way, as
  are the participant group columns, which hold raw text.
- ``bool``: 0, 1, true or false.
- ``string`` / ``text``: free text, not checked.
- ``list``: a comma-joined id list, not checked by type.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Attribute:
    name: str
    type: str = "string"
    required: bool = False
    refers_to: str | None = None  # "table.column" of the referenced key


@dataclass(frozen=True)
class Entity:
    name: str
    attributes: tuple[Attribute, ...]
    unique: str | None = None  # the key column that no two rows may share
    private: bool = False

    @property
    def columns(self) -> list[str]:
        return [a.name for a in self.attributes]

    @property
    def first(self) -> str:
        return self.attributes[0].name

    def of_type(self, type_name: str) -> list[str]:
        return [a.name for a in self.attributes if a.type == type_name]

    @property
    def required(self) -> list[str]:
        return [a.name for a in self.attributes if a.required]

    @property
    def references(self) -> list[Attribute]:
        return [a for a in self.attributes if a.refers_to is not None]


def _a(name, type_="string", required=False, refers_to=None):
    return Attribute(name, type_, required, refers_to)


ENTITIES: dict[str, Entity] = {
    e.name: e
    for e in (
        Entity("age_group", (_a("id", "int", True), _a("name", required=True)), unique="id"),
        Entity("gender_group", (_a("id", "int", True), _a("name", required=True)), unique="id"),
        Entity("assessment", (_a("id", "int", True), _a("name", required=True)), unique="id"),
        Entity("section", (_a("id", "int", True), _a("name")), unique="id"),
        Entity("sub_section", (_a("id", "int", True), _a("name"), _a("wiki")), unique="id"),
        Entity(
            "tree",
            (
                _a("id", "int", True),
                _a("section_id", "int", refers_to="section.id"),
                _a("subsection_id", "int", refers_to="sub_section.id"),
            ),
            unique="id",
        ),
        Entity(
            "subsection_variable",
            (
                _a("id", "int", True),
                _a("subsection_id", "int", True, refers_to="sub_section.id"),
                _a("variable_id", "int", True, refers_to="variable.id"),
            ),
            unique="id",
        ),
        Entity(
            "variable_enum",
            (
                _a("variable", "int", True, refers_to="variable.id"),
                _a("code", "int"),
                _a("label_nl"),
                _a("label_en"),
            ),
        ),
        Entity(
            "variant",
            (_a("id", "int", True), _a("name"), _a("assessment_id", "int")),
            unique="id",
        ),
        Entity(
            "variable",
            (
                _a("id", "int", True),
                _a("name", required=True),
                _a("label"),
                _a("variants", "list"),
                _a("definition_en", "text"),
                _a("definition_nl", "text"),
                _a("subvariable_of", "int", refers_to="variable.id"),
                _a("subsections", "list"),
            ),
            unique="id",
        ),
        Entity(
            "who",
            (
                _a("ll_nr", "int", True),
                _a("gender_group", "int", True),
                _a("age_group_at_1a", "int"),
                _a("age_group_at_2a", "int"),
                _a("age_group_at_3a", "int"),
                _a("year_of_birth", "int", True),
                _a("subcohortgwas_group", "bool", True),
                _a("subcohortugli_group", "bool", True),
                _a("subcohortdeep_group", "bool", True),
                _a("subcohortdag3_group", "bool", True),
            ),
            unique="ll_nr",
        ),
        Entity(
            "who_when",
            (
                _a("id", "int", True),
                _a("ll_nr", "int", True, refers_to="who.ll_nr"),
                _a("variant_id", "int", True, refers_to="variant.id"),
            ),
            unique="id",
        ),
    )
}

# The list attribute whose elements refer to another table's key.
MULTI_REFERENCES = {("variable", "variants"): "variant.id"}
