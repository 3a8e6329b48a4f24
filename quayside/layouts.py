"""Record layouts that define the field positions and types of each source."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from enum import Enum
from typing import Any


class FieldKind(Enum):
    """Logical type used to parse a field. A row without a valid DATE and ID is rejected."""

    DATE = "date"
    ID = "id"
    CODE = "code"
    AMOUNT = "amount"


_STORED_TYPES = {
    FieldKind.DATE: "date",
    FieldKind.ID: "bigint",
    FieldKind.CODE: "bigint",
    FieldKind.AMOUNT: "double",
}


@dataclass(frozen=True)
class Field:
    """A named field of a delimited line. Positions are zero-based."""

    name: str
    position: int
    kind: FieldKind


@dataclass(frozen=True)
class Layout:
    """The file format and target table of a source.

    ``width`` is the number of fields in a complete record. It is only used for record repair.
    """

    source_name: str
    table_name: str
    fields: tuple[Field, ...]
    width: int
    separator: str = ";"
    decimal_mark: str = "."
    encoding: str = "ISO-8859-1"

    def __post_init__(self) -> None:
        if len(self.separator) != 1 or self.separator in '"\r\n':
            raise ValueError(f"{self.separator!r} cannot separate fields")
        kinds = [field.kind for field in self.fields]
        if kinds.count(FieldKind.DATE) != 1 or kinds.count(FieldKind.ID) != 1:
            raise ValueError(
                f"{self.source_name} needs exactly one date field and one id field"
            )

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def typed_schema(self) -> str:
        """The curated schema as a DDL string."""
        return ", ".join(
            f"`{field.name}` {_STORED_TYPES[field.kind]}" for field in self.fields
        )

    @property
    def date_column(self) -> str:
        return self._columns_of(FieldKind.DATE)[0]

    @property
    def id_column(self) -> str:
        return self._columns_of(FieldKind.ID)[0]

    @property
    def number_columns(self) -> list[str]:
        """The numeric columns, where unparseable values are filled instead of rejecting the row."""
        return self._columns_of(FieldKind.CODE, FieldKind.AMOUNT)

    @property
    def fields_needed(self) -> int:
        """The minimum field count for a line to include every mapped field."""
        return max(field.position for field in self.fields) + 1

    def with_decimal_mark(self, decimal_mark: str) -> Layout:
        """Return a copy with the given decimal separator. A dot is always accepted."""
        return replace(self, decimal_mark=decimal_mark)

    def configured(
        self, positions: Mapping[str, int] | None = None, **settings: Any
    ) -> Layout:
        """Return a copy with overridden field positions or format settings.

        Supported settings are ``separator``, ``decimal_mark``, ``encoding`` and ``width``.
        """
        positions = positions or {}
        allowed_settings = {"separator", "decimal_mark", "encoding", "width"}
        if unknown_keys := (positions.keys() - self.columns) | (
            settings.keys() - allowed_settings
        ):
            raise ValueError(
                f"{self.source_name} has no field or setting {sorted(unknown_keys)}"
            )
        fields = (
            replace(f, position=positions.get(f.name, f.position)) for f in self.fields
        )
        return replace(self, fields=tuple(fields), **settings)

    def with_ascending_positions(self) -> Layout:
        """Return a copy with the sorted positions assigned to the fields in definition order."""
        positions = sorted(field.position for field in self.fields)
        fields = (
            replace(field, position=pos) for field, pos in zip(self.fields, positions)
        )
        return replace(self, fields=tuple(fields))

    def with_unrounded_codes(self) -> Layout:
        """Return a copy that parses codes as amounts, without rounding or the int64 limit."""
        fields = (
            (
                replace(field, kind=FieldKind.AMOUNT)
                if field.kind is FieldKind.CODE
                else field
            )
            for field in self.fields
        )
        return replace(self, fields=tuple(fields))

    def _columns_of(self, *kinds: FieldKind) -> list[str]:
        return [field.name for field in self.fields if field.kind in kinds]


# Item rows: acceptance date, declaration id, exporter, the declaration's gross weight,
# unit free-on-board (FOB) value, the item's gross weight and tariff code.
EXPORTS = Layout(
    source_name="exportaciones",
    table_name="exportaciones",
    fields=(
        Field("fechaacept", 0, FieldKind.DATE),
        Field("numeroident", 1, FieldKind.ID),
        Field("nro_exportador", 28, FieldKind.CODE),
        Field("pesobrutototal", 24, FieldKind.AMOUNT),
        Field("fobunitario", 66, FieldKind.AMOUNT),
        Field("pesobrutoitem", 65, FieldKind.AMOUNT),
        Field("codigoarancel", 64, FieldKind.CODE),
    ),
    width=80,
    decimal_mark=",",
)

# Package rows: declaration id, acceptance date and number of packages.
PACKAGES = Layout(
    source_name="bultos",
    table_name="bultos_exportaciones",
    fields=(
        Field("numeroident", 0, FieldKind.ID),
        Field("fechaacept", 1, FieldKind.DATE),
        Field("cantidadbulto", 4, FieldKind.AMOUNT),
    ),
    width=6,
)

LAYOUTS = (EXPORTS, PACKAGES)

# Reproduces the legacy export loader, which swapped four columns and treated every number with a
# decimal comma as unparseable. Use it only to compare results during a migration.
LEGACY_EXPORTS = EXPORTS.with_ascending_positions().with_decimal_mark(".")
