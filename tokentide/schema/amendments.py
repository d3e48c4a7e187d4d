"""Backward-compatible schema evolution for a lake. An amendment can never invalidate a valid event."""

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

from tokentide.schema.events import COMMON_FIELDS, ENUMS, FIELD_TYPES
from tokentide.schema.tables import (
    ADDITIONS_SCHEMA,
    QUARANTINE_SCHEMA,
    REJECTS_SCHEMA,
    SILVER_SCHEMA,
    TableSchema,
)

_SUPPORTED_TYPES = ("string", "bigint", "double", "timestamp")


@dataclass(frozen=True)
class Amendments:
    """Additive schema changes: optional fields (name to type), aliases (key to field) and extra enum values."""

    added_fields: TableSchema = field(default_factory=dict)
    other_names: Mapping[str, str] = field(default_factory=dict)
    added_values: Mapping[str, Sequence[str]] = field(default_factory=dict)

    @classmethod
    def from_json(cls, text: str | bytes) -> "Amendments":
        """Deserialize from a JSON object containing any subset of the three fields."""
        return cls(**json.loads(text))

    def to_json(self) -> str:
        """Serialize to the JSON format read by ``from_json``."""
        return json.dumps(asdict(self), indent=2)

    @property
    def enums(self) -> dict[str, tuple[str, ...]]:
        """The allowed values for each enum, including added values."""
        return {
            name: (*values, *self.added_values.get(name, ()))
            for name, values in ENUMS.items()
        }

    @property
    def silver_layout(self) -> TableSchema:
        """The Silver schema with the added fields appended."""
        return {**SILVER_SCHEMA, **self.added_fields}

    def followed_by(self, other: "Amendments") -> "Amendments":
        """Merge with ``other``, raising ``ValueError`` if it conflicts with the schema or earlier amendments."""
        merged_fields = {**self.added_fields, **other.added_fields}
        for name, dtype in other.added_fields.items():
            is_valid_name = re.fullmatch("[a-z][a-z0-9_]*", name) and name not in {
                **ADDITIONS_SCHEMA,
                **QUARANTINE_SCHEMA,
                **REJECTS_SCHEMA,
            }
            if (
                not is_valid_name
                or dtype not in _SUPPORTED_TYPES
                or self.added_fields.get(name, dtype) != dtype
            ):
                raise ValueError(
                    f"{name!r} cannot be added as a field of type {dtype!r}."
                )
        for alias, name in other.other_names.items():
            is_valid_target = (
                name in {**FIELD_TYPES, **merged_fields} and name not in COMMON_FIELDS
            )
            if (
                not is_valid_target
                or alias in FIELD_TYPES
                or self.other_names.get(alias, name) != name
            ):
                raise ValueError(f"{alias!r} cannot supply {name!r}.")
        if unknown_enums := set(other.added_values) - set(ENUMS):
            raise ValueError(f"There is no enum {', '.join(sorted(unknown_enums))}.")
        merged_values = {
            name: sorted(
                {*self.added_values.get(name, ()), *other.added_values.get(name, ())}
            )
            for name in {**self.added_values, **other.added_values}
        }
        return Amendments(
            merged_fields, {**self.other_names, **other.other_names}, merged_values
        )


NO_AMENDMENTS = Amendments()
