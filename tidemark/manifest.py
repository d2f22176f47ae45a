"""The warehouse manifest, which tracks the Parquet folders that make up each table."""

import json
from collections import defaultdict
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql.types import StructType

from tidemark.operators.evolution import widen_schema


@dataclass(frozen=True)
class Part:
    """One data folder of a table. ``schema`` is an index into ``Table.schemas``."""

    path: str
    schema: int
    partitioned: bool

    @property
    def is_adopted(self) -> bool:
        """Whether the part is external to the warehouse, so other writers may add files to it."""
        return ":/" in self.path


@dataclass
class Table:
    schemas: list[dict] = field(default_factory=list)
    parts: dict[str, Part] = field(default_factory=dict)
    row_count: int | None = 0

    @property
    def schema(self) -> StructType:
        """The merged schema, widened to be compatible with every part."""
        return reduce(widen_schema, map(StructType.fromJson, self.schemas))

    def add(
        self,
        paths: Mapping[str, str],
        schema: StructType,
        row_count: int | None,
        partitioned: bool,
    ) -> None:
        """Register parts by name. A ``row_count`` of None means unknown."""
        if conflicts := self.parts.keys() & paths.keys():
            raise ValueError(
                f"Rows were filed under parts that are not being replaced: {sorted(conflicts)}"
            )
        schema_json = schema.toNullable().jsonValue()
        if schema_json not in self.schemas:
            self.schemas.append(schema_json)
        self.parts |= {
            name: Part(path, self.schemas.index(schema_json), partitioned)
            for name, path in paths.items()
        }
        self.row_count = (
            None if None in (self.row_count, row_count) else self.row_count + row_count
        )

    def scans(
        self, part_names: Collection[str] | None = None
    ) -> list[tuple[StructType, list[str]]]:
        """Group folders into one ``(schema, paths)`` pair per scan. Spark must read partitioned folders separately."""
        groups = defaultdict(list)
        for name, part in self.parts.items():
            if part_names is None or name in part_names:
                groups[part.schema, name if part.partitioned else None].append(
                    part.path
                )
        return [
            (StructType.fromJson(self.schemas[index]), paths)
            for (index, _), paths in groups.items()
        ]


@dataclass
class Manifest:
    version: int = 0
    tables: dict[str, Table] = field(default_factory=dict)
    bookmarks: dict[str, object] = field(default_factory=dict)
    catalog_prefix: str | None = None

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "Manifest":
        data = json.loads(text)
        for name, table in data["tables"].items():
            parts = {
                part_name: Part(**part) for part_name, part in table["parts"].items()
            }
            data["tables"][name] = Table(table["schemas"], parts, table["row_count"])
        return cls(**data)
