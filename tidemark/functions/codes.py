"""The service's status codes, and expressions that decode them.

The lookups are small and static, so decoding uses an expression rather than a join. This lets filters on the
flags be pushed down to the Parquet scan as filters on the raw ids.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Code(NamedTuple):
    id: int
    status_code: str
    status_label_sv: str
    sort_order: int


@dataclass(frozen=True)
class Lookup:
    """A static code lookup. Its expressions take the name of an id column and return null for unknown ids."""

    name: str
    codes: tuple[Code, ...]

    @property
    def ids(self) -> list[int]:
        return [code.id for code in self.codes]

    def id_of(self, status: str) -> int:
        return {code.status_code: code.id for code in self.codes}[status]

    def known_id(self, column: str) -> Column:
        return F.expr(
            f"CASE WHEN {_is_in_sql(column, self.ids)} THEN try_cast({column} AS int) END"
        )

    def status(self, column: str) -> Column:
        branches = " ".join(
            f"WHEN {code.id} THEN '{code.status_code}'" for code in self.codes
        )
        return F.expr(f"CASE {column} {branches} END")

    def flag(self, column: str, *statuses: str) -> Column:
        """Return whether the id maps to one of ``statuses``, or null if the id is unknown."""
        matching_ids = [self.id_of(status) for status in statuses]
        # In a filter, Spark simplifies this form to its first predicate. It does not simplify a CASE.
        return F.expr(
            f"{_is_in_sql(column, matching_ids)} OR if({_is_in_sql(column, self.ids)}, false, NULL)"
        )


def _is_in_sql(column: str, ids: list[int]) -> str:
    return f"{column} IN ({', '.join(map(str, ids))})"


# Ids and Swedish labels as the service uses them, with an English code and a display order.
ALGAL = Lookup(
    "algal",
    (
        Code(3, "bloom", "Blomning", 1),
        Code(4, "no_bloom", "Ingen blomning", 2),
        Code(5, "no_data", "Ingen uppgift", 3),
    ),
)
ASSESS = Lookup(
    "assess",
    (
        Code(1, "pass", "Tjänligt", 1),
        Code(2, "warning", "Tjänligt med anmärkning", 2),
        Code(3, "fail", "Otjänligt", 3),
        Code(0, "no_data", "Uppgift saknas", 4),
    ),
)
WATER_TYPE = Lookup(
    "water_type",
    (
        Code(1, "sea", "Hav", 1),
        Code(2, "river", "Vattendrag", 2),
        Code(3, "lake", "Sjö", 3),
        Code(4, "delta", "Delta", 4),
    ),
)
QUALITY_CLASS = Lookup(
    "quality_class",
    (
        Code(1, "excellent", "Utmärkt kvalitet", 1),
        Code(2, "good", "Bra kvalitet", 2),
        Code(3, "satisfactory", "Tillfredställande kvalitet", 3),
        Code(4, "poor", "Dålig kvalitet", 4),
        Code(6, "new", "Ny badplats", 10),
        Code(5, "insufficient_data", "Otillräckligt provtagen", 11),
        Code(7, "pending", "Klassificering pågår", 12),
        Code(0, "not_classified", "Ej klassificerad", 99),
    ),
)
