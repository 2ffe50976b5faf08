"""The description of an event log that every analysis starts from."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from .functions.calendar import Grain, as_grain

# Names of the columns the operators create; segment columns may not use them.
RESERVED = (
    "period",
    "cohort",
    "period_num",
    "period_index",
    "events",
    "units",
    "status",
    "cur",
    "prev",
)


@dataclass(frozen=True)
class EventSpec:
    """Which columns of an event table the analyses use, and how.

    ``user`` and ``time`` name the actor and the event time (date or
    timestamp). Each row is worth one unit unless ``amount`` names a numeric
    column, in which case each row is worth its amount (null and NaN count as
    0, but the row still makes its user active). ``grain`` is the period grain.
    ``by`` lists segment columns: each segment is analysed on its own, with its
    own period axis, so "new" means new within the segment.

    ``amount_scale`` is the number of decimal places kept when amounts are
    summed. Sums run over ``DECIMAL(38, amount_scale)`` so they are exact and
    independent of row order, for amounts from 1e-12 to 1e26; set it to ``None``
    to sum doubles of any size instead.
    """

    user: str
    time: str
    amount: str | None = None
    grain: Grain = field(default_factory=Grain)
    by: tuple[str, ...] = ()
    amount_scale: int | None = 12

    def __post_init__(self) -> None:
        object.__setattr__(self, "grain", as_grain(self.grain))
        object.__setattr__(self, "by", tuple(self.by))
        for name in self.by:
            if name in RESERVED or name in (self.user, self.time):
                raise ValueError(f"segment column {name!r} clashes with a working column")
        if self.user in RESERVED:
            raise ValueError(f"user column {self.user!r} clashes with a working column")

    @property
    def simple(self) -> bool:
        """True when each row is worth one unit."""
        return self.amount is None

    def with_grain(self, grain: Grain | str) -> EventSpec:
        return EventSpec(self.user, self.time, self.amount, as_grain(grain), self.by, self.amount_scale)

    def with_by(self, *by: str) -> EventSpec:
        return EventSpec(self.user, self.time, self.amount, self.grain, tuple(by), self.amount_scale)

    def check(self, events: DataFrame) -> None:
        """Raise ``ValueError`` before any job runs if a named column is missing."""
        needed = [self.user, self.time, *self.by] + ([self.amount] if self.amount else [])
        missing = [c for c in needed if c not in events.columns]
        if missing:
            raise ValueError(f"event table lacks columns {missing}; it has {events.columns}")
