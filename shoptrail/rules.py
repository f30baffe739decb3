"""Business rules shared by all jobs: validation, sessionization and bot detection."""

from dataclasses import dataclass
from typing import NamedTuple

# Behavior names in the log, from weakest to strongest interest: view, favorite, cart, purchase.
BEHAVIORS = ("pv", "fav", "cart", "buy")


class Stage(NamedTuple):
    """A funnel stage: its label in reports, the stem of its column names and its behaviors."""

    label: str
    stem: str
    behaviors: tuple[str, ...]


FUNNEL_STAGES = (
    Stage("view", "pv", ("pv",)),
    Stage("fav_or_cart", "fav_cart", ("fav", "cart")),
    Stage("buy", "buy", ("buy",)),
)


@dataclass(frozen=True)
class Rules:
    """Thresholds for cleaning, sessionization and bot detection. All times are in seconds.

    Attributes:
        ts_min: Earliest valid timestamp. Defaults to the start of 2017 in UTC+8.
        ts_max: Latest valid timestamp. Defaults to the end of 2017 in UTC.
        behaviors: The behavior names that cleaning accepts, matched exactly.
        gap: Inactivity timeout. A longer gap between events starts a new session.
        max_duration: Duration that a session must exceed to be abnormal.
        min_events: Minimum number of events that an abnormal session must also have.
        per_behavior: Detect abnormal sessions in each behavior's events separately.
            When false, a user's behaviors are combined, which flags more users.
        utc_offset: The shop's UTC offset, which determines local day boundaries.
        max_delay: Maximum absolute difference between a feed message's arrival time and event
            time for streaming jobs with bounded state to count it.
    """

    ts_min: int = 1483200000
    ts_max: int = 1514764799
    behaviors: tuple[str, ...] = BEHAVIORS
    gap: int = 1800
    max_duration: int = 28800
    min_events: int = 10
    per_behavior: bool = True
    utc_offset: int = 8 * 3600
    max_delay: int = 3600

    def __post_init__(self) -> None:
        if self.gap < 1:
            raise ValueError(f"gap must be at least one second, not {self.gap}")
        if self.ts_min > self.ts_max:
            raise ValueError(f"ts_min {self.ts_min} lies after ts_max {self.ts_max}")
        if not self.behaviors:
            raise ValueError("at least one behavior must be valid")

    @property
    def detection_keys(self) -> list[str]:
        """The key columns that bot detection sessionizes by."""
        return ["user_id", "behavior_type"] if self.per_behavior else ["user_id"]

    @property
    def duration_implies_events(self) -> bool:
        """Whether any session longer than ``max_duration`` has at least ``min_events`` events.

        If so, detection can skip event counts and deduplication, its most expensive step.
        """
        return (self.min_events - 2) * self.gap <= self.max_duration


DEFAULT_RULES = Rules()
