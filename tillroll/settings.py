"""Configurable business rules and their defaults."""

from dataclasses import dataclass
from decimal import Decimal

# Known typos in product names and their corrections, applied in this order.
SPELLING_FIXES = (
    ("x40cm", "X40CM"),
    ("x45cm", "X45CM"),
    ("x30CM", "X30CM"),
    ("x30cm", "X30CM"),
    ("TRADITIONAl", "TRADITIONAL"),
    ("No", "NO"),
)

# Issue categories and the keywords that identify them in a staff note, in priority order: the first match wins.
ISSUE_KEYWORDS = (
    ("Mix up", ("wrongly", "mix up")),
    ("Missing from order", ("lost", "missing")),
    ("Wrong Entry", ("entry", "error")),
    ("Online (?)", ("dotcom", "ebay", "amazon")),
    ("Wrong Item", ("credit", "incorrect", "wrong")),
    (
        "Damaged",
        (
            "damage",
            "dirty",
            "throw",
            "wet",
            "discolour",
            "faulty",
            "mouldy",
            "unsale",
            "crush",
            "crack",
            "broke",
            "damges",
            "rust",
        ),
    ),
)

# Default product-specific corrections, as description_rules rows. Used when a run supplies no rules table.
BUILT_IN_DESCRIPTION_RULES = (
    (1, "exclude", None, "S/16 VINTAGE IVORY CUTLERY"),
    (2, "exclude", "35598C", "found"),
    (3, "override", "84968B", "SET OF 16 VINTAGE IVORY CUTLERY"),
)


@dataclass(frozen=True)
class TextRules:
    """Rules for correcting descriptions and classifying staff notes."""

    spelling_fixes: tuple[tuple[str, str], ...] = SPELLING_FIXES
    placeholder: str = "check"
    issue_keywords: tuple[tuple[str, tuple[str, ...]], ...] = ISSUE_KEYWORDS
    fallback_category: str = "Unclassified"


@dataclass(frozen=True)
class ScoreScale:
    """Three inclusive thresholds that split a metric into four bins, and its expected range ``(floor, ceiling]``."""

    limits: tuple[int | Decimal, ...]
    ceiling: int
    floor: int = -1

    def __post_init__(self) -> None:
        if len(self.limits) != 3 or list(self.limits) != sorted(self.limits):
            raise ValueError(f"a scale needs three ascending limits, not {self.limits}")


@dataclass(frozen=True)
class ScoreRules:
    """Scales for RFM customer scoring.

    An out-of-range metric is clamped to the nearest score, unless ``strict`` is set, in which case scoring fails.
    """

    days: ScoreScale = ScoreScale((30, 90, 360), ceiling=800)
    orders: ScoreScale = ScoreScale((3, 8, 35), ceiling=300)
    spend: ScoreScale = ScoreScale((1_000, 10_000, 100_000), ceiling=1_000_000)
    strict: bool = False

    @property
    def scales(self) -> dict[str, ScoreScale]:
        """The scale for each metric, keyed by column name."""
        return {
            "days_since_last_purchase": self.days,
            "number_of_orders": self.orders,
            "total_spent": self.spend,
        }


TEXT_RULES = TextRules()
SCORE_RULES = ScoreRules()
