"""Domain-free DataFrame operators."""

from rollbook.operators.dedup import keep_first, keep_first_by_priority, keep_latest_per
from rollbook.operators.ranking import add_rank_pair, add_rank_pairs
from rollbook.operators.rollup import daily_attendance, median_collapse
from rollbook.operators.graph import connected_components
from rollbook.operators.quality import (
    KeyViolation,
    duplicate_report,
    key_violations,
    profile_batch,
    reject_counts,
    require_valid_keys,
    rule_violations,
)

__all__ = [
    "keep_first",
    "keep_first_by_priority",
    "keep_latest_per",
    "add_rank_pair",
    "add_rank_pairs",
    "daily_attendance",
    "median_collapse",
    "connected_components",
    "KeyViolation",
    "duplicate_report",
    "key_violations",
    "profile_batch",
    "reject_counts",
    "require_valid_keys",
    "rule_violations",
]
