"""Thresholds and limits used by the rules. Defaults reproduce the documented behaviour."""

from __future__ import annotations

from dataclasses import dataclass

# Name fragments that mark a prediction target (matched as substrings of the normalised name).
TARGET_KEYWORDS = (
    "target", "label", "class", "churn", "fraud", "default",
    "survived", "clicked", "converted", "purchased",
)

# Whole name tokens that mark an identifier column.
ID_TOKENS = ("id", "uuid", "guid", "key", "code", "number", "no")

# Name fragments that hint at a date or time column.
DATE_NAME_HINTS = ("date", "time", "created", "updated")

# Accepted date-text layouts, as Spark datetime patterns.
DATE_FORMATS = (
    "yyyy-M-d",
    "yyyy/M/d",
    "yyyy-M-d H:m:s",
    "yyyy-M-d'T'H:m:s",
    "d.M.yyyy",
    "M/d/yyyy",
)


@dataclass(frozen=True)
class Settings:
    sample_size: int = 100            # leading non-null values used by type tests
    example_count: int = 3            # distinct example values shown per column
    target_min_classes: int = 2
    target_max_classes: int = 20
    id_min_rows: int = 30
    id_min_unique_rate: float = 0.9
    id_min_unique: int = 20
    date_hint_rate: float = 0.6
    date_parse_rate: float = 0.8
    small_table_rows: int = 30
    small_table_min_classes: int = 2
    small_table_max_classes: int = 5
    low_card_max_unique: int = 10
    low_card_max_rate: float = 0.2
    text_min_mean_length: float = 40.0
    text_min_rows: int = 30
    text_min_unique_rate: float = 0.5
    text_min_unique: int = 20
    duplicate_high_rate: float = 0.1
    missing_high_rate: float = 0.3
    missing_medium_rate: float = 0.1
    high_card_min_unique: int = 20
    high_card_min_rate: float = 0.5
    outlier_min_values: int = 8
    outlier_iqr_factor: float = 1.5
    outlier_high_rate: float = 0.05
    imbalance_fire_share: float = 0.35
    imbalance_high_share: float = 0.2
    top_share_high: float = 0.8
    top_share_medium: float = 0.65
    max_recommendations: int = 15
    histogram_max_bins: int = 30
    category_top_n: int = 15
    chunk_budget: int = 900
    hits_per_question: int = 4
    snippet_limit: int = 380
    sql_max_rows: int = 500
    sample_table_rows: int = 100


DEFAULT = Settings()
