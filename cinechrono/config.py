"""Parameters shared by the feature jobs."""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class FeatureConfig:
    """Knobs of the feature build.

    min_word_freq: a cleaned word becomes a feature when it occurs strictly more
        often than this over all rated tag events.
    min_high_rating: a view is labelled 1 when its rating is at least this.
    relevance_fill: stand-in relevance for tag events without a genome score.
    bucket_seconds: width of the time slices that split one user's or one
        movie's history into independent sort tasks (see ``operators.scan``).
    ordinal_bucket: number of consecutive views per slice when a history is
        already numbered.
    cells_per_slice: most (event, feature) cells of a dense profile that one
        task adds up together; more features make shorter slices.
    max_literal_catalogue: largest vocabulary that filters tag events inside
        their scan; a larger one is joined to them, with equal results.
    """

    min_word_freq: int = 2000
    min_high_rating: float = 4.0
    relevance_fill: float = 0.01
    bucket_seconds: int = 86_400
    ordinal_bucket: int = 50_000
    cells_per_slice: int = 5_000_000
    max_literal_catalogue: int = 2_000

    def events_per_slice(self, features: int) -> int:
        return max(1, min(self.ordinal_bucket, self.cells_per_slice // max(1, features)))

    def with_threshold(self, min_word_freq: int) -> "FeatureConfig":
        return replace(self, min_word_freq=min_word_freq)
