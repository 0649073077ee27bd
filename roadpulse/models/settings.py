"""Gradient boosting hyperparameters."""

from __future__ import annotations

from dataclasses import dataclass

from roadpulse.functions.draws import DEFAULT_SEED

# These limits bound the size of the histogram that each task returns.
MAX_DEPTH = 10
MAX_BINS = 4_096


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for squared-error boosting with regularized leaves (Friedman 2001; Chen and Guestrin 2016).

    For a node of H rows whose residuals sum to G, let T = sign(G) * max(|G| - l1, 0). The node score is
    T^2 / (H + l2), the split gain is the children's scores minus the parent's, and the leaf value is
    ``learning_rate`` * T / (H + l2). Each tree samples ``row_share`` of the rows and ``feature_share`` of the
    features.

    Candidate thresholds are the edges between a feature's ``max_bins`` quantile bins.
    """

    trees: int = 100
    learning_rate: float = 0.3
    max_depth: int = 6
    row_share: float = 1.0
    feature_share: float = 1.0
    l1: float = 0.0
    l2: float = 1.0
    seed: int = DEFAULT_SEED
    max_bins: int = 255

    def __post_init__(self) -> None:
        checks = {
            "trees must be at least 1": self.trees >= 1,
            f"max_depth must lie in 1..{MAX_DEPTH}": 1 <= self.max_depth <= MAX_DEPTH,
            "learning_rate must lie in (0, 1]": 0 < self.learning_rate <= 1,
            "row_share must lie in (0, 1]": 0 < self.row_share <= 1,
            "feature_share must lie in (0, 1]": 0 < self.feature_share <= 1,
            "l1 and l2 cannot be negative": self.l1 >= 0 and self.l2 >= 0,
            f"max_bins must lie in 2..{MAX_BINS}": 2 <= self.max_bins <= MAX_BINS,
        }
        errors = [message for message, is_valid in checks.items() if not is_valid]
        if errors:
            raise ValueError("; ".join(errors))
