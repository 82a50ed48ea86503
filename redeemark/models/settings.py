"""Gradient boosting hyperparameters and presets."""

from __future__ import annotations

from dataclasses import dataclass

from redeemark.models.losses import LOSSES
from redeemark.schemas import MODEL_INPUTS


@dataclass(frozen=True)
class BoostSettings:
    """Training hyperparameters. The defaults match the production ranker.

    If ``patience`` is set, training stops early after that many rounds without a better validation AUC. Split finding
    uses ``value_bins`` bins per feature. The training AUC is estimated from a fine-grained histogram, with an error
    bound. It is exact with a validation set or ``exact_training_auc``, which costs a shuffle of all scores per round.
    """

    loss: str = "pairwise"
    rounds: int = 5000
    learning_rate: float = 0.01
    max_depth: int = 5
    row_share: float = 0.7
    input_share_per_tree: float = 0.7
    input_share_per_level: float = 0.7
    leaf_penalty: float = 10.0
    min_split_gain: float = 0.1
    min_child_weight: float = 1.1
    seed: int = 0
    patience: int | None = None
    value_bins: int = 255
    exact_training_auc: bool = False
    inputs: tuple[str, ...] = MODEL_INPUTS

    def __post_init__(self) -> None:
        if self.loss not in LOSSES:
            raise ValueError(
                f"Unknown loss {self.loss!r}; choose one of {', '.join(LOSSES)}."
            )
        if min(self.rounds, self.max_depth, self.learning_rate, self.leaf_penalty) <= 0:
            raise ValueError(
                "Rounds, depth, learning rate and leaf penalty must be positive."
            )
        if not 2 <= self.value_bins <= 255:
            raise ValueError("An input takes 2 to 255 bins.")
        if self.patience is not None and self.patience < 1:
            raise ValueError("Patience must be at least one round.")
        if not all(
            0 < fraction <= 1
            for fraction in (
                self.row_share,
                self.input_share_per_tree,
                self.input_share_per_level,
            )
        ):
            raise ValueError(
                "Shares of rows and inputs must lie above 0 and not above 1."
            )


RANKER = BoostSettings()
EARLY_STOPPING = BoostSettings(rounds=3000, patience=300)

# Presets with fewer rounds and a higher learning rate, for experiments and comparisons.
QUICK_RANKER = BoostSettings(rounds=20, learning_rate=0.1)
QUICK_EARLY_STOPPING = BoostSettings(rounds=30, learning_rate=0.1, patience=5)
QUICK_CLASSIFIER = BoostSettings(loss="logistic", rounds=20, learning_rate=0.1)
TRIAL_CLASSIFIER = BoostSettings(loss="logistic", rounds=10, learning_rate=0.1)
REFIT = BoostSettings(rounds=10, learning_rate=0.1)
