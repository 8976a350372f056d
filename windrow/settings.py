"""Library configuration settings and their defaults."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from typing import Any

LOOKUP_MODES = ("token", "position")


def _require_positive(settings: object, *names: str) -> None:
    for name in names:
        value = getattr(settings, name)
        if value is not None and not value > 0:
            raise ValueError(f"{name} must be above 0, not {value}")


@dataclass(frozen=True)
class WindowSettings:
    """Sliding window and positional encoding settings.

    Attributes:
        size: Tokens per window.
        encoding_base: Base of the sinusoid wavelengths.
        exponent_scale: Multiplier for the wavelength exponent; 1 matches Vaswani et al. (2017).
        predict_next: Label a window with the next token instead of its own last token.
    """

    size: int = 10
    encoding_base: float = 10000.0
    exponent_scale: float = 2.0
    predict_next: bool = False

    def __post_init__(self) -> None:
        _require_positive(self, "size", "encoding_base", "exponent_scale")

    @property
    def reach(self) -> int:
        """Number of tokens spanned by one example, including its label."""
        return self.size + 1 if self.predict_next else self.size


@dataclass(frozen=True)
class SplitSettings:
    """Train/validation split settings.

    Attributes:
        validation_share: Probability of assignment to the validation set.
        by_sequence: Split by sequence, so that overlapping windows stay in the same set.
        seed: Random seed for the split.
    """

    validation_share: float = 0.1
    by_sequence: bool = False
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 <= self.validation_share < 1:
            raise ValueError(
                f"validation_share must be in [0, 1), not {self.validation_share}"
            )


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for the network and for training with parameter averaging.

    Attributes:
        hidden: Number of hidden units in a new network.
        learning_rate: Adam learning rate.
        center: Subtract the training mean from the features to avoid dead hidden units.
        epochs: Passes over the training examples.
        batch_size: Examples per optimizer step on each worker.
        averaging_frequency: Optimizer steps per worker between averaging rounds.
        workers: Number of model replicas trained in parallel and averaged. Defaults to the
            session's ``spark.windrow.workers``, or one per core if unset. More workers mean fewer
            optimizer steps per epoch, so set this explicitly to reproduce a model on any cluster.
        single_precision: Compute batch gradients in float32, which halves their cost. Weights,
            optimizer moments and reported losses always use float64.
        seed: Random seed for weight initialization and example order.
    """

    hidden: int = 64
    learning_rate: float = 0.01
    center: bool = False
    epochs: int = 5
    batch_size: int = 1024
    averaging_frequency: int = 5
    workers: int | None = None
    single_precision: bool = True
    seed: int = 42

    def __post_init__(self) -> None:
        _require_positive(self, "hidden", "learning_rate", "epochs")
        _require_positive(self, "batch_size", "averaging_frequency", "workers")

    @property
    def block_size(self) -> int:
        """Number of examples each worker processes per averaging round."""
        return self.batch_size * self.averaging_frequency


@dataclass(frozen=True)
class JobSettings:
    """Settings for jobs that read an input directory and write to an output directory.

    Attributes:
        lookup: "token" looks up embeddings by token id. "position" assigns the embedding with
            id p to the token at corpus position p.
        strict: Fail on a malformed line instead of quarantining it.
    """

    lookup: str = "token"
    strict: bool = False
    window: WindowSettings = WindowSettings()
    split: SplitSettings = SplitSettings()
    training: TrainingSettings = TrainingSettings()

    def __post_init__(self) -> None:
        if self.lookup not in LOOKUP_MODES:
            raise ValueError(
                f"lookup must be one of {LOOKUP_MODES}, not {self.lookup!r}"
            )

    @property
    def recipe(self) -> dict[str, Any]:
        """The settings a trained model depends on, in the format accepted by `from_mapping`.

        Its features depend on the lookup and window settings, and its optimizer state on ``center``.
        """
        training = {"center": self.training.center}
        return {
            "lookup": self.lookup,
            "window": asdict(self.window),
            "training": training,
        }

    @classmethod
    def from_mapping(cls, *configs: Mapping[str, Any]) -> JobSettings:
        """Build settings from nested mappings, such as parsed TOML; later ones take precedence."""
        sections = {
            "window": WindowSettings,
            "split": SplitSettings,
            "training": TrainingSettings,
        }
        values = {name: value for config in configs for name, value in config.items()}
        for name, section_cls in sections.items():
            overrides = (
                item for config in configs for item in config.get(name, {}).items()
            )
            values[name] = section_cls(**dict(overrides))
        return cls(**values)
