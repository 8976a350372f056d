"""Per-round training loss curves."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from windrow.operators.examples import Examples
from windrow.runtime.arrow import create_local_dataframe
from windrow.settings import SplitSettings, TrainingSettings
from windrow.training.epochs import Trial, fit_epoch
from windrow.training.regressor import training_set

CURVE_SCHEMA = (
    "centered boolean, epoch int, round_no int, batch_loss double, baseline_loss double"
)


def compute_batch_loss_curve(
    examples: Examples,
    settings: TrainingSettings = TrainingSettings(),
    split_settings: SplitSettings = SplitSettings(),
) -> DataFrame:
    """Compute the workers' mean batch loss per averaging round, with and without centering.

    Epoch metrics hide early training behavior. This curve shows whether the first steps overshoot,
    and whether the loss then plateaus at ``baseline_loss`` or keeps decreasing. Both trials share
    their Spark jobs, and batch losses are computed with the gradients, so no extra pass is needed.
    """
    rows = []
    with training_set(examples, split_settings, settings) as dataset:
        trials = [
            Trial.begin(dataset, replace(settings, center=center))
            for center in (False, True)
        ]
        for epoch in range(1, settings.epochs + 1):
            trials = fit_epoch(dataset, trials, epoch)
            rows.extend(
                {
                    "centered": trial.center is not None,
                    "epoch": epoch,
                    "round_no": round_no,
                    "batch_loss": loss,
                    "baseline_loss": dataset.folds[trial.fold].baseline_loss,
                }
                for trial in trials
                for round_no, loss in enumerate(trial.batch_losses, start=1)
            )
    return create_local_dataframe(dataset.spark, rows, CURVE_SCHEMA)
