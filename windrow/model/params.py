"""Model parameter tables: one row per tensor row, with the weights and the optimizer state.

The columns are ``tensor``, ``row_idx``, ``vals``, ``adam_m``, ``adam_v`` and ``adam_step``. A
table with multiple models also has ``model_id``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bool_and,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    struct,
    transform,
    when,
)

from windrow.functions.vectors import component_sum, is_finite, array_length
from windrow.model.network import LayerSizes, ModelState, ModelError
from windrow.runtime.arrow import to_matrix, to_vectors
from windrow.runtime.broadcast import get_max_broadcast_rows

TENSORS = ("W1", "b1", "W2", "b2")
STATE_COLUMNS = ("vals", "adam_m", "adam_v")
LAYER_COLUMNS = ("inputs", "hidden", "outputs")


def model_to_params(model: ModelState) -> pa.Table:
    """Serialize a model to a parameter table."""
    tables = []
    for name, *matrices in zip(TENSORS, *map(model.layers.tensors, model.state)):
        n_rows = len(matrices[0])
        columns = {
            "tensor": [name] * n_rows,
            "row_idx": np.arange(n_rows, dtype=np.int32),
            **dict(zip(STATE_COLUMNS, map(to_vectors, matrices))),
            "adam_step": np.full(n_rows, model.adam_step),
        }
        tables.append(pa.table(columns))
    return pa.concat_tables(tables)


def model_from_params(params: pa.Table) -> ModelState:
    """Deserialize a model from a parameter table whose rows may be in any order.

    Raises `ModelError` if the model is incomplete or has non-finite values.
    """
    rows = {
        name: params.filter(pc.field("tensor") == name).sort_by("row_idx")
        for name in TENSORS
    }
    missing = [name for name, tensor_rows in rows.items() if tensor_rows.num_rows == 0]
    if missing:
        raise ModelError(f"the model lacks {', '.join(missing)}")
    n_outputs = len(rows["b2"]["vals"][0].as_py() or ())
    layers = LayerSizes(rows["W1"].num_rows, rows["W2"].num_rows, n_outputs)
    state = np.hstack(
        [_extract_tensor_state(name, rows[name], layers) for name in TENSORS]
    )
    if not np.isfinite(state).all() or (state[2] < 0).any():
        raise ModelError(
            "the model holds a null or non-finite value, or a negative second moment"
        )
    steps = pc.unique(params["adam_step"]).to_pylist()
    if len(steps) != 1 or steps[0] is None:
        raise ModelError(f"the model needs one adam_step, not {steps}")
    return ModelState(layers, state, steps[0])


def _extract_tensor_state(name: str, rows: pa.Table, layers: LayerSizes) -> np.ndarray:
    n_rows, n_columns = layers.shapes[name]
    widths = {
        w
        for column in STATE_COLUMNS
        for w in pc.list_value_length(rows[column]).to_pylist()
    }
    if rows["row_idx"].to_pylist() != list(range(n_rows)) or widths != {n_columns}:
        raise ModelError(
            f"tensor {name} is not a complete matrix of {n_rows} by {n_columns}"
        )
    return np.stack(
        [to_matrix(rows[column], n_columns).ravel() for column in STATE_COLUMNS]
    )


def get_latest_model(params: DataFrame) -> tuple[int, ModelState]:
    """Return the highest ``model_id`` in a parameter table and the corresponding model."""
    rows = params.filter(
        col("model_id") == params.agg(F.max("model_id")).scalar()
    ).toArrow()
    if rows.num_rows == 0:
        raise ModelError("the table holds no model")
    return rows["model_id"][0].as_py(), model_from_params(rows)


def iter_model_groups(params: DataFrame) -> Iterator[dict[int, ModelState]]:
    """Yield all models in a table, keyed by id, in groups that each fit the broadcast budget."""
    sizes = dict(params.groupBy("model_id").agg(F.sum(array_length("vals"))).collect())
    if not sizes:
        raise ModelError("the table holds no model")
    group_size = get_max_broadcast_rows(
        params.sparkSession, 1 + len(STATE_COLUMNS) * max(sizes.values())
    )
    model_ids = sorted(sizes)
    for start in range(0, len(model_ids), group_size):
        group = model_ids[start : start + group_size]
        rows = params.filter(col("model_id").isin(group)).toArrow()
        yield {
            model_id: model_from_params(rows.filter(pc.field("model_id") == model_id))
            for model_id in group
        }


def with_layer_sizes(params: DataFrame) -> DataFrame:
    """Add `LAYER_COLUMNS` to every row. The result is partitioned by ``model_id``."""
    tensor = col("tensor")
    sizes = (
        count_if(tensor == "W1"),
        F.max(when(tensor == "b1", array_length("vals"))),
        F.max(when(tensor == "b2", array_length("vals"))),
    )
    size_cols = (
        size.over(Window.partitionBy("model_id")).cast("int") for size in sizes
    )
    return params.withColumns(dict(zip(LAYER_COLUMNS, size_cols)))


def validate_models(params_with_sizes: DataFrame) -> None:
    """Validate a parameter table that includes the layer size columns.

    Raises `ModelError` if the table is empty or `model_from_params` would reject any model in it.
    """
    tensor = col("tensor")
    height = when(tensor == "W1", col("inputs")).when(tensor == "W2", col("hidden"))
    width = when(tensor.isin("W1", "b1"), col("hidden")).otherwise(col("outputs"))
    is_valid_row = tensor.isin(*TENSORS) & col("row_idx").between(
        0, height.otherwise(1) - 1
    )
    is_valid_row &= (array_min("adam_v") >= 0) & col("adam_step").isNotNull()
    for column in STATE_COLUMNS:
        is_valid_row &= (array_length(column) == width) & is_finite(column)
    expected_rows = F.max(col("inputs") + col("hidden") + 2)
    is_complete = (
        bool_and(is_valid_row.eqNullSafe(True))
        & (count("*") == expected_rows)
        & (count_distinct("tensor", "row_idx") == expected_rows)
        & (F.size(collect_set(struct("adam_step", *LAYER_COLUMNS))) == 1)
    )
    status_df = params_with_sizes.groupBy("model_id").agg(
        is_complete.eqNullSafe(True).alias("complete")
    )
    first_status = status_df.orderBy("complete", "model_id").first()
    if first_status is None:
        raise ModelError("the table holds no model")
    if not first_status.complete:
        raise ModelError(f"model {first_status.model_id} is incomplete or not finite")


def compute_tensor_checksums(params: DataFrame) -> DataFrame:
    """Compute the shape and checksums per model and tensor.

    A checksum is the sum of each value multiplied by its 1-based position in the tensor.
    """
    row_offset = col("row_idx") * array_length("vals")

    def checksum(column: str) -> Column:
        return F.sum(
            component_sum(
                transform(column, lambda value, i: value * (row_offset + i + 1))
            )
        )

    return params.groupBy("model_id", "tensor").agg(
        count("*").cast("int").alias("n_rows"),
        F.max(array_length("vals")).alias("n_cols"),
        F.max("adam_step").alias("adam_step"),
        checksum("vals").alias("vals_check"),
        checksum("adam_m").alias("m_check"),
        checksum("adam_v").alias("v_check"),
    )
