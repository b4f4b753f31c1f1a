"""A next-day baseline with a 60-day lookback per series, evaluated by walk-forward validation."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpanel.config import HISTORY_DAYS, PANEL_KEY, SERIES_KEY, TARGET
from fleetpanel.functions.numeric import fill_null_with_zero
from fleetpanel.models import ridge
from fleetpanel.operators.features import STORE_COLUMNS
from fleetpanel.operators.folds import time_folds
from fleetpanel.operators.moments import (
    as_vector,
    compress_matrix,
    decompressed,
    sum_over_batches,
)
from fleetpanel.operators.partitioning import LookupTable, repartition_by
from fleetpanel.operators.sequences import collect_series_arrays, with_filled_target
from fleetpanel.operators.training import earns
from fleetpanel.period import Period
from fleetpanel.sources.schemas import require_columns
from fleetpanel.sources.scratch import materialize

# Exclude the regional mean revenue: it covers the whole period, so it would leak future data.
SEQUENCE_INPUTS = [
    name
    for name in STORE_COLUMNS
    if name not in (*PANEL_KEY, "region_vehicle_mean_rev")
]

# Window lengths, in days, of each input's trailing means.
_SPANS = (1, 7, HISTORY_DAYS)

# Bounds log predictions to avoid overflow or underflow when converting them back to won.
_MAX_LOG_VALUE = 50.0

_PREDICTION_SCHEMA = "spot_id bigint, vehicle_type string, day int, fold int, y_true double, y_hat double"


def _as_matrices(packed: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """Encode each series as a compressed ``matrix`` of its target, then its signed-log inputs."""
    keys = packed.select(*SERIES_KEY, "first_day")
    key_names = keys.columns

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns, matrices = [batch[name] for name in ("y_filled", *inputs)], []
            for row in range(len(batch)):
                y, *raw = (as_vector(column[row].values) for column in columns)
                matrices.append(
                    compress_matrix(
                        np.vstack([y, np.sign(raw) * np.log1p(np.abs(raw))]).T
                    )
                )
            yield batch.select(key_names).append_column(
                "matrix", pa.array(matrices, pa.binary())
            )

    return packed.mapInArrow(encode_batches, f"{keys.schema.toDDL()}, matrix binary")


def _iter_samples(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Yield the batch row index, sample days, regressors and targets of each packed series.

    The regressors are the 60 lagged log targets, each input's trailing means, and the weekday
    on which the window ends. Windows are views of the series, so they are never shuffled.
    """
    for row, first_day in enumerate(as_vector(batch["first_day"].cast(pa.int32()))):
        matrix = decompressed(batch["matrix"][row])
        y, inputs = matrix[:, 0], matrix[:, 1:]
        if len(y) <= HISTORY_DAYS:
            continue
        target_idx = np.arange(HISTORY_DAYS, len(y))
        prefix_sums = np.vstack([np.zeros(inputs.shape[1]), inputs.cumsum(axis=0)])
        regressors = [
            sliding_window_view(np.log(y[:-1]), HISTORY_DAYS),
            *(
                (prefix_sums[target_idx] - prefix_sums[target_idx - span]) / span
                for span in _SPANS
            ),
            np.eye(7)[(first_day + target_idx - 1) % 7],
        ]
        yield row, first_day + target_idx, np.hstack(regressors), y[target_idx]


def cross_validate(
    store: DataFrame, inputs: Sequence[str] = SEQUENCE_INPUTS, n_folds: int = 5
) -> DataFrame:
    """Forecast ``y_filled`` for each validation block with a ridge model fitted on all prior days.

    The penalty is tuned on the last training block. All folds are computed in a single pass.
    """
    require_columns(store.columns, [*PANEL_KEY, TARGET, *inputs], "The store")
    inputs, period = list(inputs), Period.covering(store)
    folds = time_folds(period, n_folds)
    block_starts = np.array(
        [fold.validation.start for fold in folds], "datetime64[D]"
    ).astype(int)
    earning_series = LookupTable.of(
        materialize(store.where(earns()).select(*SERIES_KEY).distinct()), SERIES_KEY
    )
    days = repartition_by(
        earning_series.join_to(store, "semi"),
        SERIES_KEY,
        earning_series.n_rows * period.n_days,
    )
    filled = with_filled_target(days)
    imputed = filled.withColumns({name: fill_null_with_zero(name) for name in inputs})
    packed = materialize(
        _as_matrices(collect_series_arrays(imputed, ["y_filled", *inputs]), inputs)
    )
    gram_size = HISTORY_DAYS + len(_SPANS) * len(inputs) + 7 + 2
    shape = (len(folds) + 1, gram_size, gram_size)

    def compute_gram_matrices(batch: pa.RecordBatch) -> np.ndarray:
        total = np.zeros(shape)
        for _, day, x, y in _iter_samples(batch):
            block = np.searchsorted(block_starts, day, side="right")
            for b in np.unique(block):
                total[b] += ridge.gram_matrix(x[block == b], np.log(y[block == b]))
        return total

    block_grams = sum_over_batches(packed, compute_gram_matrices, shape)
    weights = np.full((len(folds) + 1, gram_size - 1), np.nan)
    for fold_id in range(1, len(folds) + 1):
        fitted = ridge.select_and_fit(
            block_grams[: fold_id - 1].sum(axis=0), block_grams[fold_id - 1]
        )
        if fitted is not None:
            weights[fold_id] = fitted

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, day, x, y in _iter_samples(batch):
                fold = np.searchsorted(block_starts, day, side="right")
                log_y = weights[fold, 0] + np.einsum("ij,ij->i", x, weights[fold, 1:])
                y_hat = np.exp(log_y.clip(-_MAX_LOG_VALUE, _MAX_LOG_VALUE))
                columns = {
                    name: pa.repeat(batch[name][row], len(day)) for name in SERIES_KEY
                }
                columns |= {"day": day.astype(np.int32), "fold": fold.astype(np.int32)}
                columns |= {"y_true": y, "y_hat": pa.array(y_hat, from_pandas=True)}
                yield pa.record_batch(columns).filter(fold > 0)

    return packed.mapInArrow(predict_batches, _PREDICTION_SCHEMA).select(
        F.date_from_unix_date("day").alias("date"),
        *SERIES_KEY,
        "fold",
        "y_true",
        "y_hat",
    )
