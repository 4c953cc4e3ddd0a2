"""Build or load a run date's feature matrix and the datasets derived from it."""

import datetime as dt
from collections.abc import Sequence
from dataclasses import asdict, replace
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame

from marketframe import columns
from marketframe.operators.bars import (
    append_snapshot,
    merge_duplicate_bars,
    mask_high_low,
)
from marketframe.operators.calendar import (
    merge_and_pack,
    merge_skewed_tickers,
    pack_histories,
)
from marketframe.operators.datasets import (
    check_model_columns,
    drop_incomplete_dates,
    select_complete_rows,
    filter_eligible,
    model_dataset,
    select_model_columns,
    slice_dates,
)
from marketframe.operators.features import feature_matrix
from marketframe.operators.joins import shuffle_partition_count
from marketframe.operators.technicals import sliding_statistics, unpack_sessions
from marketframe.operators.tickers import add_ticker, ticker_fingerprint
from marketframe.plans.loading import InputLoader
from marketframe.plans.run import Run
from marketframe.scratch import materialize, estimate_partition_count
from marketframe.sources.snapshots import Snapshot, load_or_build


class Matrix:
    """The feature matrix for a run date or, in training mode, for the pinned training date.

    Pass the source's `find_skewed_tickers` result as `crowded` to avoid one shuffle of the bars.
    """

    def __init__(
        self,
        run: Run,
        training: bool = False,
        as_known_then: bool = False,
        crowded: DataFrame | None = None,
    ) -> None:
        self.run = (
            run.with_settings(run_date=run.settings.training_date) if training else run
        )
        self.training = training
        self.crowded = crowded
        self.inputs = InputLoader(
            self.run, self.run.settings.run_date if as_known_then else None
        )

    def for_training(self) -> "Matrix":
        """Return the training matrix, which is `self` if the run date is the training date."""
        settings = self.run.settings
        return (
            self
            if settings.run_date == settings.training_date
            else Matrix(self.run, True)
        )

    @cached_property
    def saved(self) -> DataFrame:
        """The persisted matrix, built from the raw snapshots and saved if it does not exist."""

        def build() -> DataFrame:
            snapshot_loaders = self.inputs.saved_history, self.inputs.saved_opens
            bars = append_snapshot(*self.run.in_parallel(snapshot_loaders))
            return self.build_from_packed(merge_and_pack(bars))

        dataset_name = "training_matrix" if self.training else "inference_matrix"
        trailing_cols = columns.trailing_names_by_horizon(self.run.config)
        return load_or_build(
            replace(self.snapshot(dataset_name), bundles=trailing_cols), build
        )

    @cached_property
    def unsaved(self) -> DataFrame:
        """The matrix as a lazy plan over the source, so that Spark can prune unused columns."""
        return self.build_from(
            *map(self.run.checked, (self.inputs.history(), self.inputs.opens()))
        )

    @property
    def rows(self) -> DataFrame:
        """The persisted matrix if an `output_dir` is set to share it in, else the lazy plan."""
        return self.unsaved if self.run.settings.output_dir is None else self.saved

    def build_from(self, history: DataFrame, opens: DataFrame) -> DataFrame:
        """Build the matrix plan for the run's universe from the given typed bars and quotes."""
        bars = append_snapshot(history, opens)
        if self.crowded is None:
            return self.build_from_packed(pack_histories(merge_duplicate_bars(bars)))
        return self.build_from_packed(_pack_in_one_shuffle(bars, self.crowded))

    def build_from_packed(self, histories: DataFrame) -> DataFrame:
        """Build the matrix plan from bars and quotes that are already deduplicated and packed."""
        config = self.run.config
        universe = self.run.universe
        sessions = unpack_sessions(
            histories, config, add_ticker(universe, config.index_ticker)
        )
        return feature_matrix(sliding_statistics(sessions, config), universe, config)

    def dataset(
        self,
        features: Sequence[str] | None = None,
        labels: Sequence[str] = (columns.DEFAULT_LABEL,),
        save: bool = False,
        dates: tuple[dt.date, dt.date] | None = None,
    ) -> DataFrame:
        """Build the training or inference dataset, defaulting to all features known at the open."""
        settings = self.run.settings
        features = (
            columns.columns_known_at_open(self.run.config)
            if features is None
            else features
        )
        check_model_columns(
            features, labels, columns.feature_matrix_columns(self.run.config)
        )
        dates = dates or settings.dataset_range
        if save or settings.output_dir is not None:
            return model_dataset(self.saved, features, labels, *dates, self.training)
        eligible_df = filter_eligible(
            select_model_columns(self.unsaved, features, labels), labels[0]
        )
        return slice_dates(
            (
                drop_incomplete_dates(materialize(eligible_df))
                if self.training
                else eligible_df
            ),
            *dates
        )

    def examples(self, features: Sequence[str], labels: Sequence[str]) -> DataFrame:
        """Return the rows in the date range with no missing values in the given columns."""
        check_model_columns(
            features, labels, columns.feature_matrix_columns(self.run.config)
        )
        return select_complete_rows(self.in_range, features, labels)

    @property
    def in_range(self) -> DataFrame:
        """The rows within the dataset date range."""
        return slice_dates(self.rows, *self.run.settings.dataset_range)

    def snapshot(self, dataset: str, **parameters: object) -> Snapshot:
        """Return the snapshot for a result keyed by this matrix and any additional parameters."""
        return self.run.snapshot(dataset, matrix=self._parameters, **parameters)

    def dataset_snapshot(self, dataset: str, **parameters: object) -> Snapshot:
        """Like `snapshot`, but also keyed by the dataset date range."""
        return self.snapshot(
            dataset, dates=self.run.settings.dataset_range, **parameters
        )

    @cached_property
    def _parameters(self) -> dict[str, object]:
        universe_fingerprint = ticker_fingerprint(self.run.spark, self.run.universe)
        return (
            self.inputs.parameters
            | asdict(self.run.config)
            | {"universe": universe_fingerprint}
        )


def _pack_in_one_shuffle(bars: DataFrame, crowded: DataFrame) -> DataFrame:
    """Pack the histories, pre-aggregating only the skewed tickers in `crowded` before the shuffle."""
    # No feature uses high or low, but Spark cannot prune these columns through the checkpoint.
    preaggregated_df = merge_skewed_tickers(
        mask_high_low(bars), crowded, merge_duplicate_bars
    )
    # Each task holds both the partial and final aggregation hash tables, so halve its input.
    input_files = map(unquote, bars.inputFiles())
    n_partitions = max(
        shuffle_partition_count(bars),
        2 * estimate_partition_count(bars.sparkSession, input_files),
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        # Spark collapses this repartition into the shuffle that packs the bars.
        return merge_duplicate_bars(df.repartition(n_partitions, "ticker"))

    return pack_histories(preaggregated_df, deduplicate)
