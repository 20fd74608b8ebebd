"""Training data preparation: splits, feature scaling and sliding windows with targets."""

from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, log1p, when

from wearline.functions import times
from wearline.functions.numbers import all_not_null
from wearline.models.cases import Cases, packing, store_blocks
from wearline.models.isolation import IsolationForest
from wearline.operators.asof import Lookup
from wearline.operators.events import attach_flags
from wearline.operators.labels import NEXT_ERROR, NEXT_MAINTENANCE, RUL
from wearline.operators.scaling import Scaler
from wearline.operators.segments import Segments
from wearline.operators.splits import (
    SPLIT,
    TRAIN,
    Periods,
    in_split,
    split_by_hash,
    split_by_fractions,
    split_by_trailing_months,
    split_by_dates,
    split_by_row_number,
)
from wearline.operators.windows import (
    FEATURES,
    WindowFunction,
    map_windows,
    sliding_windows,
)
from wearline.plans.features import exact_features
from wearline.schema import (
    ERRORS,
    FAILURES,
    KEY,
    MACHINE,
    MAINTENANCE,
    MODELS,
    SENSORS,
    TIME,
    EventLog,
)
from wearline.sources.fleet import Fleet, normalize_telemetry
from wearline.storage import materialize, resolve_output_folder

TARGET = "target"
RUL_STEPS = FAILURE_STEPS = 24
FORECAST_STEPS = 4

# Train until the end of August 2015, validate in September and October, and test in November and December.
CALENDAR_YEAR = Periods("2015-01-01", "2015-09-01", "2015-11-01", "2016-01-01")
WHOLE_HISTORY = Periods("2014-06-01", "2015-09-01", "2015-11-01", "2016-01-01")

# RUL window features, in order: machine attributes, two durations, sensors and event indicators.
_MACHINE_FEATURES = (MACHINE, "age", *MODELS)
TIME_TO_EVENT_COLUMNS = (NEXT_MAINTENANCE.hours, NEXT_ERROR.hours)
TIME_SINCE_EVENT_COLUMNS = ("hours_since_maint", "hours_since_error")
_WINDOW_SENSORS = ("rotate", "pressure", "vibration", "volt")
_INDICATORS = ("failure_indicator", "maint_indicator", "error_indicator")

# Consecutive windows overlap in all but one step. Zstandard compresses the repeated plain-encoded values as
# back-references, so disable dictionary encoding, whose bit-packed indices would hide the repetition.
_WINDOW_WRITE_OPTIONS = {
    "compression": "zstd",
    f"parquet.enable.dictionary#{FEATURES}.list.element.list.element": "false",
    "parquet.block.size": 16 << 20,
}


@dataclass(frozen=True, eq=False)
class Dataset:
    """Split, scaled readings with a `target` and sliding window settings. Windows never span machines or splits."""

    rows: DataFrame
    segments: Segments
    features: list[str]
    steps: int
    scaler: Scaler = field(default_factory=lambda: Scaler({}))
    usable: Column | None = None
    # Like the scaler, the forest that produces the anomaly flag was fitted on these rows and must be saved with
    # the model.
    forest: IsolationForest | None = None

    def only(self, *splits: str) -> "Dataset":
        """Filter the dataset to the given splits."""
        return replace(self, rows=self.rows.where(in_split(*splits)))

    def windows(self, *extra_cols: str) -> DataFrame:
        """Return machine, time, split, `features`, `target` and `extra_cols` for each window with a non-null target."""
        options = {"within": [SPLIT], "usable": self.usable}
        windows = sliding_windows(
            self.rows, self.segments, self.features, self.steps, **options
        )
        return windows.where(col(TARGET).isNotNull()).select(
            *KEY, SPLIT, FEATURES, TARGET, *extra_cols
        )

    def map(
        self, function: WindowFunction, output_cols: list[str], *extra_cols: str
    ) -> DataFrame:
        """Apply `function` to each window; return the rows of `windows` with `output_cols` instead of `features`."""
        options = {
            "keep": [*KEY, SPLIT, TARGET, *extra_cols],
            "within": [SPLIT],
            "usable": self.usable,
        }
        mapped_df = map_windows(
            self.rows,
            self.segments,
            self.features,
            self.steps,
            function,
            output_cols,
            **options,
        )
        return mapped_df.where(col(TARGET).isNotNull())

    def cases(self, function: WindowFunction, output_cols: list[str]) -> Cases:
        """Materialize the outputs and targets of `map` as training blocks, packed in the tasks that compute them."""
        columns = [*output_cols, TARGET]
        pack, schema = packing(columns)
        postprocess = (
            lambda batches: pack(batch.drop_null() for batch in batches),
            schema,
        )
        options = {
            "keep": [SPLIT, TARGET],
            "within": [SPLIT],
            "usable": self.usable,
            "then": postprocess,
        }
        blocks = map_windows(
            self.rows,
            self.segments,
            self.features,
            self.steps,
            function,
            output_cols,
            **options,
        )
        return Cases(store_blocks(blocks), columns)


def write_windows(windows: DataFrame, path: str) -> DataFrame:
    """Write windows to Parquet, partitioned by split, and read them back."""
    windows.write.options(**_WINDOW_WRITE_OPTIONS).partitionBy(SPLIT).parquet(path)
    return (
        windows.sparkSession.read.schema(windows.schema)
        .parquet(path)
        .select(*windows.columns)
    )


def build_log_rul_dataset(
    df: DataFrame,
    segments: Segments,
    feature_cols: list[str],
    scaled_cols: list[str],
    steps: int,
) -> Dataset:
    """Build a dataset with target ln(1 + RUL) from already split rows.

    `scaled_cols` are min-max scaled using the training split's ranges.
    """
    scaler = Scaler.min_max(df.where(in_split(TRAIN)), scaled_cols)
    # Scale after the shuffle because raw values compress much better than scaled ones.
    df = scaler.transform(segments.spread(df)).withColumn(TARGET, log1p(RUL.hours))
    return Dataset(df, segments, feature_cols, steps, scaler)


def build_rul_dataset(
    df: DataFrame,
    segments: Segments,
    duration_cols: tuple[str, str] = TIME_TO_EVENT_COLUMNS,
) -> Dataset:
    """Build the 24-step RUL dataset from a materialized feature table with splits assigned."""
    scaled_cols = [*duration_cols, *_WINDOW_SENSORS]
    return build_log_rul_dataset(
        df,
        segments,
        [*_MACHINE_FEATURES, *scaled_cols, *_INDICATORS],
        scaled_cols,
        RUL_STEPS,
    )


def prepare_rul_inputs(
    features: DataFrame, duration_cols: tuple[str, str] = TIME_TO_EVENT_COLUMNS
) -> DataFrame:
    """Select and materialize the columns needed by `build_rul_dataset`, which scans them several times."""
    return materialize(
        features.select(
            TIME,
            *_MACHINE_FEATURES,
            *duration_cols,
            *SENSORS,
            *_INDICATORS,
            RUL.hours,
            RUL.imputed,
        )
    )


def build_past_features(fleet: Fleet) -> DataFrame:
    """Build the feature table with `TIME_SINCE_EVENT_COLUMNS`.

    These hold the hours since the latest maintenance and error strictly before each reading, or null if none exists.
    """
    logs = dict(zip(TIME_SINCE_EVENT_COLUMNS, (MAINTENANCE, ERRORS), strict=True))
    lookups = {name: Lookup(fleet.log(log), strict=True) for name, log in logs.items()}
    df = exact_features(fleet, lookups)
    return df.withColumns({name: times.hours_between(name, TIME) for name in lookups})


def build_past_only_dataset(fleet: Fleet) -> Dataset:
    """Build the RUL dataset using hours since the last maintenance and error instead of hours until the next."""
    df = split_by_trailing_months(
        prepare_rul_inputs(build_past_features(fleet), TIME_SINCE_EVENT_COLUMNS)
    )
    return build_rul_dataset(df, fleet.segments(), TIME_SINCE_EVENT_COLUMNS)


def build_failure_dataset(
    fleet: Fleet, periods: Periods, *extra_logs: EventLog
) -> Dataset:
    """Build a dataset of 24-step standardised sensor windows whose target is the next reading's failure flag.

    The rows also include a flag for each of `extra_logs`.
    """
    scaler = _fit_standard_scaler(fleet, periods)
    segments = fleet.segments(FAILURES, *extra_logs)
    flagged_df = attach_flags(
        fleet.series(segments), fleet.logs(FAILURES, *extra_logs), segments
    )
    df = scaler.transform(split_by_dates(flagged_df, periods)).withColumnRenamed(
        FAILURES.flag, TARGET
    )
    return Dataset(df, segments, list(SENSORS), FAILURE_STEPS, scaler)


def build_forecast_dataset(fleet: Fleet) -> Dataset:
    """Build a dataset of four-step unscaled sensor windows whose target is the next reading's sensor values."""
    segments = fleet.segments()
    df = split_by_fractions(fleet.series(segments), fleet.telemetry)
    df = df.withColumn(TARGET, when(all_not_null(SENSORS), array(*SENSORS)))
    return Dataset(df, segments, list(SENSORS), FORECAST_STEPS)


def _fit_standard_scaler(fleet: Fleet, periods: Periods) -> Scaler:
    return Scaler.standard(
        split_by_dates(fleet.readings, periods).where(in_split(TRAIN)), SENSORS
    )


def split_random(
    spark: SparkSession, data_dir: str, test_share: float = 0.2
) -> DataFrame:
    """Split readings into train and test sets (80/20 by default) using a deterministic hash."""
    return split_by_hash(Fleet.open(spark, data_dir).readings.select(*KEY), test_share)


def split_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split readings, ordered by time and machine, into train, validation and test sets of exact sizes."""
    return split_by_row_number(Fleet.open(spark, data_dir).telemetry)


def standard_scale(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    periods: Periods = WHOLE_HISTORY,
) -> DataFrame:
    """Split readings by fixed dates and standardise the sensors using only training-period statistics.

    Saves the fitted means and standard deviations to `scaling.json`.
    """
    fleet = Fleet.open(spark, data_dir)
    scaler = _fit_standard_scaler(fleet, periods)
    scaler.save(spark, f"{resolve_output_folder(spark, output)}/scaling.json")
    return scaler.transform(split_by_dates(fleet.readings, periods)).select(
        *KEY, SPLIT, *SENSORS
    )


def minmax_scale(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split readings at six and two months before the latest timestamp and scale each sensor's training range to 0..1.

    Validation and test values are not clipped, so values outside 0..1 indicate readings outside the training range.
    Saves the fitted minima and maxima to `scaling.json`.
    """
    fleet = Fleet.open(spark, data_dir)
    # Duplicates affect neither the latest timestamp nor the min/max, so deduplicate only the result.
    df = split_by_trailing_months(normalize_telemetry(fleet.telemetry)).select(
        *KEY, SPLIT, *SENSORS
    )
    scaler = Scaler.min_max(df.where(in_split(TRAIN)), SENSORS)
    scaler.save(spark, f"{resolve_output_folder(spark, output)}/scaling.json")
    return scaler.transform(fleet.drop_copies(df, SPLIT))


def sequences_without_maintenance(
    spark: SparkSession, data_dir: str, periods: Periods = WHOLE_HISTORY
) -> DataFrame:
    """Build windows of 24 standardised readings with a failure target, excluding windows that contain maintenance."""
    dataset = build_failure_dataset(Fleet.open(spark, data_dir), periods, MAINTENANCE)
    return replace(dataset, usable=col(MAINTENANCE.flag) == 0).windows()


def forecast_sequences(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build four-step windows with the next reading as the target, split by position, and write them to `windows`."""
    windows = build_forecast_dataset(Fleet.open(spark, data_dir)).windows()
    return write_windows(windows, f"{resolve_output_folder(spark, output)}/windows")


def rul_training_set(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert the feature table into scaled windows of 24 readings by 15 features, with target ln(1 + RUL).

    The last two months form the test set and the preceding four the validation set. Two features leak future
    information; use `past_only_training_set` for models that run on live data. Writes `windows` and saves the fitted
    ranges to `scaling.json`.
    """
    fleet = Fleet.open(spark, data_dir)
    dataset = build_rul_dataset(
        split_by_trailing_months(prepare_rul_inputs(exact_features(fleet))),
        fleet.segments(),
    )
    return _write_dataset(dataset, resolve_output_folder(spark, output))


def past_only_training_set(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a training set like `rul_training_set`, using only features available at the time of each reading.

    `rul_imputed` flags windows with an imputed target so they can be excluded from training.
    """
    return _write_dataset(
        build_past_only_dataset(Fleet.open(spark, data_dir)),
        resolve_output_folder(spark, output),
        RUL.imputed,
    )


def _write_dataset(dataset: Dataset, output: str, *extra_cols: str) -> DataFrame:
    dataset.scaler.save(dataset.rows.sparkSession, f"{output}/scaling.json")
    return write_windows(dataset.windows(*extra_cols), f"{output}/windows")
