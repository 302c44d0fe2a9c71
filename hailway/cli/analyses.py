"""Analysis commands: data quality tests, reports, models and queries."""

from argparse import Namespace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from hailway import tables
from hailway.cli.arguments import LAKE_ARGS, OUTPUT_ARGS, deliver, lake_from_args
from hailway.jobs.facts import read_pickup_dates, stored_dates, stored_trips
from hailway.jobs.reports import ReportInputs, run_report
from hailway.jobs.weather import restore_files
from hailway.models.forecast import Period, forecast_demand
from hailway.models.trip_models import MODELS, split_train_test, build_trip_features
from hailway.plans import quality
from hailway.plans.cleaning import reissue_diff
from hailway.queries.index import all_queries
from hailway.sources.trips import read_trips

_INPUT_ARGS = [*LAKE_ARGS, "--zones", "--place"]

# Maps each data quality report to the column that identifies what each row tests.
_DQ_TEST_LABEL_COLUMNS = {
    "dq_duplicate_keys": "table_name",
    "dq_nulls": "column_name",
    "dq_metric_ranges": "rule_name",
    "dq_month_drift": "metric",
}


def check(spark: SparkSession, args: Namespace) -> int:
    """Run all data quality tests on the stored tables; exit with 1 on any failure not listed in --tolerate."""
    inputs = _load_inputs(spark, args)
    failed_tests = set()
    for name, label_col in _DQ_TEST_LABEL_COLUMNS.items():
        results = run_report(name, inputs).toPandas().sort_values(label_col)
        print(name, results.to_string(index=False), sep="\n", end="\n\n")
        failed_tests |= {
            f"{name}.{row[label_col]}"
            for row in results.to_dict("records")
            if not row["passed"]
        }
    for test in sorted(failed_tests):
        print("tolerated:" if test in args.tolerate else "failed:", test)
    return 1 if failed_tests - set(args.tolerate) else 0


def show(spark: SparkSession, args: Namespace) -> None:
    """Print the first rows of a stored table without truncating values."""
    deliver(
        quality.preview(lake_from_args(spark, args).read(args.table), args.rows), args
    )


def extract_dates(spark: SparkSession, args: Namespace) -> None:
    """Print or write the facts for a pickup date range, using the fact table copy organised by pickup date."""
    deliver(read_pickup_dates(lake_from_args(spark, args), args.first, args.last), args)


def restore_weather(spark: SparkSession, args: Namespace) -> None:
    """Print or write the archived weather files that landed in a date range, as rows."""
    deliver(restore_files(lake_from_args(spark, args), args.first, args.last), args)


def diff_reissue(spark: SparkSession, args: Namespace) -> None:
    """Print or write the records that differ between reissued monthly files and the stored trips."""
    deliver(
        reissue_diff(
            stored_trips(lake_from_args(spark, args)), read_trips(spark, args.trips)
        ),
        args,
    )


def report(spark: SparkSession, args: Namespace) -> None:
    """Run a report on the stored tables and print or write the result, optionally saving it as a table."""
    inputs = _load_inputs(spark, args)
    report_df = run_report(args.report, inputs)
    deliver(
        inputs.lake.replace(args.report, report_df) if args.store else report_df, args
    )


def forecast(spark: SparkSession, args: Namespace) -> None:
    """Forecast hourly pickups per zone for a date range and overwrite the forecast table."""
    inputs = _load_inputs(spark, args)
    # Clamp training to the loaded date range so that missing days aren't treated as zero demand.
    min_date, max_date = stored_dates(inputs.lake)
    train_end = min(max_date, args.first - timedelta(1))
    train_period = Period(
        max(min_date, train_end - timedelta(args.history_days - 1)), train_end
    )
    df = forecast_demand(
        inputs.trips(),
        inputs.zones(),
        inputs.weather(),
        train_period,
        Period(args.first, args.last),
    )
    inputs.lake.replace(tables.DEMAND_FORECAST, df)


def train(spark: SparkSession, args: Namespace) -> None:
    """Train a model on the stored trips before the cutoff and save it to a new folder."""
    train_df, _ = _build_train_test_features(spark, args)
    MODELS[args.model].train(train_df, args.model_path)


def predict(spark: SparkSession, args: Namespace) -> None:
    """Print or write a saved model's predictions for the stored trips on or after the cutoff."""
    _, test_df = _build_train_test_features(spark, args)
    deliver(MODELS[args.model].predict(test_df, args.model_path), args)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a dataset folder, and print or write its result."""
    deliver(all_queries()[args.query](spark, args.folder), args)


def _load_inputs(spark: SparkSession, args: Namespace) -> ReportInputs:
    return ReportInputs(lake_from_args(spark, args), args.zones, args.place)


def _build_train_test_features(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    inputs = _load_inputs(spark, args)
    return split_train_test(
        build_trip_features(inputs.trips(), inputs.zones(), inputs.weather()),
        args.cutoff,
    )


COMMANDS = {
    check: [*_INPUT_ARGS, "--tolerate"],
    show: ["table", *LAKE_ARGS, *OUTPUT_ARGS],
    extract_dates: ["first", "last", *LAKE_ARGS, *OUTPUT_ARGS],
    restore_weather: ["first", "last", *LAKE_ARGS, *OUTPUT_ARGS],
    diff_reissue: ["--trips", *LAKE_ARGS, *OUTPUT_ARGS],
    report: ["report", *_INPUT_ARGS, "--store", *OUTPUT_ARGS],
    forecast: ["first", "last", *_INPUT_ARGS, "--history-days"],
    train: ["model", "model_path", *_INPUT_ARGS, "--cutoff"],
    predict: ["model", "model_path", *_INPUT_ARGS, "--cutoff", *OUTPUT_ARGS],
    query: ["query", "folder", *OUTPUT_ARGS],
}
