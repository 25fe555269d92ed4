from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampType

from instep import Layer
from instep.functions import flags, keys, names, times, types
from instep.functions.types import BIGNUMERIC, NUMERIC
from tests.support import at, evaluate, make_df, collect_rows


def utc(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


@pytest.fixture
def check(spark):
    """Return a helper that checks a column function against ``{input: expected}`` cases."""

    def assert_maps(column_fn, data_type, cases):
        actual = evaluate(spark, column_fn(F.col("x")), data_type, cases)
        assert dict(zip(cases, actual)) == cases

    return assert_maps


def test_snake_name_converts_to_upper_snake_case(check):
    cases = {
        "LastUpdateDate": "LAST_UPDATE_DATE",
        "UUID_c": "UUID_C",
        "eMailFlag": "E_MAIL_FLAG",
        "Ship_To": "SHIP_TO",
        "VATNumber": "VAT_NUMBER",
        "a___Bc": "A__BC",
        "": "",
    }
    check(names.snake_name, "string", cases)


def test_layer_table_names_do_not_repeat_module_prefix(check):
    def make_stage_name_fn(source_type):
        return lambda table: names.layer_table_name(
            F.lit("OM"), table, Layer.STAGE, source_type
        )

    check(
        make_stage_name_fn(F.lit("BICC")),
        "string",
        {"OM_ORDERS": "STG_OM_ORDERS", "OMX": "STG_OM_OMX"},
    )
    check(make_stage_name_fn(F.lit("BIP")), "string", {"LINES": "STG_OM_LINES_BIP"})


def test_table_ids_are_zero_padded_without_truncation(check):
    def format_report_id(number):
        return names.format_table_id(F.lit("OM"), F.lit("BIP"), number)

    check(format_report_id, "long", {7: "OM_BIP_007", 1000: "OM_BIP_1000"})
    check(
        names.table_number,
        "string",
        {"OM_BIP_007": 7, "OM_1x": None, "12": None, "A_1\n": None},
    )


def test_key_file_patterns(check):
    def build_pattern(source_type):
        return names.file_pattern(
            source_type, F.lit("Erp.Tax.View"), F.lit("TAX"), "KEYS"
        )

    check(
        build_pattern,
        "string",
        {"BICC": "file_erp_tax_view-batch*.pecsv", "BIP": "PK_TAX*.csv"},
    )


def test_flags_and_statuses_are_matched_exactly(check):
    check(
        flags.yes_no_flag,
        "string",
        {"Yes": True, "No": False, "yes": None, "No ": None},
    )
    statuses = {
        "COMPLETED": "SUCCESS",
        "INPROGRESS": "IN_PROGRESS",
        "completed": "completed",
    }
    check(flags.normalize_status, "string", statuses | {None: None})


def test_source_type_mapping(check):
    bulk_cases = {
        None: "STRING",
        "NUMERIC": "BIGNUMERIC",
        "FLOAT": "NUMERIC",
        "VARCHAR2": None,
    }
    check(
        lambda type_name: types.bulk_column_type(type_name, F.lit(-127)),
        "string",
        bulk_cases,
    )
    report_cases = {"DATE": "TIMESTAMP", "ROWID": "STRING", "XML": None}
    check(
        lambda type_name: types.report_column_type(F.lit("A"), type_name),
        "string",
        report_cases,
    )
    name_cases = {"RUN_DATE": "TIMESTAMP", "KEY": "STRING", "key": None}
    check(
        lambda column_name: types.report_column_type(column_name, F.lit("XML")),
        "string",
        name_cases,
    )


def test_numeric_validation_enforces_format_precision_and_scale(check):
    valid = ["0", "-1.5", "9" * 29 + "." + "9" * 9]
    invalid = ["", " 1", "1\n", "+1", "1.", ".5", "1e3", "1" * 30, "0." + "1" * 10, "١"]
    check(
        lambda text: types.is_valid_for_type(text, NUMERIC),
        "string",
        {t: t in valid for t in valid + invalid},
    )


def test_date_validation_accepts_only_valid_calendar_dates(check):
    def is_valid_date(text):
        try:
            return bool(date.fromisoformat(text))
        except ValueError:
            return False

    date_strings = [f"{year:04d}-02-29" for year in range(0, 2500)]
    for year in ("0000", "2023"):
        date_strings += [
            f"{year}-{month:02d}-{day:02d}" for month in range(14) for day in range(33)
        ]
    check(
        lambda text: types.is_valid_for_type(text, DateType()),
        "string",
        {t: is_valid_date(t) for t in date_strings},
    )


def test_strings_convert_to_utc_timestamps(check):
    cases = {
        "2024-03-10 02:30:00.5": utc(2024, 3, 10, 2, 30, 0, 500000),
        "4712-12-31 00:00:00": utc(4712, 12, 31),
        "2024-01-01 24:00:00": None,
        "2024-01-01 00:00:60": None,
        "2024-01-01": None,
    }
    check(
        lambda text: types.try_convert(text, StringType(), TimestampType()),
        "string",
        cases,
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_to_canonical_string_formats_decimals_and_timestamps(check, setting, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    decimal_cases = {
        Decimal(text): text for text in ("0", "100", "-12.5", "0.000000001")
    }
    check(
        lambda value: types.to_canonical_string(value, NUMERIC),
        "decimal(38, 9)",
        decimal_cases,
    )
    timestamp_cases = {
        utc(2024, 3, 10, 2, 30): "2024-03-10 02:30:00.000000",
        utc(1969, 12, 31, 23, 59, 59, 10): "1969-12-31 23:59:59.000010",
    }
    check(
        lambda value: types.to_canonical_string(value, TimestampType()),
        "timestamp",
        timestamp_cases,
    )


def test_cast_raises_on_unconvertible_value(spark):
    cast_expr = types.cast_if_changed(F.col("x"), StringType(), NUMERIC)
    assert evaluate(spark, cast_expr, "string", ["1.5", None]) == [Decimal("1.5"), None]
    with pytest.raises(PySparkException, match="'n/a' does not convert"):
        evaluate(spark, cast_expr, "string", ["n/a"])


def test_exact_difference_preserves_nine_decimal_places(check):
    one = F.lit(1).cast(NUMERIC)
    cases = {Decimal("0.000000001"): Decimal("0.999999999")}
    check(lambda value: types.exact_difference(one, value), "decimal(38, 9)", cases)


def test_integration_id_uses_type_specific_null_defaults(spark):
    schema = f"a decimal(38, 9), b {BIGNUMERIC.simpleString()}, c string, d date"
    df = make_df(
        spark, schema, [(), (Decimal("12.0"), Decimal(0), "x~y", date(4712, 12, 31))]
    )
    ids = collect_rows(df, keys.integration_id(df.schema, ["a", "b", "c", "d"]))
    assert ids == [("0~~~",), ("12~0~x~y~4712-12-31",)]


def test_parses_and_formats_schedule_run_times(check):
    cases = {
        "04/12/23 01:00:00 AM": utc(2023, 4, 12, 1),
        "3/1/24 0:0:0 AM": utc(2024, 3, 1),
        "3/1/24 00:05:00 PM": utc(2024, 3, 1, 12, 5),
        "3/1/99 12:00:00 AM": utc(2099, 3, 1),
        "2/30/24 01:00:00 AM": None,
        "3/1/24 13:00:00 PM": None,
        "3/1/24 01:00:60 AM": None,
        "soon": None,
    }
    check(times.parse_run_time, "string", cases)
    check(
        times.run_time_text, "timestamp", {at(13): "01/01/24 01:00:00 PM", None: None}
    )


def test_parses_iso_timestamps(check):
    cases = {
        "2024-01-01T02:00:00.000Z": at(2),
        "2024-01-01T02:00+01:00": at(1),
        "2024-01-01 02:00:00": at(2),
        "2024-01-01": at(0),
        "2024-13-01T00:00:00Z": None,
        "yesterday": None,
    }
    check(times.parse_iso_time, "string", cases)


def test_lookback_and_lag(check):
    check(
        times.lookback_date,
        "timestamp",
        {utc(2024, 3, 1, 1): "2024-02-29", None: "1900-01-01"},
    )
    half_second = timedelta(milliseconds=500)
    lag_cases = {at(0) + half_second: 0, at(0) - half_second: -1}
    check(
        lambda end_time: times.whole_seconds_between(F.lit(at(0)), end_time),
        "timestamp",
        lag_cases,
    )
