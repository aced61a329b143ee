"""Tests for record parsing and validation. All contact details and invalid values are synthetic."""

from datetime import datetime
from decimal import Decimal

from tests.support.build import make_csv_record, make_df, staged
from tests.support.compare import get_sorted_values, executed_plan, collect_rows
from tillwatch.plans import staging, validation


def outcomes(spark, field: str, values, *columns: str) -> dict:
    validated_df = validation.validate_staged(
        staged(spark, *[{field: value} for value in values])
    )
    return dict(zip(values, collect_rows(validated_df.select(*columns))))


def typed(spark, lines: list[str], *columns: str) -> list[tuple]:
    lines_df = make_df(spark, "line string", [(line,) for line in lines])
    return collect_rows(
        staging.coerce_fields(staging.split_fields(lines_df)).select(*columns)
    )


def test_phone_numbers_are_normalized_and_validated(spark):
    valid_mobile = ("9876543210", True)
    unparseable = (None, False)
    cases = {
        "9876543210": valid_mobile,
        "+919876543210": valid_mobile,
        "919876543210": valid_mobile,
        "09876543210": valid_mobile,
        "+91 98765-43210": valid_mobile,
        "+91987654321099": valid_mobile,
        "+919123456789": ("9123456789", True),
        " 9123456789": ("9123456789", True),
        "9123456789": unparseable,
        " +919876543210": unparseable,
        "(+91)9876543210": unparseable,
        "98765432109": unparseable,
        "987654321": unparseable,
        "९८७६५४३२१०": unparseable,
        None: unparseable,
        "00919876543210": ("0919876543", False),
        "5876543210": ("5876543210", False),
    }
    assert (
        outcomes(spark, "phone_number", cases, "phone_number", "valid_phone") == cases
    )


def test_emails_are_normalized_and_validated(spark):
    invalid = [
        "a+tag@example.com",
        "a@example",
        "a@example.c-m",
        "a@b@example.com",
        "\ta@x.org",
        "a@x.org\n",
        "",
        None,
    ]
    cases = {
        " A.B@Example.COM ": ("a.b@example.com", True),
        "a_b-c@mail.example.org": ("a_b-c@mail.example.org", True),
        "a..b@-.c": ("a..b@-.c", True),
        "É@example.com": ("é@example.com", True),
        **{email: (email, False) for email in invalid},
    }
    assert outcomes(spark, "email", cases, "email", "valid_email") == cases


def test_timestamps_parse_as_wall_clock_regardless_of_session_timezone(cramped):
    unparseable = [
        "",
        "2024",
        " 2024-01-02",
        "2024-01-02\n",
        "2023-02-29",
        "0000-01-01",
        "2024-01-02T03:04",
        "2024-01-02T24:00:00",
        "2024-01-02T03:04:60",
        "2024-01-02T03:04:05Z",
        "2024-01-02T03:04:05.1234567",
    ]
    cases = {
        "2024-01-02T03:04:05.123456": (datetime(2024, 1, 2, 3, 4, 5, 123456), False),
        "2024-01-02 03:04:05.5": (datetime(2024, 1, 2, 3, 4, 5, 500000), False),
        "2024-01-02T03:04:05.123+05:30": (datetime(2024, 1, 2, 3, 4, 5, 123000), False),
        "2024-03-10T02:30:00": (datetime(2024, 3, 10, 2, 30), False),
        "2024-02-29": (datetime(2024, 2, 29), False),
        "0001-01-01": (datetime(1, 1, 1), False),
        None: (None, False),
        **dict.fromkeys(unparseable, (None, True)),
    }
    assert outcomes(cramped, "created_at", cases, "created_at", "unreadable") == cases


def test_csv_quoting(spark):
    cases = {
        "": None,
        '""': "",
        " a ": " a ",
        '"x""y"': 'x"y',
        '"a,b\r\nc"': "a,b\r\nc",
        '"a\\"': "a\\",
        '""""': '"',
    }
    lines = [make_csv_record("T", agent_name=text) + "\r" for text in cases]
    assert typed(spark, lines, "agent_name", "phone_number") == [
        (name, "9876543210") for name in cases.values()
    ]


def test_ragged_blank_and_truncated_records_are_malformed(spark):
    lines = [
        "",
        make_csv_record("T") + ",",
        make_csv_record("T")[2:],
        make_csv_record("T", phone_number='"98'),
        '"' + '""' * 20_000,
    ]
    assert typed(spark, lines, "malformed", "transaction_id") == [(True, None)] * len(
        lines
    )


def test_numbers_round_half_away_from_zero_or_are_reported_in_bad_columns(spark):
    numbers = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        " +.5 ": "0.50",
        "7.": "7",
        "1E2": "100",
        "1e-999999999": "0",
    }
    invalid = [
        '""',
        "abc",
        "NaN",
        '"1,000.50"',
        "9999999999.995",
        "1e999999999",
        "\t1",
        "१",
        "1d",
        ".",
    ]
    lines = [make_csv_record("T", amount=text) for text in (*numbers, *invalid)]
    expected = [(Decimal(number), None) for number in numbers.values()] + [
        (None, "amount")
    ] * len(invalid)
    assert typed(spark, lines, "amount", "bad_columns") == expected


def test_text_is_truncated_only_if_the_excess_is_spaces(spark):
    lines = [
        make_csv_record("T", status=status) for status in ("𝒶" * 10, "Failed" + " " * 9)
    ]
    lines.append(make_csv_record("T" * 51, status="Elevenchars", lon="1000"))
    expected = [
        ("𝒶" * 10, None),
        ("Failed    ", None),
        (None, "transaction_id,status,lon"),
    ]
    assert typed(spark, lines, "status", "bad_columns") == expected


def test_every_row_is_clean_rejected_or_counted_as_dropped(spark):
    staged_df = staged(
        spark,
        {"created_at": None},
        {"transaction_id": None, "updated_at": "soon"},
        {"created_at": "soon"},
        {"phone_number": "5876543210", "transaction_id": None},
        {"email": None},
        {"email": "NOT AN EMAIL", "phone_number": None},
    )
    assert get_sorted_values(validation.get_clean_rows(staged_df), "row_id") == [0]
    clean_df, dropped_counts = validation.clean_and_count(staged_df)
    assert (get_sorted_values(clean_df, "row_id"), dropped_counts) == (
        [0],
        validation.DroppedRowCounts(rows=2, missing_ids=1, bad_times=2),
    )
    assert collect_rows(
        validation.rejected_rows(staged_df).select("email", "reject_reason")
    ) == [
        ("user@x.example", "phone"),
        (None, "email"),
        ("NOT AN EMAIL", "phone,email"),
    ]


def test_cleaning_evaluates_each_regex_once(spark, tmp_path):
    staged(spark, {}).write.parquet(str(tmp_path / "staged"))
    plan = executed_plan(
        validation.get_clean_rows(spark.read.parquet(str(tmp_path / "staged")))
    )
    assert (plan.count("RLIKE("), plan.count("regexp_extract(")) == (1, 2)
