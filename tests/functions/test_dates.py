from datetime import date
from itertools import product

from civiclean.functions import dates
from tests.support import evaluate


def date_or_none(year: int, month: int, day: int) -> date | None:
    try:
        return date(year, month, day)
    except ValueError:
        return None


def test_parses_and_detects_each_date_format(spark):
    cases = {
        " 2021-3-4 ": (date(2021, 3, 4), "iso"),
        "03/04/2021": (date(2021, 4, 3), "day_first"),
        "3.4.0001": (date(1, 4, 3), "day_first"),
        "04-13-2021": (date(2021, 4, 13), "month_first"),
        "MARCH 4, 2021": (date(2021, 3, 4), "name_first"),
        "10 oct 1582": (date(1582, 10, 10), "day_name"),
    }
    results = evaluate(
        spark,
        "text string",
        cases,
        dates.parse_mixed_date("text"),
        dates.date_style("text"),
    )
    assert results == list(cases.values())


def test_invalid_or_unsupported_dates_parse_to_null(spark):
    inputs = [
        "04/03/21",
        "4/3-2021",
        "01/01/0000",
        "2021-03-04 10:00",
        "2021-03",
        "2021",
        "4 Sept 2021",
        "Mar 4 2021",
    ]
    inputs += [
        "Mar  4, 2021",
        "31 Feb 2021",
        "\t2021-03-04",
        "2021-03-04\n",
        "12021-03-04",
        "",
        None,
    ]
    assert evaluate(spark, "text string", inputs, dates.parse_mixed_date("text")) == [
        None
    ] * len(inputs)


def test_day_month_order_uses_first_valid_format(spark):
    cases = list(product(range(33), range(33), (1900, 2020)))
    uk_date = dates.parse_mixed_date("text")
    us_date = dates.parse_mixed_date("text", ["month_first", "day_first"])
    results = evaluate(
        spark,
        "text string",
        [f"{a}/{b:02d}/{year}" for a, b, year in cases],
        uk_date,
        us_date,
    )
    for (first, second, year), result in zip(cases, results):
        day_first = date_or_none(year, second, first)
        month_first = date_or_none(year, first, second)
        assert result == (day_first or month_first, month_first or day_first)


def test_parses_abbreviated_and_full_month_names(spark):
    expected = [date(2021, month, 9) for month in range(1, 13)]
    inputs = [
        day.strftime(date_format)
        for date_format in ("%d %b %Y", "%B %d, %Y")
        for day in expected
    ]
    assert (
        evaluate(spark, "text string", inputs, dates.parse_mixed_date("text"))
        == expected * 2
    )


def test_month_boundaries_ignore_days(spark):
    date_pairs = [
        (date(2021, 1, 31), date(2021, 2, 1)),
        (date(2021, 1, 1), date(2021, 1, 31)),
    ]
    date_pairs += [(date(2021, 1, 1), date(2019, 12, 31)), (None, date(2021, 1, 1))]
    assert evaluate(
        spark, "a date, b date", date_pairs, dates.month_boundaries_between("a", "b")
    ) == [1, 0, -13, None]


def test_derive_end_date_clamps_to_month_end_and_returns_null_out_of_range(spark):
    cases = {
        (date(2021, 1, 31), 1): date(2021, 2, 28),
        (date(2020, 1, 31), 1): date(2020, 2, 29),
        (date(2021, 2, 28), 1): date(2021, 3, 28),
        (date(9999, 11, 30), 1): date(9999, 12, 30),
        (date(9999, 12, 1), 1): None,
        (date(1, 1, 31), -1): None,
        (date(2021, 1, 1), 2**31 - 1): None,
        (date(2021, 1, 1), None): None,
    }
    assert evaluate(
        spark, "day date, n int", cases, dates.derive_end_date("day", "n")
    ) == list(cases.values())
