"""Reports over small tables whose results are worked out by hand."""

import datetime as dt

import pytest

from tractionlab.plans import cohort_reports, growth_reports, product_reports, table_reports

JAN, FEB, NEXT_YEAR = dt.date(2021, 1, 1), dt.date(2021, 2, 1), dt.date(2022, 1, 1)

# Action id, user, time, action, sighting, minutes until it arrived; action 7 is delivered twice.
ACTIONS = [
    (1, 1, "2021-01-05 10:00", "browse", None, 1),
    (2, 1, "2021-01-05 12:00", " Report", 7, 1),
    (3, 1, "2021-01-20 09:00", "confirm", 7, 1),
    (4, 2, "2021-01-31 23:59", "Browse", None, 1),
    (5, 1, "2021-02-01 00:00", "report", 8, 1),
    (6, 2, "2021-02-10 08:00", "report", 8, 1),
    (7, 3, "2021-02-10 00:00", "share", None, 1),
    (7, 3, "2021-02-10 00:00", "share", None, 90),
    (8, 3, "2022-01-15 10:00", "browse", None, 1),
    (9, None, "2021-02-11 10:00", "browse", None, 1),
    (10, 1, None, "browse", None, 1),
    (11, 2, "2021-02-12 10:00", None, None, 1),
]

# Booking id, user, time, amount, time of this version; booking 1 was corrected from 30 to 40.
BOOKINGS = [
    (1, 1, "2021-01-10 10:00", 30.0, "2021-01-10 10:00"),
    (1, 1, "2021-01-10 10:00", 40.0, "2021-01-12 10:00"),
    (2, 2, "2021-01-11 10:00", 60.0, "2021-01-11 10:00"),
    (3, 1, "2021-02-05 10:00", float("nan"), "2021-02-05 10:00"),
    (4, 2, "2021-02-06 10:00", 20.0, "2021-02-06 10:00"),
    (5, 5, "2022-01-07 10:00", 25.0, "2022-01-07 10:00"),
    (6, 1, "2021-02-07 10:00", None, "2021-02-07 10:00"),
    (7, None, "2021-02-08 10:00", 5.0, "2021-02-08 10:00"),
    (8, 2, "2021-02-09 10:00", -5.0, "2021-02-09 10:00"),
]

# Session 1 is uploaded twice, 5 never ended, 6 ends before its start, 7 lies in a month without actions.
SESSIONS = [
    (1, 1, "2021-01-05 10:00", "2021-01-05 10:10"),
    (1, 1, "2021-01-05 10:00", "2021-01-05 10:10"),
    (2, 1, "2021-01-06 10:00", "2021-01-06 10:20"),
    (3, 2, "2021-01-07 10:00", "2021-01-07 10:05"),
    (4, 2, "2021-02-07 10:00", "2021-02-07 10:30"),
    (5, 3, "2021-02-08 10:00", None),
    (6, 3, "2021-02-09 10:00", "2021-02-09 09:00"),
    (7, 3, "2021-03-01 00:00", "2021-03-01 00:08"),
]

# The 28 days of account 3 end at the very moment of its first action.
ACCOUNTS = [(1, "2021-01-01 00:00"), (2, "2021-01-31 23:59"), (3, "2021-01-13 00:00"), (4, "2021-03-05 00:00")]


def time(text):
    return None if text is None else dt.datetime.fromisoformat(text)


@pytest.fixture(scope="module")
def app(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("app"))

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")

    arrived = lambda at, late: (time(at) or dt.datetime(2021, 2, 13)) + dt.timedelta(minutes=late)
    write(
        "user_actions",
        [(i, u, time(at), action, sighting, arrived(at, late)) for i, u, at, action, sighting, late in ACTIONS],
        "action_id long, user_id long, acted_at timestamp_ntz, action string, sighting_id long, received_at timestamp_ntz",
    )
    write(
        "bookings",
        [(i, u, time(at), amount, time(version)) for i, u, at, amount, version in BOOKINGS],
        "booking_id long, user_id long, booked_at timestamp_ntz, amount double, updated_at timestamp_ntz",
    )
    write(
        "app_sessions",
        [(i, u, time(start), time(end)) for i, u, start, end in SESSIONS],
        "session_id long, user_id long, started_at timestamp_ntz, ended_at timestamp_ntz",
    )
    write("app_users", [(u, time(at)) for u, at in ACCOUNTS], "user_id long, signed_up_at timestamp_ntz")
    return folder


def table(df, *columns):
    """The rows with their numbers rounded, in order; nulls sort first."""
    rows = [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.select(*columns).collect()]
    return sorted(rows, key=lambda row: [(v is not None, v) for v in row])


def test_first_rows(spark, app):
    found = table_reports.preview_rows(spark, app).collect()
    assert [(r.action_id, r.user_id) for r in found] == [(1, 1), (2, 1), (3, 1), (4, 2), (5, 1)]


def test_actions_per_month_of_the_year(spark, app):
    assert table(table_reports.activity_by_month(spark, app), "month", "total_interactions") == [(1, 5), (2, 5)]
    by_action = table_reports.activity_by_month_action(spark, app)
    assert by_action.columns == ["month", "browse", "confirm", "report", "share"]
    assert table(by_action, "*") == [(1, 3, 1, 1, None), (2, None, None, 2, 2)]


def test_revenue_per_month_of_the_year(spark, app):
    assert table(table_reports.revenue_by_month(spark, app), "month", "revenue") == [(1, 155.0), (2, 20.0)]


def test_months_with_actions(spark, app):
    found = table(table_reports.period_axis(spark, app), "period", "period_index", "is_cohort")
    assert found == [(JAN, 0, True), (FEB, 1, True), (NEXT_YEAR, 2, False)]


def test_actions_with_their_cohort(spark, app):
    found = table(table_reports.tag_cohorts(spark, app), "action_id", "period", "cohort")
    first, second = [(i, JAN, JAN) for i in (1, 2, 3, 4)], [(5, FEB, JAN), (6, FEB, JAN), (7, FEB, FEB), (7, FEB, FEB)]
    assert found == [*first, *second, (8, NEXT_YEAR, FEB), (11, FEB, JAN)]


def test_cohort_totals_as_arrays(spark, app):
    by_month = {r.cohort: r.totals for r in cohort_reports.cohort_vectors(spark, app).collect()}
    assert by_month == {JAN: [4, 3, None], FEB: [None, 2, 1]}
    by_age = {r.cohort: r.totals for r in cohort_reports.cohort_vectors_by_age(spark, app).collect()}
    assert by_age == {JAN: [4, 3, None], FEB: [2, 1, None]}


def test_lifetime_value_by_age(spark, app):
    found = table(cohort_reports.cohort_age_trends(spark, app), "period_num", "cohort", "accum")
    assert found == [(0, JAN, 130.0), (0, NEXT_YEAR, 25.0), (1, JAN, 145.0), (2, JAN, None)]


def test_kinds_of_action_per_user(spark, app):
    found = table(cohort_reports.cohort_variety_monthly(spark, app), "cohort", "period", "variety", "perc_variety")
    assert found == [
        (JAN, JAN, 2.0, 1.0), (JAN, FEB, 1.0, 0.5), (JAN, NEXT_YEAR, None, None),
        (FEB, FEB, 1.0, 1.0), (FEB, NEXT_YEAR, 1.0, 1.0),
    ]


def test_a_sighting_that_two_users_report_counts_once(spark, app):
    found = cohort_reports.caller_metric_by_cohort(spark, app).where("cohort = '2021-01-01'")
    assert table(found, "period", "reported_sightings") == [(JAN, 1), (FEB, 1), (NEXT_YEAR, None)]


def test_days_of_use(spark, app):
    found = table(cohort_reports.power_user_curve(spark, app), "period", "active_days", "users", "user_share", "at_least_share")
    assert found == [
        (JAN, 1, 1, 0.5, 1.0), (JAN, 2, 1, 0.5, 0.5),
        (FEB, 1, 2, 0.666667, 1.0), (FEB, 2, 1, 0.333333, 0.333333),
        (NEXT_YEAR, 1, 1, 1.0, 1.0),
    ]


def test_scorecard_counts_each_action_and_booking_once(spark, app):
    found = product_reports.product_scorecard_monthly(spark, app)
    actions = table(found, "period", "active_users", "actions", "actions_quick_ratio", "actions_gross_retention")
    # In February user 1 falls from 3 actions to 1, user 2 rises from 1 to 2 and user 3 is new with 1.
    assert actions == [(JAN, 2, 4, None, None), (FEB, 3, 4, 1.0, 0.5), (NEXT_YEAR, 1, 1, 0.0, 0.25)]
    payments = table(found, "period", "paying_users", "revenue", "revenue_quick_ratio", "revenue_gross_retention")
    # In February user 1 falls from 40 to 0 and user 2 from 60 to 15; in 2022 user 5 brings 25.
    assert payments == [(JAN, 2, 100.0, None, None), (FEB, 2, 15.0, 0.0, 0.15), (NEXT_YEAR, 1, 25.0, 1.666667, 0.0)]


def test_session_length_counts_each_user_once(spark, app):
    columns = "cohort", "period", "period_num", "users", "avg_session_minutes", "perc_avg_session_minutes"
    assert table(product_reports.session_minutes_by_cohort(spark, app), *columns) == [
        (JAN, JAN, 0, 2, 10.0, 1.0),
        (JAN, FEB, 1, 1, 30.0, 3.0),
        (JAN, NEXT_YEAR, 2, None, None, None),
        (FEB, FEB, 0, None, None, None),
        (FEB, dt.date(2021, 3, 1), None, 1, 8.0, None),
        (FEB, NEXT_YEAR, 1, None, None, None),
    ]


def test_activation_window_excludes_its_end(spark, app):
    columns = "period", "signups", "acted", "contributed", "paid", "paid_rate"
    found = table(product_reports.signup_activation_monthly(spark, app), *columns)
    assert found == [(JAN, 3, 2, 2, 2, 0.666667), (dt.date(2021, 3, 1), 1, 0, 0, 0, 0.0)]


def test_larger_tenths_come_first(spark, tmp_path):
    # Twelve users who pay 12, 11, ..., 1: the first two tenths have two users each.
    rows = [(i, i, dt.datetime(2021, 1, i), float(i)) for i in range(1, 13)]
    bookings = spark.createDataFrame(rows, "booking_id long, user_id long, booked_at timestamp_ntz, amount double")
    bookings.write.parquet(str(tmp_path / "bookings.parquet"))
    found = table(product_reports.revenue_concentration_monthly(spark, str(tmp_path)), "tenth", "users", "revenue", "cumulative_share")
    revenue = [12 + 11, 10 + 9, *range(8, 0, -1)]
    assert found == [(i + 1, 2 if i < 2 else 1, float(r), round(sum(revenue[: i + 1]) / 78, 6)) for i, r in enumerate(revenue)]


def test_revenue_growth_uses_the_latest_versions(spark, app):
    found = table(growth_reports.revenue_growth_current_bookings(spark, app), "period", "total", "new", "churned")
    assert found == [(JAN, 100.0, 100.0, 0.0), (FEB, 15.0, 0.0, 0.0), (NEXT_YEAR, 25.0, 25.0, -15.0)]
