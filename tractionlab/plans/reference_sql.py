"""Reference SQL (DuckDB dialect) for the reports, used to test them.

Each constant is one query over the app's tables registered as views under
their own names (``user_actions``, ``bookings``, ``app_users``,
``safe_places``, ``cohort_kpis``, ``activity_export``). The growth queries
deliberately take another route than the Spark plans: they build the dense
user x period panel and read each user's previous period from it, while the
Spark plans never materialise dormant user-periods. Agreement between the
two is therefore a real check.

Amounts are summed as ``DECIMAL(38,6)`` on both sides so sums are exact.
"""

from __future__ import annotations

# Characters stripped from both ends of category values besides white space:
# zero-width space, zero-width non-joiner, zero-width joiner, word joiner,
# byte-order mark.
_EDGE = r"[\s\x{000B}\p{Z}\x{200B}\x{200C}\x{200D}\x{2060}\x{FEFF}]+"


def clean_sql(expr: str) -> str:
    """Trimmed lower-case category value."""
    return f"lower(regexp_replace({expr}, '^{_EDGE}|{_EDGE}$', '', 'g'))"


def period_sql(day: str, grain: str) -> str:
    """First day of the period holding the DATE expression ``day``."""
    monday = f"CAST(date_trunc('week', {day}) AS DATE)"
    if grain == "d":
        return day
    if grain == "7d":
        return monday
    if grain == "28d":
        return f"({monday} - CAST(7 * (week({day}) - greatest(week({day}) - week({day}) % 4, 1)) AS INTEGER))"
    if grain == "28d_fixed":
        return f"({day} - CAST((({day} - DATE '1970-01-05') % 28 + 28) % 28 AS INTEGER))"
    if grain == "m":
        return f"CAST(date_trunc('month', {day}) AS DATE)"
    if grain == "q":
        return f"CAST(date_trunc('quarter', {day}) AS DATE)"
    if grain == "q_shifted":
        return f"make_date(year({day}), greatest(month({day}) - month({day}) % 3, 1), 1)"
    raise ValueError(grain)


def label_sql(start: str, grain: str) -> str:
    """Display label of the period starting on the DATE expression ``start``."""
    if grain in ("d", "28d_fixed"):
        return f"strftime({start}, '%Y-%m-%d')"
    if grain == "7d":
        return f"(CAST(isoyear({start}) AS VARCHAR) || '-w' || lpad(CAST(week({start}) AS VARCHAR), 2, '0'))"
    if grain == "28d":
        return f"(CAST(isoyear({start}) AS VARCHAR) || '-28d-' || CAST(week({start}) // 4 + 1 AS VARCHAR))"
    if grain == "m":
        return f"strftime({start}, '%Y-%m')"
    return f"(CAST(year({start}) AS VARCHAR) || '-q' || CAST(quarter({start}) AS VARCHAR))"


def _amount_units(col: str) -> str:
    return f"CASE WHEN {col} IS NULL OR isnan({col}) THEN CAST(0 AS DECIMAL(38,6)) ELSE CAST({col} AS DECIMAL(38,6)) END"


# Event sources: (FROM clause, user, time, unit value, base filter).
ACTION_SOURCE = ("user_actions", "user_id", "acted_at", "1", "user_id IS NOT NULL AND acted_at IS NOT NULL")
BOOKING_SOURCE = ("bookings", "user_id", "booked_at", _amount_units("amount"), "user_id IS NOT NULL AND booked_at IS NOT NULL")


def events_cte(source=ACTION_SOURCE, grain: str = "m", segment: str = "0", extra_where: str = "TRUE", from_sql: str | None = None) -> str:
    """``ev(seg, u, p, v)``: counted events with segment, period and unit value."""
    table, user, time, value, base = source
    frm = from_sql or table
    return (
        f"ev AS (SELECT {segment} AS seg, {user} AS u, {period_sql(f'CAST({time} AS DATE)', grain)} AS p, "
        f"{value} AS v FROM {frm} WHERE {base} AND ({extra_where}))"
    )


_CORE = """
act AS (SELECT seg, u, p, SUM(v) AS cur, COUNT(*) AS n FROM ev GROUP BY seg, u, p),
axis AS (SELECT seg, p, row_number() OVER (PARTITION BY seg ORDER BY p) - 1 AS i
         FROM (SELECT DISTINCT seg, p FROM act)),
coh AS (SELECT seg, u, MIN(p) AS c FROM act GROUP BY seg, u)"""

_CALENDAR_AXIS = """
act AS (SELECT seg, u, p, SUM(v) AS cur, COUNT(*) AS n FROM ev GROUP BY seg, u, p),
span AS (SELECT seg, MIN(p) AS lo, MAX(p) AS hi FROM act GROUP BY seg),
axis AS (SELECT seg, p, row_number() OVER (PARTITION BY seg ORDER BY p) - 1 AS i
         FROM (SELECT seg, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS p FROM span)),
coh AS (SELECT seg, u, MIN(p) AS c FROM act GROUP BY seg, u)"""

_PANEL = """
panel AS (
  SELECT coh.seg, coh.u, axis.p, axis.i, COALESCE(act.cur, 0) AS cur, act.cur IS NOT NULL AS active
  FROM coh JOIN axis ON axis.seg IS NOT DISTINCT FROM coh.seg AND axis.p >= coh.c
  LEFT JOIN act ON act.seg IS NOT DISTINCT FROM coh.seg AND act.u = coh.u AND act.p = axis.p),
lagged AS (
  SELECT *, lag(cur) OVER (PARTITION BY seg, u ORDER BY p) AS prev,
            lag(active) OVER (PARTITION BY seg, u ORDER BY p) AS was
  FROM panel),
comp AS (
  SELECT seg, p,
    SUM(cur) AS total,
    SUM(CASE WHEN was IS NULL THEN cur ELSE 0 END) AS new,
    SUM(CASE WHEN active AND NOT was THEN cur ELSE 0 END) AS resurrected,
    SUM(CASE WHEN active AND was THEN greatest(cur - prev, 0) ELSE 0 END) AS expansion,
    SUM(CASE WHEN active AND was THEN least(cur - prev, 0) ELSE 0 END) AS contraction,
    SUM(CASE WHEN active AND was THEN least(cur, prev) ELSE 0 END) AS retained,
    SUM(CASE WHEN was AND NOT active THEN -prev ELSE 0 END) AS churned
  FROM lagged GROUP BY seg, p)"""

COMPONENTS = ("total", "new", "resurrected", "expansion", "contraction", "retained", "churned")


def _num(expr: str, kind: str) -> str:
    return f"CAST({expr} AS {'BIGINT' if kind == 'count' else 'DOUBLE'})"


def finite(expr: str) -> str:
    """``expr`` as DOUBLE, NULL unless finite; negative zero made positive."""
    return f"(CASE WHEN isfinite(CAST({expr} AS DOUBLE)) THEN CAST({expr} AS DOUBLE) + 0.0 END)"


def ratio(num: str, den: str) -> str:
    return finite(f"CAST({num} AS DOUBLE) / nullif(CAST({den} AS DOUBLE), 0)")


def _ratios(rate_base: str = "own") -> dict[str, str]:
    w = "OVER (PARTITION BY seg ORDER BY p)"
    lag_total = f"lag(total) {w}"
    out: dict[str, str] = {}
    if rate_base == "own":
        for c in ("new", "resurrected", "expansion", "contraction", "retained", "churned"):
            out[f"{c}_rate"] = ratio(c, f"lag({c}) {w}")
    else:
        for c in ("new", "resurrected", "expansion", "retained"):
            out[f"{c}_rate"] = ratio(c, lag_total)
        out["contraction_rate"] = ratio("-contraction", lag_total)
        out["churned_rate"] = ratio("-churned", lag_total)
    out["growth_rate"] = finite(
        f"{out['new_rate']} + {out['resurrected_rate']} + {out['expansion_rate']} - {out['contraction_rate']} - {out['churned_rate']}"
    )
    out["gross_retention"] = ratio("retained", lag_total)
    out["quick_ratio"] = ratio("new + resurrected + expansion", "-(churned + contraction)")
    out["net_churn"] = ratio("-(churned + contraction + resurrected + expansion)", lag_total)
    return out


def growth_sql(
    columns: list[str],
    source=ACTION_SOURCE,
    grain: str = "m",
    kind: str = "count",
    segment: str = "0",
    segment_name: str | None = None,
    extra_where: str = "TRUE",
    from_sql: str | None = None,
    calendar: bool = False,
    rate_base: str = "own",
    acquisition_only: bool = False,
) -> str:
    """Growth report over a dense panel, selecting ``columns``."""
    ratios = _ratios(rate_base)
    exprs = {"period": "p", "period_label": label_sql("p", grain)}
    for c in COMPONENTS:
        exprs[c] = _num(c, kind)
    exprs.update(ratios)
    if segment_name:
        exprs[segment_name] = "seg"
    body = "WITH " + events_cte(source, grain, segment, extra_where, from_sql) + "," + (_CALENDAR_AXIS if calendar else _CORE) + "," + _PANEL
    base = "(SELECT * FROM comp WHERE new > 0)" if acquisition_only else "comp"
    select = ", ".join(f"{exprs[c]} AS {c}" for c in columns)
    return f"{body}\nSELECT {select} FROM {base} AS comp"


_CELLS = """
cells AS (SELECT coh.seg, coh.c, act.p, COUNT(*) AS uu, SUM(act.cur) AS total
          FROM act JOIN coh ON act.seg IS NOT DISTINCT FROM coh.seg AND act.u = coh.u GROUP BY coh.seg, coh.c, act.p),
grid AS (SELECT k.seg, k.c, axis.p, axis.i - ci.i AS period_num
         FROM (SELECT DISTINCT seg, c FROM coh) k
         JOIN axis ci ON ci.seg IS NOT DISTINCT FROM k.seg AND ci.p = k.c
         JOIN axis ON axis.seg IS NOT DISTINCT FROM k.seg AND axis.p >= k.c),
tab AS (SELECT grid.seg, grid.c AS cohort, grid.p AS period, grid.period_num, cells.uu AS unique_users, cells.total
        FROM grid LEFT JOIN cells ON cells.seg IS NOT DISTINCT FROM grid.seg AND cells.c = grid.c AND cells.p = grid.p),
met AS (
  SELECT *,
    first_value(total) OVER wc AS f_total,
    first_value(unique_users) OVER wc AS f_users,
    CASE WHEN total IS NOT NULL THEN SUM(total) OVER (wc ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS accum
  FROM tab WINDOW wc AS (PARTITION BY seg, cohort ORDER BY period_num)),
met2 AS (SELECT *, CAST(total AS DOUBLE) / nullif(unique_users, 0) AS per_user FROM met),
met3 AS (SELECT *, first_value(per_user) OVER (PARTITION BY seg, cohort ORDER BY period_num) AS f_per_user FROM met2)"""

_ZERO_CELLS = _CELLS.replace(
    "cells.uu AS unique_users, cells.total",
    "COALESCE(cells.uu, 0) AS unique_users, COALESCE(cells.total, 0) AS total",
)


def cohort_sql(
    columns: list[str],
    source=ACTION_SOURCE,
    grain: str = "m",
    kind: str = "count",
    segment: str = "0",
    segment_name: str | None = None,
    extra_where: str = "TRUE",
    from_sql: str | None = None,
    empty_zero: bool = False,
) -> str:
    """Cohort table in long form, selecting ``columns``."""
    exprs = {
        "cohort": "cohort",
        "period": "period",
        "period_num": "CAST(period_num AS BIGINT)",
        "total": _num("total", kind),
        "perc_total": ratio("total", "f_total"),
        "churn_total": _num("f_total - total", kind),
        "perc_churn_total": ratio("f_total - total", "f_total"),
        "accum": _num("accum", kind),
        "perc_accum": ratio("accum", "f_total"),
        "unique_users": "CAST(unique_users AS BIGINT)",
        "perc_unique_users": ratio("unique_users", "f_users"),
        "churn_unique": "CAST(f_users - unique_users AS BIGINT)",
        "perc_churn_unique": ratio("f_users - unique_users", "f_users"),
        "per_user": finite("per_user"),
        "perc_per_user": ratio("per_user", "f_per_user"),
    }
    if segment_name:
        exprs[segment_name] = "seg"
    body = "WITH " + events_cte(source, grain, segment, extra_where, from_sql) + "," + _CORE + "," + (_ZERO_CELLS if empty_zero else _CELLS)
    return f"{body}\nSELECT {', '.join(f'{exprs[c]} AS {c}' for c in columns)} FROM met3"


def buckets_sql(grain: str, label: bool = True) -> str:
    """Distinct action dates with their period and label."""
    period = period_sql("day", grain)
    label_grain = "d" if grain == "28d_fixed" else ("q" if grain == "q_shifted" else grain)
    return (
        f"SELECT day, {period} AS period, {label_sql(period, label_grain)} AS period_label "
        "FROM (SELECT DISTINCT CAST(acted_at AS DATE) AS day FROM user_actions WHERE acted_at IS NOT NULL)"
    )


GROWTH = ["period", *COMPONENTS]
RATES = ["new_rate", "resurrected_rate", "expansion_rate", "contraction_rate", "retained_rate", "churned_rate"]
FULL = [*GROWTH, *RATES, "growth_rate", "gross_retention", "quick_ratio", "net_churn"]
GRID = ["cohort", "period", "period_num"]
CONFIRM = f"action IS NOT NULL AND {clean_sql('action')} = 'confirm'"
CLEAN_ACTION = clean_sql("action")

BUCKET_DAY_SQL = buckets_sql("d")
BUCKET_WEEK_SQL = buckets_sql("7d")
BUCKET_28D_SQL = buckets_sql("28d")
BUCKET_28D_FIXED_ORIGIN_SQL = buckets_sql("28d_fixed")
BUCKET_MONTH_SQL = buckets_sql("m")
BUCKET_QUARTER_SQL = buckets_sql("q")
BUCKET_QUARTER_SHIFTED_SQL = buckets_sql("q_shifted")
BUCKET_WEEK_OF_MONTH_SQL = (
    "SELECT day, strftime(day, '%Y-%m') || '-w' || CAST(CASE WHEN day(day) >= 28 THEN 5 ELSE (day(day) + 6) // 7 END AS VARCHAR) "
    "AS period_label FROM (SELECT DISTINCT CAST(acted_at AS DATE) AS day FROM user_actions WHERE acted_at IS NOT NULL)"
)

MONTHLY_ACTION_GROWTH_SQL = growth_sql(FULL)
MONTHLY_CONFIRM_GROWTH_SQL = growth_sql(FULL, extra_where=CONFIRM)
MONTHLY_REVENUE_GROWTH_SQL = growth_sql(FULL, BOOKING_SOURCE, kind="amount")
DAILY_ACTION_COMPONENTS_SQL = growth_sql(GROWTH, grain="d")
MONTHLY_REVENUE_RECONCILIATION_SQL = (
    "WITH r AS (" + growth_sql(GROWTH, BOOKING_SOURCE, kind="amount") + ") SELECT period, total, "
    "new + retained + expansion + resurrected AS total_rebuilt, lag(total) OVER (ORDER BY period) AS previous_total, "
    "retained - churned - contraction AS previous_rebuilt FROM r"
)
MONTHLY_COMPONENT_RATES_SQL = growth_sql(["period", *RATES])
MONTHLY_GROWTH_RATE_SQL = growth_sql(["period", "growth_rate"])
MONTHLY_GROSS_RETENTION_SQL = growth_sql(["period", "gross_retention"])
MONTHLY_QUICK_RATIO_SQL = growth_sql(["period", "quick_ratio"])
MONTHLY_NET_CHURN_SQL = growth_sql(["period", "net_churn"])
ACQUISITION_ROWS_GROWTH_SQL = growth_sql([*GROWTH, "gross_retention", "quick_ratio", "net_churn"], acquisition_only=True)
DAILY_CALENDAR_REVENUE_COMPONENTS_SQL = growth_sql(GROWTH, BOOKING_SOURCE, grain="d", kind="amount", calendar=True)
PREVIOUS_TOTAL_RATES_SQL = growth_sql(
    ["period", "new_rate", "resurrected_rate", "expansion_rate", "retained_rate", "contraction_rate", "churned_rate", "growth_rate"],
    rate_base="previous_total",
)
FIRST_ARRIVALS_SQL = (
    "(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY action_id ORDER BY received_at) AS rn "
    "FROM user_actions) WHERE rn = 1) AS once"
)
MONTHLY_ACTION_GROWTH_ONCE_SQL = growth_sql([*GROWTH, "gross_retention", "quick_ratio"], from_sql=FIRST_ARRIVALS_SQL)
DAILY_ACTION_GROWTH_SQL = growth_sql(["period", "period_label", *COMPONENTS, "quick_ratio"], grain="d")
WEEKLY_ACTION_GROWTH_SQL = growth_sql(["period", "period_label", *COMPONENTS], grain="7d")
QUARTERLY_REVENUE_GROWTH_SQL = growth_sql(["period", "period_label", *COMPONENTS], BOOKING_SOURCE, grain="q", kind="amount")
GROWTH_BY_ACTION_SQL = growth_sql(
    ["action", *GROWTH], segment=CLEAN_ACTION, segment_name="action", extra_where="action IS NOT NULL"
)
GROWTH_BY_PLATFORM_SQL = growth_sql(
    ["platform", *GROWTH],
    segment=clean_sql("app_users.platform"),
    segment_name="platform",
    from_sql="user_actions LEFT JOIN app_users USING (user_id)",
)
REVENUE_GROWTH_BY_CHANNEL_SQL = growth_sql(
    ["channel", *GROWTH], BOOKING_SOURCE, kind="amount", segment=clean_sql("channel"), segment_name="channel"
)
REVENUE_GROWTH_BY_REGION_SQL = growth_sql(
    ["region", *GROWTH],
    BOOKING_SOURCE,
    kind="amount",
    segment="safe_places.region",
    segment_name="region",
    from_sql="bookings LEFT JOIN safe_places USING (place_id)",
)
WEEKLY_REVENUE_GROWTH_SQL = growth_sql(
    [*GROWTH, "gross_retention", "quick_ratio", "net_churn"], BOOKING_SOURCE, grain="7d", kind="amount"
)
ACTION_GROWTH_28D_SQL = growth_sql(GROWTH, grain="28d")
LATEST_BOOKINGS_SQL = (
    "(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY updated_at DESC) AS rn "
    "FROM bookings) WHERE rn = 1) AS cur"
)
CURRENT_BOOKINGS_REVENUE_GROWTH_SQL = growth_sql(GROWTH, BOOKING_SOURCE, kind="amount", from_sql=LATEST_BOOKINGS_SQL)


def compound_sql(source, kind: str, periods: int, grain: str = "m", extra_where: str = "TRUE", label: bool = True) -> str:
    name = f"C{'M' if grain == 'm' else grain.upper()}GR{periods}"
    cte = events_cte(source, grain, "0", extra_where)
    lab = f"{label_sql('p', grain)} AS period_label, " if label else ""
    growth = finite(f"power(CAST(total AS DOUBLE) / nullif(CAST(lag(total, {periods}) OVER (ORDER BY p) AS DOUBLE), 0), 1.0 / {periods}) - 1")
    return (
        f"WITH {cte}, t AS (SELECT p, SUM(v) AS total FROM ev GROUP BY p) "
        f"SELECT p AS period, {lab}{_num('total', kind)} AS total, {growth} AS {name} FROM t"
    )


WEEKLY_COMPOUND_GROWTH_SQL = compound_sql(ACTION_SOURCE, "count", 4, "7d", label=False)
MONTHLY_ACTION_COMPOUND_GROWTH_SQL = compound_sql(ACTION_SOURCE, "count", 3)
MONTHLY_CONFIRM_COMPOUND_GROWTH_SQL = compound_sql(ACTION_SOURCE, "count", 2, extra_where=CONFIRM)
MONTHLY_REVENUE_COMPOUND_GROWTH_SQL = compound_sql(BOOKING_SOURCE, "amount", 3)

_STACK = ("new", "resurrected", "expansion", "churned", "contraction")
_OFFSETS = {"new": "0", "resurrected": "new", "expansion": "new + resurrected", "churned": "0", "contraction": "churned"}
GROWTH_STACK_SQL = (
    "WITH r AS (" + growth_sql([*GROWTH, "gross_retention", "quick_ratio", "net_churn"]) + ") "
    + " UNION ALL ".join(
        f"SELECT period, '{c}' AS component, {c} AS value, CAST({_OFFSETS[c]} AS BIGINT) AS offset, gross_retention, quick_ratio, net_churn FROM r"
        for c in _STACK
    )
)

LIFECYCLE_STATUS_COUNTS_SQL = (
    "WITH " + events_cte() + "," + _CORE + "," + _PANEL.split(",\ncomp AS")[0] + """
SELECT p AS period,
  CAST(SUM(CASE WHEN was IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS new_users,
  CAST(SUM(CASE WHEN active AND was THEN 1 ELSE 0 END) AS BIGINT) AS continuing_users,
  CAST(SUM(CASE WHEN active AND NOT was THEN 1 ELSE 0 END) AS BIGINT) AS resurrected_users,
  CAST(SUM(CASE WHEN NOT active AND was THEN 1 ELSE 0 END) AS BIGINT) AS churned_users,
  CAST(SUM(CASE WHEN NOT active AND NOT was THEN 1 ELSE 0 END) AS BIGINT) AS dormant_users,
  CAST(SUM(CASE WHEN active THEN 1 ELSE 0 END) AS BIGINT) AS active_users
FROM lagged GROUP BY p"""
)

PERIOD_USER_COUNTS_SQL = (
    "WITH " + events_cte() + "," + _CORE + """
SELECT act.p AS period, CAST(count_if(coh.c = act.p) AS BIGINT) AS new_users, CAST(COUNT(*) AS BIGINT) AS active_users,
       CAST(SUM(act.n) AS BIGINT) AS events
FROM act JOIN coh USING (seg, u) GROUP BY act.p"""
)

USER_PERIOD_ACTIVITY_SQL = (
    "WITH " + events_cte(BOOKING_SOURCE) + "," + _CORE + """
SELECT u AS user_id, p AS period, CAST(n AS BIGINT) AS bookings, CAST(cur AS DOUBLE) AS amount FROM act"""
)

USER_PERIOD_PANEL_SQL = (
    "WITH " + events_cte() + "," + _CORE + "," + _PANEL.split(",\nlagged AS")[0] + """
SELECT panel.u AS user_id, panel.p AS period, CAST(COALESCE(act.n, 0) AS BIGINT) AS events, panel.active
FROM panel LEFT JOIN act ON act.u = panel.u AND act.p = panel.p"""
)

USER_LIFECYCLE_STATUS_SQL = (
    "WITH " + events_cte() + "," + _CORE + "," + _PANEL.split(",\ncomp AS")[0] + """
SELECT u AS user_id, p AS period,
  CASE WHEN was IS NULL THEN 'new' WHEN active AND was THEN 'continuing' WHEN active THEN 'resurrected'
       WHEN was THEN 'churned' ELSE 'dormant' END AS status
FROM lagged"""
)

USER_AMOUNT_CHANGE_SQL = (
    "WITH " + events_cte(BOOKING_SOURCE) + "," + _CORE + "," + _PANEL.split(",\ncomp AS")[0] + """
SELECT u AS user_id, p AS period, CAST(cur AS DOUBLE) AS cur, CAST(prev AS DOUBLE) AS prev,
  CAST(cur - prev AS DOUBLE) AS change, CAST(COALESCE(sign(cur - prev), 0) AS INTEGER) AS change_sign,
  CAST(CASE WHEN prev IS NOT NULL THEN least(cur, prev) END AS DOUBLE) AS retained
FROM lagged"""
)

COHORT_GRID_SQL = cohort_sql(GRID)
COHORT_UNIQUE_USERS_SQL = cohort_sql([*GRID, "unique_users", "perc_unique_users"])
COHORT_REVENUE_SQL = cohort_sql([*GRID, "total", "perc_total"], BOOKING_SOURCE, kind="amount")
COHORT_REVENUE_CHURN_SQL = cohort_sql([*GRID, "total", "churn_total", "perc_churn_total"], BOOKING_SOURCE, kind="amount")
COHORT_USER_CHURN_SQL = cohort_sql([*GRID, "unique_users", "churn_unique", "perc_churn_unique"])
COHORT_LIFETIME_VALUE_SQL = cohort_sql([*GRID, "total", "accum", "perc_accum"], BOOKING_SOURCE, kind="amount")
COHORT_REVENUE_PER_USER_SQL = cohort_sql([*GRID, "unique_users", "total", "per_user", "perc_per_user"], BOOKING_SOURCE, kind="amount")
COHORT_EMPTY_AS_ZERO_SQL = cohort_sql(
    [*GRID, "unique_users", "total", "churn_unique", "perc_unique_users", "perc_churn_unique", "perc_total"], empty_zero=True
)
ACTIVITY_COHORTS_SQL = cohort_sql(
    [*GRID, "total", "perc_total", "churn_total", "perc_churn_total", "unique_users", "perc_unique_users",
     "churn_unique", "perc_churn_unique", "per_user", "perc_per_user"]
)
REVENUE_COHORTS_SQL = cohort_sql(
    [*GRID, "total", "perc_total", "churn_total", "perc_churn_total", "accum", "perc_accum",
     "unique_users", "perc_unique_users", "per_user", "perc_per_user"],
    BOOKING_SOURCE,
    kind="amount",
)
WEEKLY_USER_RETENTION_SQL = cohort_sql([*GRID, "unique_users", "perc_unique_users"], grain="7d")
QUARTERLY_RETENTION_BY_ACTION_SQL = cohort_sql(
    ["action", *GRID, "unique_users", "perc_unique_users"],
    grain="q",
    segment=CLEAN_ACTION,
    segment_name="action",
    extra_where="action IS NOT NULL",
)
COHORTS_BY_COUNTRY_SQL = cohort_sql(
    ["country", *GRID, "unique_users", "perc_unique_users"],
    segment="upper(regexp_replace(app_users.country, '^" + _EDGE + "|" + _EDGE + "$', '', 'g'))",
    segment_name="country",
    from_sql="user_actions LEFT JOIN app_users USING (user_id)",
)
COHORT_SIZES_SQL = (
    "WITH " + events_cte() + "," + _CORE + "\nSELECT c AS cohort, CAST(COUNT(*) AS BIGINT) AS cohort_size FROM coh GROUP BY c"
)
COHORT_AGE_TRENDS_SQL = cohort_sql(["period_num", "cohort", "accum"], BOOKING_SOURCE, kind="amount")
COHORT_TRENDS_SQL = (
    "WITH t AS (" + cohort_sql([*GRID, "perc_total"], BOOKING_SOURCE, kind="amount") + ") "
    "SELECT strftime(cohort, '%Y-%m') AS series, period_num, perc_total AS value FROM t "
    "UNION ALL SELECT 'mean' AS series, period_num, avg(perc_total) AS value FROM t GROUP BY period_num"
)
COHORT_HEATMAP_CELLS_SQL = (
    "WITH t AS (" + cohort_sql([*GRID, "unique_users", "perc_unique_users"]) + "), "
    "s AS (SELECT cohort, unique_users AS cohort_size FROM t WHERE period_num = 0) "
    "SELECT t.cohort, t.period_num, t.perc_unique_users AS value, CAST(s.cohort_size AS BIGINT) AS cohort_size, "
    "CASE WHEN t.perc_unique_users IS NOT NULL THEN CAST(CAST(round_even(t.perc_unique_users * 100, 0) AS BIGINT) AS VARCHAR) || '%' END AS display_text, "
    "CASE WHEN t.perc_unique_users IS NOT NULL THEN least(greatest(t.perc_unique_users, 0.0), 2.0) END AS colour_value "
    "FROM t JOIN s USING (cohort)"
)
# Revenue per paying user: text has three decimals when the mean over all
# cells is below 5, otherwise it is a whole number.
REVENUE_HEATMAP_CELLS_SQL = (
    "WITH t AS (" + cohort_sql([*GRID, "unique_users", "per_user"], BOOKING_SOURCE, kind="amount") + "), "
    "s AS (SELECT cohort, unique_users AS cohort_size FROM t WHERE period_num = 0), "
    "m AS (SELECT avg(per_user) AS mean_value FROM t) "
    "SELECT t.cohort, t.period_num, CAST(t.per_user AS DOUBLE) AS value, CAST(s.cohort_size AS BIGINT) AS cohort_size, "
    "CASE WHEN t.per_user IS NULL THEN NULL "
    "WHEN m.mean_value < 5 THEN printf('%.3f', round_even(t.per_user, 3)) "
    "ELSE CAST(CAST(round_even(t.per_user, 0) AS BIGINT) AS VARCHAR) END AS display_text, "
    "CAST(t.per_user AS DOUBLE) AS colour_value "
    "FROM t LEFT JOIN s USING (cohort) CROSS JOIN m"
)
COHORT_LTV_PER_USER_SQL = (
    "WITH t AS (" + cohort_sql([*GRID, "accum", "unique_users"], BOOKING_SOURCE, kind="amount") + "), "
    "s AS (SELECT cohort, unique_users AS cohort_size FROM t WHERE period_num = 0) "
    "SELECT t.cohort, t.period, t.period_num, t.accum, CAST(s.cohort_size AS BIGINT) AS cohort_size, "
    + ratio("t.accum", "s.cohort_size") + " AS ltv_per_user FROM t LEFT JOIN s USING (cohort)"
)
COHORT_CUSTOM_METRIC_SQL = (
    "WITH g AS (" + COHORT_GRID_SQL + "), "
    "m AS (SELECT CAST(cohort AS DATE) AS cohort, CAST(period AS DATE) AS period, value FROM cohort_kpis "
    "WHERE kpi_name = 'avg_session_minutes'), "
    "b AS (SELECT cohort, CASE WHEN COUNT(*) = 1 THEN MIN(value) END AS base FROM m WHERE period = cohort GROUP BY cohort), "
    "j AS (SELECT COALESCE(g.cohort, m.cohort) AS cohort, COALESCE(g.period, m.period) AS period, g.period_num, m.value "
    "FROM g FULL OUTER JOIN m ON g.cohort = m.cohort AND g.period = m.period) "
    "SELECT j.cohort, j.period, j.period_num, j.value, " + ratio("j.value", "b.base") + " AS perc_value "
    "FROM j LEFT JOIN b ON b.cohort = j.cohort"
)
COHORT_VARIETY_SQL = (
    "WITH " + events_cte(("user_actions", "user_id", "acted_at", clean_sql("action"), "user_id IS NOT NULL AND acted_at IS NOT NULL")) + ", "
    "coh AS (SELECT u, MIN(p) AS c FROM ev GROUP BY u), "
    "pu AS (SELECT ev.u, coh.c, ev.p, COUNT(DISTINCT ev.v) AS kinds FROM ev JOIN coh USING (u) GROUP BY ev.u, coh.c, ev.p), "
    "cell AS (SELECT c, p, avg(kinds) AS variety FROM pu GROUP BY c, p), "
    "g AS (" + COHORT_GRID_SQL + "), "
    "j AS (SELECT g.cohort, g.period, g.period_num, cell.variety FROM g LEFT JOIN cell ON cell.c = g.cohort AND cell.p = g.period) "
    "SELECT cohort, period, period_num, variety, " + ratio("variety", "first_value(variety) OVER (PARTITION BY cohort ORDER BY period_num)")
    + " AS perc_variety FROM j"
)
COHORT_VECTORS_SQL = (
    "WITH t AS (" + cohort_sql([*GRID, "total"]) + "), "
    "ax AS (SELECT DISTINCT period FROM t), k AS (SELECT DISTINCT cohort FROM t), "
    "full_grid AS (SELECT k.cohort, ax.period, t.total FROM k CROSS JOIN ax LEFT JOIN t ON t.cohort = k.cohort AND t.period = ax.period) "
    "SELECT cohort, list(total ORDER BY period) AS totals FROM full_grid GROUP BY cohort"
)

COLUMN_CARDINALITY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(COUNT(DISTINCT {c}) AS BIGINT) AS distinct_values FROM user_actions"
    for c in ("action_id", "user_id", "acted_at", "action", "sighting_id", "lat", "lon", "app_version", "received_at", "payload")
)
PREVIEW_ROWS_SQL = "SELECT * FROM user_actions ORDER BY action_id, received_at LIMIT 5"
ACTIVITY_BY_MONTH_SQL = (
    "SELECT CAST(month(acted_at) AS INTEGER) AS month, CAST(COUNT(*) AS BIGINT) AS total_interactions FROM user_actions "
    "WHERE user_id IS NOT NULL AND acted_at IS NOT NULL GROUP BY 1"
)
ACTIVITY_BY_MONTH_ACTION_SQL = (
    "WITH c AS (SELECT CAST(month(acted_at) AS INTEGER) AS month, " + CLEAN_ACTION + " AS a FROM user_actions "
    "WHERE user_id IS NOT NULL AND acted_at IS NOT NULL AND action IS NOT NULL) "
    "SELECT month, " + ", ".join(
        f"CAST(nullif(count_if(a = '{a}'), 0) AS BIGINT) AS {a}" for a in ("browse", "confirm", "report", "share")
    ) + " FROM c GROUP BY month"
)
REVENUE_BY_MONTH_SQL = (
    "SELECT CAST(month(booked_at) AS INTEGER) AS month, CAST(COALESCE(SUM(CASE WHEN NOT isnan(amount) "
    "THEN CAST(amount AS DECIMAL(38,6)) END), 0) AS DOUBLE) AS revenue FROM bookings GROUP BY 1"
)
EVENT_UNITS_SQL = (
    "SELECT booking_id, user_id, CAST(date_trunc('month', booked_at) AS DATE) AS period, "
    "CASE WHEN amount IS NULL OR isnan(amount) THEN 0.0 ELSE amount END AS units FROM bookings WHERE user_id IS NOT NULL"
)
TAG_COHORTS_SQL = (
    "WITH c AS (SELECT *, CAST(date_trunc('month', acted_at) AS DATE) AS period FROM user_actions "
    "WHERE user_id IS NOT NULL AND acted_at IS NOT NULL) "
    "SELECT action_id, user_id, acted_at, action, received_at, period, MIN(period) OVER (PARTITION BY user_id) AS cohort FROM c"
)
PERIOD_AXIS_SQL = (
    "WITH " + events_cte() + "," + _CORE + "\nSELECT p AS period, strftime(p, '%Y-%m') AS period_label, "
    "CAST(i AS BIGINT) AS period_index, p IN (SELECT c FROM coh) AS is_cohort FROM axis"
)
FIRST_ARRIVAL_ACTIONS_SQL = "SELECT * FROM " + FIRST_ARRIVALS_SQL
LATEST_BOOKING_VERSIONS_SQL = "SELECT * FROM " + LATEST_BOOKINGS_SQL
ACTION_DEFECT_COUNTS_SQL = (
    "WITH f AS (SELECT *, " + CLEAN_ACTION + " AS a FROM user_actions), n AS (SELECT COUNT(*) AS total FROM user_actions), "
    "d AS ("
    "SELECT 'null_user' AS defect, count_if(user_id IS NULL) AS rows FROM f UNION ALL "
    "SELECT 'null_time', count_if(acted_at IS NULL) FROM f UNION ALL "
    "SELECT 'unknown_action', count_if(a IS NULL OR a NOT IN ('browse', 'report', 'confirm', 'share')) FROM f UNION ALL "
    "SELECT 'out_of_span', count_if(acted_at < TIMESTAMP '2021-01-01' OR acted_at >= TIMESTAMP '2024-01-01' OR acted_at > received_at) FROM f UNION ALL "
    "SELECT 'repeat_delivery', COUNT(*) - COUNT(DISTINCT action_id) FROM f UNION ALL "
    "SELECT 'late_arrival', count_if(received_at > acted_at + INTERVAL 24 HOUR) FROM f) "
    "SELECT defect, CAST(rows AS BIGINT) AS rows, CAST(rows AS DOUBLE) / total AS share FROM d, n"
)
REPORTED_SIGHTINGS_BY_COHORT_SQL = (
    "WITH ev AS (SELECT user_id, CAST(date_trunc('month', acted_at) AS DATE) AS p, " + CLEAN_ACTION + " AS a, sighting_id "
    "FROM user_actions WHERE user_id IS NOT NULL AND acted_at IS NOT NULL), "
    "coh AS (SELECT user_id, MIN(p) AS c FROM ev GROUP BY user_id), "
    "m AS (SELECT coh.c AS cohort, ev.p AS period, CAST(COUNT(DISTINCT ev.sighting_id) AS BIGINT) AS reported_sightings "
    "FROM ev JOIN coh USING (user_id) WHERE ev.a = 'report' GROUP BY 1, 2), "
    "g AS (" + COHORT_GRID_SQL + "), "
    "j AS (SELECT COALESCE(g.cohort, m.cohort) AS cohort, COALESCE(g.period, m.period) AS period, g.period_num, "
    "m.reported_sightings FROM g FULL OUTER JOIN m ON g.cohort = m.cohort AND g.period = m.period), "
    "b AS (SELECT cohort, reported_sightings AS base FROM m WHERE period = cohort) "
    "SELECT j.cohort, j.period, j.period_num, j.reported_sightings, " + ratio("j.reported_sightings", "b.base")
    + " AS perc_reported_sightings FROM j LEFT JOIN b ON b.cohort = j.cohort"
)
FIXED_28D_REVENUE_GROWTH_SQL = growth_sql(GROWTH, BOOKING_SOURCE, grain="28d_fixed", kind="amount")
WEEKLY_GROWTH_BY_COUNTRY_SQL = growth_sql(
    ["country", *GROWTH],
    grain="7d",
    segment="upper(regexp_replace(app_users.country, '^" + _EDGE + "|" + _EDGE + "$', '', 'g'))",
    segment_name="country",
    from_sql="user_actions LEFT JOIN app_users USING (user_id)",
)

SIGNUP_ACTIVATION_SQL = f"""
WITH inside AS (
    SELECT u.user_id, date_trunc('month', signed_up_at)::DATE AS period,
        EXISTS (FROM user_actions a WHERE a.user_id = u.user_id AND acted_at >= signed_up_at
            AND acted_at < signed_up_at + INTERVAL 28 DAY) AS acted,
        EXISTS (FROM user_actions a WHERE a.user_id = u.user_id AND acted_at >= signed_up_at
            AND acted_at < signed_up_at + INTERVAL 28 DAY AND {clean_sql('action')} IN ('report', 'confirm')) AS contributed,
        EXISTS (FROM bookings b WHERE b.user_id = u.user_id AND booked_at >= signed_up_at
            AND booked_at < signed_up_at + INTERVAL 28 DAY) AS paid
    FROM app_users u)
SELECT period, count(*) AS signups, count_if(acted) AS acted, count_if(contributed) AS contributed, count_if(paid) AS paid,
    count_if(acted) / count(*) AS acted_rate, count_if(contributed) / count(*) AS contributed_rate, count_if(paid) / count(*) AS paid_rate
FROM inside GROUP BY period
"""

REVENUE_CONCENTRATION_SQL = """
WITH spent AS (
    SELECT date_trunc('month', booked_at)::DATE AS period, user_id,
        sum(CASE WHEN amount IS NULL OR isnan(amount) THEN 0 ELSE amount END::DECIMAL(38, 6)) AS units
    FROM bookings WHERE user_id IS NOT NULL AND booked_at IS NOT NULL GROUP BY ALL),
tenths AS (SELECT *, ntile(10) OVER (PARTITION BY period ORDER BY units DESC) AS tenth FROM spent),
sums AS (SELECT period, tenth, count(*) AS users, sum(units)::DOUBLE AS revenue FROM tenths GROUP BY ALL)
SELECT period, tenth, users, revenue, revenue / nullif(sum(revenue) OVER (PARTITION BY period), 0) AS revenue_share,
    sum(revenue) OVER (PARTITION BY period ORDER BY tenth) / nullif(sum(revenue) OVER (PARTITION BY period), 0) AS cumulative_share
FROM sums
"""

SESSION_MINUTES_BY_COHORT_SQL = """
WITH acts AS (
    SELECT DISTINCT user_id, date_trunc('month', acted_at)::DATE AS period
    FROM user_actions WHERE user_id IS NOT NULL AND acted_at IS NOT NULL),
users AS (SELECT user_id, min(period) AS cohort FROM acts GROUP BY user_id),
axis AS (SELECT period, row_number() OVER (ORDER BY period) AS i FROM (SELECT DISTINCT period FROM acts)),
grid AS (
    SELECT c.period AS cohort, p.period, p.i - c.i AS period_num
    FROM axis c JOIN axis p ON p.i >= c.i WHERE c.period IN (SELECT cohort FROM users)),
lengths AS (
    SELECT user_id, date_trunc('month', started_at)::DATE AS period, avg(epoch(ended_at - started_at) / 60) AS minutes
    FROM (SELECT DISTINCT session_id, user_id, started_at, ended_at FROM app_sessions)
    WHERE user_id IS NOT NULL AND ended_at >= started_at GROUP BY ALL),
cells AS (
    SELECT cohort, period, count(*) AS users, avg(minutes) AS avg_session_minutes
    FROM lengths JOIN users USING (user_id) GROUP BY ALL)
SELECT cohort, period, period_num, cells.users, cells.avg_session_minutes,
    cells.avg_session_minutes / nullif(own.avg_session_minutes, 0) AS perc_avg_session_minutes
FROM grid FULL JOIN cells USING (cohort, period)
LEFT JOIN (SELECT cohort, avg_session_minutes FROM cells WHERE cohort = period) own USING (cohort)
"""

_PAIRED_MONTHS_SQL = """
{kind}_months AS (SELECT period, lag(period) OVER (ORDER BY period) AS before FROM (SELECT DISTINCT period FROM {kind})),
{kind}_moves AS (
    SELECT m.period, sum(least(c.units, p.units)) FILTER (c.user_id = p.user_id) AS kept,
        sum(CASE WHEN p.user_id IS NULL THEN c.units WHEN c.user_id IS NOT NULL THEN greatest(c.units - p.units, 0) END) AS gained,
        sum(CASE WHEN c.user_id IS NULL THEN p.units WHEN p.user_id IS NOT NULL THEN greatest(p.units - c.units, 0) END) AS lost
    FROM {kind}_months m
    JOIN (SELECT DISTINCT user_id AS u, period AS at FROM {kind}) x ON x.at IN (m.period, m.before)
    LEFT JOIN {kind} c ON c.user_id = u AND c.period = m.period
    LEFT JOIN {kind} p ON p.user_id = u AND p.period = m.before
    WHERE m.before IS NOT NULL AND (x.at = m.period OR c.user_id IS NULL) GROUP BY m.period),
{kind}_scores AS (
    SELECT m.period, s.users, s.units, gained / nullif(lost, 0) AS quick, coalesce(kept, 0) / nullif(b.units, 0) AS retention
    FROM {kind}_months m
    JOIN (SELECT period, count(*) AS users, sum(units) AS units FROM {kind} GROUP BY period) s USING (period)
    LEFT JOIN (SELECT period AS before, sum(units) AS units FROM {kind} GROUP BY period) b USING (before)
    LEFT JOIN {kind}_moves v USING (period))
"""

PRODUCT_SCORECARD_SQL = f"""
WITH act AS (
    SELECT user_id, date_trunc('month', acted_at)::DATE AS period, count(*)::DOUBLE AS units
    FROM (SELECT DISTINCT ON (action_id) * FROM user_actions ORDER BY action_id, received_at)
    WHERE user_id IS NOT NULL AND acted_at >= '2021-01-01' AND acted_at < '2024-01-01' AND acted_at <= received_at GROUP BY ALL),
pay AS (
    SELECT user_id, date_trunc('month', booked_at)::DATE AS period,
        sum(CASE WHEN amount IS NULL OR isnan(amount) THEN 0 ELSE amount END::DECIMAL(38, 6))::DOUBLE AS units
    FROM (SELECT DISTINCT ON (booking_id) * FROM bookings ORDER BY booking_id, updated_at DESC)
    WHERE user_id IS NOT NULL AND booked_at IS NOT NULL GROUP BY ALL),
{_PAIRED_MONTHS_SQL.format(kind='act')}, {_PAIRED_MONTHS_SQL.format(kind='pay')}
SELECT period, coalesce(a.users, 0) AS active_users, coalesce(a.units, 0)::BIGINT AS actions, a.quick AS actions_quick_ratio,
    a.retention AS actions_gross_retention, coalesce(p.users, 0) AS paying_users, coalesce(p.units, 0) AS revenue,
    p.quick AS revenue_quick_ratio, p.retention AS revenue_gross_retention
FROM act_scores a FULL JOIN pay_scores p USING (period)
"""
