"""DuckDB SQL equivalents of the LTV jobs, using their default parameters.

Retention curves are fitted by fine grid search and bisection; ARPU is computed row by row.
"""

from cohortspark.plans.revenue_sql import REALIZED_LTV
from cohortspark.plans.shared_sql import ACTIVE_DAYS, DISTINCT_EVENTS, MEMBERS, number

SHEET_DAY = f"""
CASE WHEN {number("num_day")} >= 1 THEN TRY_CAST(trunc({number("num_day")}) AS INT) END"""

_WITH_BLANKS = f"""(
    SELECT * FROM (
        SELECT row_id, cohort_id, {SHEET_DAY} AS num_day, {number("actual_rr")} AS actual_rr,
            {number("actual_arpu")} AS actual_arpu, note
        FROM ltv_input
    ) WHERE num_day IS NOT NULL
)"""

_WITH_ZEROS = f"""(
    SELECT * REPLACE (coalesce(actual_rr, 0) AS actual_rr, coalesce(actual_arpu, 0) AS actual_arpu)
    FROM {_WITH_BLANKS}
)"""

# CTEs that fit ``curves`` (cohort_id, a, b) to ``sheet`` (cohort_id, num_day, actual_rr).
_CURVES = """
points AS MATERIALIZED (
    SELECT cohort_id, (num_day - 1)::DOUBLE AS x, actual_rr AS y FROM sheet
    WHERE num_day > 1 AND actual_rr IS NOT NULL
),
grid AS (
    SELECT cohort_id, b, sum(y * unit_x ** b) ** 2 / sum(unit_x ** (2 * b)) AS explained
    FROM (
        SELECT *, x / if(b > 0, last_x, first_x) AS unit_x
        FROM (
            SELECT *, min(x) OVER cohort AS first_x, max(x) OVER cohort AS last_x,
                unnest([-20000, -4000, -800] || range(-240, 241) || [800, 4000, 20000]) / 20 AS b
            FROM points WINDOW cohort AS (PARTITION BY cohort_id)
        )
    )
    GROUP BY cohort_id, b HAVING count(DISTINCT x) > 1
    QUALIFY row_number() OVER (PARTITION BY cohort_id ORDER BY explained DESC, abs(b) DESC) = 1
),
search AS (
    SELECT cohort_id, b, 0 AS halvings FROM grid WHERE abs(b) <= 12
    UNION ALL
    SELECT cohort_id,
        b + 0.025 / 2 ** halvings * sign(sum(y * x ** b) * (
            sum(y * x ** b * ln(x)) * sum(x ** (2 * b))
                - sum(y * x ** b) * sum(x ** (2 * b) * ln(x))
        )),
        halvings + 1
    FROM search JOIN points USING (cohort_id) WHERE halvings < 48 GROUP BY cohort_id, b, halvings
),
curves AS (
    SELECT cohort_id, sum(y * x ** b) / sum(x ** (2 * b)) AS a, b
    FROM search JOIN points USING (cohort_id) WHERE halvings = 48 AND abs(b) < 10 GROUP BY ALL
)"""

# CTEs that build ``arpu``: ``sheet`` (row_id, cohort_id, num_day, actual_arpu) plus projected ARPU.
_ARPU = """
windowed AS MATERIALIZED (
    SELECT *, row_number() OVER days AS seq,
        coalesce(avg(actual_arpu) OVER (days ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), 0)
            AS trailing_arpu
    FROM sheet WINDOW days AS (PARTITION BY cohort_id ORDER BY num_day, row_id)
),
walk AS (
    SELECT cohort_id, seq, coalesce(actual_arpu, 0) AS predicted_arpu,
        predicted_arpu AS predicted_sum, predicted_arpu AS running_arpu
    FROM windowed WHERE seq = 1
    UNION ALL
    SELECT w.cohort_id, w.seq,
        trailing_arpu
            * if(actual_arpu IS NOT NULL AND running_arpu > 0, 2 - predicted_sum / running_arpu, 1)
            AS next_arpu,
        predicted_sum + next_arpu, running_arpu + coalesce(actual_arpu, 0)
    FROM walk JOIN windowed w ON w.cohort_id = walk.cohort_id AND w.seq = walk.seq + 1
),
arpu AS (SELECT * FROM windowed JOIN walk USING (cohort_id, seq))"""


def _projection_sql(sheet_sql: str) -> str:
    """Build a ``WITH`` clause whose final CTE, ``projection``, adds the projected columns."""
    return f"""
WITH RECURSIVE sheet AS MATERIALIZED {sheet_sql}, {_CURVES}, {_ARPU},
accumulated AS (
    SELECT *, sum(predicted_arpu * predicted_rr) OVER (PARTITION BY cohort_id ORDER BY seq)
        AS predicted_ltv
    FROM (
        SELECT *, CASE WHEN b IS NULL THEN coalesce(actual_rr, 0) WHEN num_day = 1 THEN 1
            ELSE a * (num_day - 1) ** b END AS predicted_rr
        FROM arpu LEFT JOIN curves USING (cohort_id)
    )
),
projection AS (
    SELECT *, arg_max(predicted_ltv, seq) OVER (PARTITION BY cohort_id) AS final_ltv,
        CASE WHEN final_ltv > 0 THEN 50 / 0.35 * predicted_ltv / final_ltv END AS required_ltv
    FROM accumulated
)"""


def _daily_curves_sql(keys: str) -> str:
    return f"""
WITH lived AS (
    SELECT *, unnest(range(1, 91))::INT AS num_day FROM {MEMBERS}
    WHERE reg_date BETWEEN DATE '2025-03-01' AND DATE '2026-01-31'
),
visits AS (
    SELECT v.user_id, d, coalesce(sum(amount), 0) AS spend
    FROM {ACTIVE_DAYS} v LEFT JOIN {DISTINCT_EVENTS} e ON e.user_id = v.user_id AND part_date = d
    WHERE d <= DATE '2026-01-31' GROUP BY ALL
)
SELECT {keys}, num_day,
    count(*) FILTER (reg_date + num_day - 1 <= DATE '2026-01-31') AS reached_users,
    count(d) AS active_users, active_users / nullif(reached_users, 0) AS actual_rr,
    CASE WHEN reached_users > 0 THEN coalesce(sum(spend)::DOUBLE / count(d), 0) END AS actual_arpu
FROM lived LEFT JOIN visits ON visits.user_id = lived.user_id AND d = reg_date + num_day - 1
GROUP BY {keys}, num_day
"""


_PROJECTED = "predicted_rr, predicted_arpu, predicted_ltv, required_ltv"

CLEAN_SHEETS = f"""
SELECT row_id, cohort_id,
    (row_number() OVER (PARTITION BY cohort_id ORDER BY num_day, row_id))::INT AS seq,
    num_day, actual_rr, actual_arpu, note
FROM {_WITH_ZEROS}
"""

RETENTION_FIT = f"""
WITH RECURSIVE sheet AS {_WITH_BLANKS}, {_CURVES},
sizes AS (
    SELECT cohort_id, count(x) AS fit_points, count(DISTINCT x) AS days
    FROM (SELECT DISTINCT cohort_id FROM sheet) LEFT JOIN points USING (cohort_id) GROUP BY ALL
)
SELECT cohort_id, fit_points,
    CASE WHEN days < 2 THEN 'too_few' WHEN b IS NULL THEN 'no_minimum' ELSE 'fitted' END
        AS fit_status,
    a, b
FROM sizes LEFT JOIN curves USING (cohort_id)
"""

RETENTION_BACKTEST = f"""
WITH RECURSIVE trials AS (
    SELECT [cohort_id, cutoff] AS cohort_id, num_day, actual_rr, num_day <= cutoff AS is_training
    FROM (SELECT *, unnest([7, 14, 30]) AS cutoff FROM {_WITH_BLANKS} WHERE actual_rr IS NOT NULL)
),
sheet AS (SELECT * FROM trials WHERE is_training), {_CURVES}
SELECT trials.cohort_id[1] AS cohort_id, trials.cohort_id[2]::INT AS cutoff_day,
    count(*) FILTER (is_training) AS train_points, count(*) FILTER (NOT is_training) AS test_points,
    sqrt(avg((a * (num_day - 1) ** b - actual_rr) ** 2) FILTER (NOT is_training)) AS rmse
FROM trials JOIN curves USING (cohort_id) WHERE num_day > 1
GROUP BY trials.cohort_id HAVING test_points > 0
"""

ARPU_PROJECTION = f"""
WITH RECURSIVE sheet AS {_WITH_BLANKS}, {_ARPU}
SELECT row_id, cohort_id, num_day, actual_arpu, trailing_arpu, running_arpu, predicted_arpu
FROM arpu
"""

LTV_FORECAST = f"""{_projection_sql(_WITH_ZEROS)}
SELECT row_id, cohort_id, num_day, actual_rr, actual_arpu, note, {_PROJECTED} FROM projection
"""

LTV_FORECAST_WITH_BLANKS = f"""{_projection_sql(_WITH_BLANKS)}
SELECT row_id, cohort_id, num_day, {_PROJECTED} FROM projection
"""

_TRUNCATED_SHEETS = f"""(
    SELECT row_id, [cohort_id, cutoff] AS cohort_id, num_day, rr * arpu AS earned,
        if(num_day <= cutoff, rr, NULL) AS actual_rr,
        if(num_day <= cutoff, arpu, NULL) AS actual_arpu
    FROM (
        SELECT row_id, cohort_id, num_day, actual_rr AS rr, actual_arpu AS arpu,
            unnest([7, 14, 30]) AS cutoff
        FROM {_WITH_BLANKS}
    )
    WHERE earned IS NOT NULL
)"""

LTV_BACKTEST = f"""{_projection_sql(_TRUNCATED_SHEETS)}
SELECT trial[1] AS cohort_id, trial[2]::INT AS cutoff_day, last_day, predicted_ltv, actual_ltv,
    (predicted_ltv - actual_ltv) / nullif(abs(actual_ltv), 0) AS relative_error
FROM (
    SELECT cohort_id AS trial, max(num_day) AS last_day, any_value(final_ltv) AS predicted_ltv,
        sum(earned) AS actual_ltv
    FROM projection GROUP BY ALL
)
WHERE last_day > trial[2]
"""

LTV_MILESTONES = f"""{_projection_sql(_WITH_ZEROS)}
SELECT cohort_id, milestone_day, num_day, {_PROJECTED}
FROM (SELECT *, unnest([1, 3, 7, 14, 30, 60, 90]) AS milestone_day FROM projection)
QUALIFY row_number() OVER (
    PARTITION BY cohort_id, milestone_day ORDER BY abs(num_day - milestone_day), seq
) = 1
"""

PAYBACK_SCENARIOS = f"""{_projection_sql(_WITH_ZEROS)}
SELECT cohort_id, ecpnu, net_rate,
    arg_min(num_day, seq) FILTER (predicted_ltv * net_rate >= ecpnu) AS payback_day,
    any_value(final_ltv) * net_rate / ecpnu AS return_ratio
FROM (
    SELECT *, unnest([0.35, 0.70]) AS net_rate
    FROM (SELECT *, unnest([10, 25, 50]) AS ecpnu FROM projection)
)
GROUP BY cohort_id, ecpnu, net_rate
"""

COHORT_CURVES = _daily_curves_sql("reg_month, country_name")

_COUNTRY_SHEETS = f"""(
    SELECT *, coalesce('=' || country_name, '') AS cohort_id, num_day AS row_id
    FROM ({_daily_curves_sql("country_name")}) WHERE reached_users > 0
)"""

COUNTRY_LTV = f"""{_projection_sql(_COUNTRY_SHEETS)}
SELECT country_name, num_day, {_PROJECTED} FROM projection
"""

PROJECTED_AND_REALIZED = f"""
SELECT r.country_name, milestone_day, sum(users)::BIGINT AS users,
    sum(revenue)::DOUBLE / sum(users) AS realized_ltv, predicted_ltv,
    predicted_ltv - realized_ltv AS gap
FROM ({REALIZED_LTV}) r JOIN ({COUNTRY_LTV}) p
    ON p.country_name IS NOT DISTINCT FROM r.country_name AND num_day = milestone_day
GROUP BY r.country_name, milestone_day, predicted_ltv
"""

LTV_SUMMARY = f"""{_projection_sql(_WITH_ZEROS)}
SELECT cohort_id, milestone_day, row_id, num_day, actual_rr, actual_arpu, note, {_PROJECTED}
FROM (SELECT *, unnest([1, 3, 7, 14, 30, 60, 90]) AS milestone_day FROM projection)
QUALIFY row_number() OVER (
    PARTITION BY cohort_id, milestone_day ORDER BY abs(num_day - milestone_day), seq
) = 1
"""
