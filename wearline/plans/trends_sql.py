"""SQL reference queries for the trend jobs."""

from wearline.plans.common_sql import EVENTS
from wearline.plans.reliability_sql import RUNNING_EVENT_COUNT
from wearline.schema import ERRORS, FAILURES, MAINTENANCE

_DATE_SPINE = (
    "unnest(generate_series(min(datetime)::DATE, max(datetime)::DATE, INTERVAL 1 DAY))"
)


def _resample_query(log_names: tuple[str, ...], weight: str, measure: str) -> str:
    union_query = " UNION ALL ".join(
        f"""
        SELECT log_name, category, '{grain}' AS grain, period, coalesce(total, 0)::BIGINT AS {measure}
        FROM (SELECT DISTINCT log_name, strftime(calendar_day, '{date_format}') AS period FROM calendar)
        JOIN (SELECT DISTINCT log_name, category FROM used) USING (log_name)
        LEFT JOIN (SELECT log_name, category, strftime(datetime, '{date_format}') AS period, sum({weight}) AS total
                   FROM used GROUP BY ALL) USING (log_name, category, period)"""
        for grain, date_format in {"day": "%Y-%m-%d", "month": "%Y-%m"}.items()
    )
    return f"""
    WITH used AS (FROM ({RUNNING_EVENT_COUNT}) WHERE log_name IN {log_names}),
    calendar AS (SELECT log_name, {_DATE_SPINE} AS calendar_day FROM used GROUP BY log_name)
    {union_query}"""


RESAMPLE_COUNTS = _resample_query(("error", "failure", "maint"), "1", "events")

RESAMPLE_SUM = _resample_query(("error", "failure"), "occurrence", "occurrence_sum")

_COUNTS = ", ".join(
    f"count(*) FILTER (log_name = '{log.name}' AND category = '{category}') AS {name}"
    for log in (MAINTENANCE, ERRORS, FAILURES)
    for name, category in log.count_columns.items()
)

ALIGN_EVENT_SERIES = f"""
SELECT period, {_COUNTS}
FROM (SELECT DISTINCT strftime(calendar_day, '%Y-%m') AS period
      FROM (SELECT {_DATE_SPINE} AS calendar_day FROM {EVENTS}))
LEFT JOIN {EVENTS} ON strftime(datetime, '%Y-%m') = period
GROUP BY period
"""
