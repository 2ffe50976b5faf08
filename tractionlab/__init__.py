"""tractionlab: growth accounting and cohort analysis of event logs on Spark.

Given any table of user events or payments, compute where each period's
activity or revenue comes from (new, resurrected, expansion, contraction,
retained, churned, with growth rates, gross retention, quick ratio, net churn
and compound growth) and how user cohorts retain, churn and accumulate value,
by day, ISO week, four-week block, month or quarter, overall or per segment.

Every operator takes and returns Spark DataFrames and is built from Spark's
own expressions, so the plans run unchanged from a laptop to a cluster.
"""

from .functions.calendar import Grain
from .operators.cohorts import attach_metric, cohort_table, cohort_table_from_activity
from .operators.growth import (
    add_compound_growth,
    add_growth_ratios,
    compound_growth,
    growth_accounting,
    growth_components,
    growth_components_from_activity,
)
from .operators.activity import tag_cohorts, user_period_activity
from .operators.keys import lookup_join
from .spec import EventSpec

__all__ = [
    "EventSpec",
    "Grain",
    "add_compound_growth",
    "add_growth_ratios",
    "attach_metric",
    "cohort_table",
    "cohort_table_from_activity",
    "compound_growth",
    "growth_accounting",
    "growth_components",
    "growth_components_from_activity",
    "lookup_join",
    "tag_cohorts",
    "user_period_activity",
]
