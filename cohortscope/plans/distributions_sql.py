"""DuckDB SQL equivalents of the ``distributions`` queries."""

from cohortscope.clinical import TOP_NUMERIC_FEATURES, NUMERIC_FEATURES
from cohortscope.plans.inputs_sql import IMPUTED_CTE, MARKERS_CTE, unpivot_subquery


def histogram_cte(key: str, num_bins: int) -> str:
    """Build the ``binned`` CTE: a histogram of ``v`` per ``key`` from the ``readings`` CTE."""
    return f"""ranges AS (
    SELECT {key}, if(min(v) = max(v), 0.5, 0) AS pad, min(v) - pad AS lo, max(v) + pad AS hi
    FROM readings GROUP BY {key}
), edges AS (
    SELECT {key}, i::INT AS bin_no, i * ((hi - lo) / {num_bins}) + lo AS lower_edge,
           if(i + 1 = {num_bins}, hi, (i + 1) * ((hi - lo) / {num_bins}) + lo) AS upper_edge
    FROM (SELECT *, unnest(range({num_bins})) AS i FROM ranges)
), binned AS (
    SELECT {key}, bin_no, lower_edge, upper_edge,
           count(*) FILTER (v >= lower_edge AND (v < upper_edge OR bin_no + 1 = {num_bins})) AS n_rows
    FROM edges JOIN readings USING ({key}) GROUP BY ALL)"""


def density_query(source: str) -> str:
    """Build a query for the exact kernel density curves of ``v`` per feature and class."""
    return f"""
WITH readings AS (
    SELECT feature, heart_disease AS label, v, count(*) OVER (PARTITION BY feature) AS total
    FROM {source} WHERE isfinite(v) AND heart_disease IN (0, 1)
), curves AS (
    SELECT feature, label, stddev_samp(v) * pow(count(*), -0.2) AS h,
           min(v) - 3 * h AS lo, max(v) + 3 * h AS hi
    FROM readings GROUP BY feature, label HAVING min(v) < max(v)
), points AS (
    SELECT *, lo + point_no * (hi - lo) / 199 AS x
    FROM (SELECT *, unnest(range(200))::INT AS point_no FROM curves)
), heights AS (
    SELECT feature, label, point_no, x, h AS bandwidth,
           sum(exp(-pow((x - v) / h, 2) / 2) / (total * h * sqrt(2 * pi()))) AS density
    FROM points JOIN readings USING (feature, label) GROUP BY ALL)
SELECT * REPLACE (if(density < 1e-12, 0, density) AS density) FROM heights
"""


MEASURE_HISTOGRAMS = f"""
WITH {IMPUTED_CTE}, readings AS (FROM {unpivot_subquery("imputed", NUMERIC_FEATURES)} WHERE isfinite(v)),
{histogram_cte("feature", 20)}
SELECT * FROM binned
"""

MARKER_HISTOGRAMS = f"""
WITH {MARKERS_CTE}, readings AS (FROM markers), {histogram_cte("feature", 30)}
SELECT * FROM binned
"""

AGE_HISTOGRAM_BY_CLASS = f"""
WITH readings AS (
    SELECT heart_disease AS label, age::DOUBLE AS v
    FROM exams WHERE age IS NOT NULL AND heart_disease IN (0, 1)
), {histogram_cte("label", 20)}
SELECT * FROM binned JOIN (SELECT label, avg(v) AS mean_age FROM readings GROUP BY 1) USING (label)
"""

DENSITY_BY_CLASS = density_query(unpivot_subquery("exams", TOP_NUMERIC_FEATURES))
