"""DuckDB SQL equivalents of the exact profiling queries."""

from flowlens.plans.inputs_sql import FLOW_CELLS, LABEL, NAN_AS_NULL
from flowlens.schema import FEATURES

_TEXT_COLUMNS = (
    "flow_id",
    "source_ip",
    "destination_ip",
    "captured_at",
    "similar_http",
    "protocol",
    "attack_type",
)

_MISSING_CELLS = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, count(*) FILTER ({predicate}) AS n_missing FROM flows"
    for name, predicate in (
        *((name, f"{name} IS NULL") for name in _TEXT_COLUMNS),
        *((name, f"isnan({name}) IS NOT FALSE") for name in FEATURES),
    )
)

_BY_VARIANCE = f"""{FLOW_CELLS},
by_variance AS (
    SELECT feature, row_number() OVER (ORDER BY variance DESC NULLS LAST, feature)::INT AS rank_no, n_values, variance
    FROM (SELECT feature, count(*) FILTER (isfinite(value)) AS n_values,
                 var_samp(value ORDER BY value) FILTER (isfinite(value)) AS variance
          FROM cells GROUP BY feature)
),
ranked_cells AS (SELECT finite.*, rank_no FROM finite JOIN by_variance USING (feature))"""

_PAIRED_CELLS = f"""{_BY_VARIANCE},
charted AS (SELECT * FROM cells SEMI JOIN (FROM by_variance WHERE rank_no <= 40) USING (feature)),
paired AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, isfinite(a.value) AND isfinite(b.value) AS complete,
           if(complete, a.value, NULL) AS x, if(complete, b.value, NULL) AS y
    FROM charted a JOIN charted b USING (record_id)
)"""

_COEFFICIENTS = """feature_a, feature_b, count(x) AS n_pairs,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation"""

OVERVIEW = f"""
SELECT count(*) AS n_rows, {len(FEATURES) + len(_TEXT_COLUMNS)} AS n_columns, {len(FEATURES)} AS numeric_columns,
       {len(_TEXT_COLUMNS)} AS non_numeric_columns,
       (SELECT sum(n_missing)::BIGINT FROM ({_MISSING_CELLS})) AS n_missing_values,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT {", ".join(_TEXT_COLUMNS)}, {NAN_AS_NULL} FROM flows))
           AS n_duplicate_rows
FROM flows
"""

CLASS_DISTRIBUTION = f"""
SELECT label, n_rows, n_rows / sum(n_rows) OVER () AS share,
       row_number() OVER (ORDER BY n_rows DESC, label)::INT AS rank_no
FROM (SELECT {LABEL} AS label, count(*) AS n_rows FROM flows WHERE attack_type IS NOT NULL GROUP BY 1)
"""

MISSING_VALUES = f"""
SELECT *, row_number() OVER (ORDER BY n_missing DESC, column_name)::INT AS rank_no
FROM ({_MISSING_CELLS}) WHERE n_missing > 0
"""

FEATURE_SUMMARY = f"""
WITH {FLOW_CELLS}
SELECT feature, count(value) AS n_values, favg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
       quantile_cont(value, 0.25) AS q1, median(value) AS median, quantile_cont(value, 0.75) AS q3,
       max(value) AS max_value
FROM (SELECT feature, if(isfinite(value), value, NULL) AS value FROM cells) GROUP BY feature
"""

TOP_VARIANCES = f"WITH {_BY_VARIANCE} SELECT * FROM by_variance WHERE rank_no <= 40"

KEY_FIGURES = f"""
SELECT 'overview' AS section, item, value::DOUBLE AS value
FROM (UNPIVOT ({OVERVIEW}) ON COLUMNS(*) INTO NAME item VALUE value)
UNION ALL SELECT 'class', label, n_rows FROM ({CLASS_DISTRIBUTION})
UNION ALL SELECT 'missing', column_name, n_missing FROM ({MISSING_VALUES})
UNION ALL SELECT 'variance', feature, variance FROM ({TOP_VARIANCES}) WHERE variance IS NOT NULL
"""

PEARSON_MATRIX = f"WITH {_PAIRED_CELLS} SELECT {_COEFFICIENTS} FROM paired GROUP BY ALL"

SPEARMAN_MATRIX = f"""
WITH {_PAIRED_CELLS},
mean_ranks AS (
    SELECT feature_a, feature_b, if(complete, (rank() OVER by_x + count(*) OVER by_x) / 2, NULL) AS x,
           if(complete, (rank() OVER by_y + count(*) OVER by_y) / 2, NULL) AS y
    FROM paired
    WINDOW by_x AS (PARTITION BY feature_a, feature_b ORDER BY paired.x),
           by_y AS (PARTITION BY feature_a, feature_b ORDER BY paired.y)
)
SELECT {_COEFFICIENTS} FROM mean_ranks GROUP BY ALL
"""

FEATURE_HISTOGRAMS = f"""
WITH {_BY_VARIANCE},
ranges AS (SELECT feature, min(value) AS lo, max(value) AS hi FROM ranked_cells WHERE rank_no <= 12 GROUP BY feature),
bins AS (SELECT *, unnest(range(if(lo = hi, 1, 50)))::INT AS bin_no FROM ranges),
binned AS (
    SELECT feature, value, if(lo = hi, 0, least(49, floor((value - lo) / (hi - lo) * 50)))::INT AS bin_no
    FROM finite JOIN ranges USING (feature)
)
SELECT feature, bin_no, lo + (hi - lo) * bin_no / 50 AS bin_low, lo + (hi - lo) * (bin_no + 1) / 50 AS bin_high,
       count(value) AS n_values
FROM bins LEFT JOIN binned USING (feature, bin_no) GROUP BY ALL
"""

CLASS_BOXPLOTS = f"""
WITH {_BY_VARIANCE},
boxes AS (
    SELECT feature, label, count(*) AS n_values, quantile_cont(value, 0.25) AS q1, median(value) AS median,
           quantile_cont(value, 0.75) AS q3
    FROM ranked_cells WHERE rank_no <= 6 GROUP BY ALL
),
fenced AS (
    SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM finite JOIN boxes USING (feature, label)
)
SELECT feature, label, n_values, q1, median, q3, min(value) FILTER (inside) AS whisker_low,
       max(value) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
FROM fenced GROUP BY ALL
"""
