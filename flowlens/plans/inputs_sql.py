"""DuckDB SQL fragments shared across queries."""

from collections.abc import Sequence

from flowlens.functions.text import WHITESPACE
from flowlens.schema import FEATURES


def trim_sql(expr: str) -> str:
    return f"trim({expr}, '{WHITESPACE}')"


def format_per_feature(
    template: str, separator: str = ", ", features: Sequence[str] = FEATURES
) -> str:
    """Format ``template`` with each feature name as ``{0}`` and join the results with ``separator``."""
    return separator.join(template.format(name) for name in features)


def unpivot_features_sql(
    table: str, id_columns: str, features: Sequence[str] = FEATURES
) -> str:
    """Build a subquery that unpivots the features into rows of ``id_columns``, ``feature`` and ``value``."""
    names = format_per_feature("'{0}'", features=features)
    values = format_per_feature("{0}::DOUBLE", features=features)
    return f"(SELECT {id_columns}, unnest([{names}]) AS feature, unnest([{values}]) AS value FROM {table})"


def safe_divide_sql(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator})::DOUBLE / nullif({denominator}, 0), 0)"


LABEL = trim_sql("attack_type")
NAN_AS_NULL = format_per_feature("if(isnan({0}), NULL, {0})")

FLOW_CELLS = f"""
cells AS {unpivot_features_sql("flows", f"record_id, {LABEL} AS label")},
finite AS (SELECT * FROM cells WHERE isfinite(value))"""

FILLED_FLOWS_CTE = f"""
medians AS (SELECT {format_per_feature("median({0}::DOUBLE) FILTER (isfinite({0})) AS {0}")} FROM flows),
filled AS (
    SELECT record_id, protocol, attack_type,
           ({format_per_feature("(isfinite({0}) IS NOT TRUE)::INT", " + ")}) AS n_imputed,
           {format_per_feature("if(isfinite({0}), {0}::DOUBLE, (SELECT {0} FROM medians)) AS {0}")}
    FROM flows
)"""

DEDUPLICATED_PREDICTIONS = "logged AS (SELECT DISTINCT * FROM predictions)"
LIVE_EVENTS = "live AS (SELECT DISTINCT ON (event_id) * FROM live_flows)"

HAS_VALID_PROBABILITIES = """coalesce(
    len(probabilities) = (SELECT count(*) FROM model_classes)
    AND len([p FOR p IN probabilities IF isfinite(p)]) = len(probabilities), false)"""

# Expects inputs(id, feature, value).
DEPLOYED_PREDICTIONS = """
walk AS (
    SELECT id, unnest((SELECT list(DISTINCT tree_no) FROM forest_nodes)) AS tree_no, 1::BIGINT AS node_no
    FROM (SELECT DISTINCT id FROM inputs)
    UNION ALL
    SELECT id, tree_no, 2 * node_no + if(if(isfinite(value), value <= threshold, missing_left), 0, 1)
    FROM walk JOIN forest_nodes USING (tree_no, node_no) JOIN inputs USING (id, feature)
),
votes AS (
    SELECT id, unnest(range(len(class_shares))) AS class_code, unnest(class_shares) AS share
    FROM walk JOIN forest_nodes USING (tree_no, node_no) WHERE feature IS NULL
),
predicted AS (
    SELECT id, first(label ORDER BY probability DESC, class_code) AS prediction_label,
           max(probability) AS confidence, list(probability ORDER BY class_code) AS probabilities
    FROM (SELECT id, class_code, avg(share) AS probability FROM votes GROUP BY ALL)
    JOIN model_classes USING (class_code) GROUP BY id
)"""

# Expects pairs(model_name, true_label, prediction_label) and classes(model_name, label).
CLASS_SCORES = f"""
class_totals AS (
    SELECT model_name, label, count(*) FILTER (true_label = label) AS support,
           count(*) FILTER (prediction_label = label) AS n_predicted,
           count(*) FILTER (true_label = label AND prediction_label = label) AS n_correct
    FROM classes JOIN pairs USING (model_name) GROUP BY ALL
),
class_scores AS (
    SELECT *, {safe_divide_sql("n_correct", "n_predicted")} AS precision, {safe_divide_sql("n_correct", "support")} AS recall,
           {safe_divide_sql("2 * precision * recall", "precision + recall")} AS f1
    FROM class_totals
),
class_report AS (
    SELECT model_name, 'class' AS row_kind, label, precision, recall, f1, support FROM class_scores
    UNION ALL
    SELECT model_name, 'average', 'macro', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT
    FROM class_scores GROUP BY model_name
    UNION ALL
    SELECT model_name, 'average', 'weighted', {safe_divide_sql("sum(precision * support)", "sum(support)")},
           {safe_divide_sql("sum(recall * support)", "sum(support)")}, {safe_divide_sql("sum(f1 * support)", "sum(support)")},
           sum(support)::BIGINT
    FROM class_scores GROUP BY model_name
)"""

MISSING_CELL = (
    "(cell IS NULL OR cell IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None'))"
)
NUMBER_CELL = (
    r"regexp_full_match(cell, '[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|inf|Infinity)')"
)


def parse_csv_sql(lines_table: str) -> str:
    """Build CTEs parsing CSV lines into ``headers``, ``records`` and ``csv_cells`` (a row per record and column)."""
    return rf"""
contents AS (
    SELECT *, regexp_replace(coalesce(line_text, ''), '^\x{{feff}}|\r$', '', 'g') AS content,
           regexp_extract_all(',' || content, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1) AS raw_cells,
           [if(c ^@ '"', replace(regexp_replace(c, '^"((?:[^"]|"")*)"?', '\1'), '""', '"'), c) FOR c IN raw_cells]
               AS cells,
           regexp_full_match(raw_cells[-1], '"(?:[^"]|"")*') AS open_quote
    FROM {lines_table}
),
headers AS (SELECT file_name, cells AS header, open_quote AS open_header FROM contents WHERE line_no = 1),
records AS (SELECT * FROM contents JOIN headers USING (file_name) WHERE line_no > 1 AND content != ''),
csv_cells AS (
    SELECT line_id, file_name, unnest(range(1, len(header) + 1)) AS column_no, unnest(header) AS header_cell,
           unnest(cells[:len(header)]) AS cell
    FROM records
)"""


UPLOAD_VALIDATION = f"""{parse_csv_sql("upload_csv")},
required_cells AS (
    SELECT line_id, file_name, feature, cell FROM csv_cells JOIN model_features ON header_cell = csv_header
    QUALIFY column_no = min(column_no) OVER (PARTITION BY line_id, feature)
),
files AS (
    SELECT *, (SELECT count(*) FROM records WHERE records.file_name = headers.file_name) AS n_rows,
           (SELECT list(csv_header ORDER BY feature_no) FROM model_features) AS required
    FROM headers
),
verdicts AS (
    SELECT file_name, len(header)::INT AS n_columns, n_rows,
           [name FOR name IN required IF NOT list_contains(header, name)] AS missing_features,
           CASE WHEN open_header
                  OR file_name IN (SELECT file_name FROM records WHERE open_quote OR len(cells) > len(header))
                THEN 'unparsable'
                WHEN n_rows = 0 THEN 'no_rows'
                WHEN len(missing_features) > 0 THEN 'missing_features'
                WHEN file_name IN (SELECT file_name FROM required_cells WHERE NOT ({MISSING_CELL} OR {NUMBER_CELL}))
                THEN 'non_numeric'
                ELSE 'ok' END AS status
    FROM files
)"""
