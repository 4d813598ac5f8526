"""DuckDB SQL equivalents of the inspection queries."""

from flowlens.plans.inputs_sql import (
    MISSING_CELL,
    NUMBER_CELL,
    UPLOAD_VALIDATION,
    format_per_feature,
    parse_csv_sql,
    trim_sql,
)

CSV_COLUMN_TYPES = rf"""
WITH {parse_csv_sql("upload_csv")},
header_cells AS (SELECT file_name, unnest(range(1, len(header) + 1)) AS column_no, unnest(header) AS name FROM headers)
SELECT file_name, column_no::INT AS column_no, {trim_sql("name")} AS column_name,
       CASE WHEN count(line_id) = 0 THEN 'string'
            WHEN bool_and(regexp_full_match(cell, '[+-]?\d+') AND try_cast(cell AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN bool_and({MISSING_CELL} OR {NUMBER_CELL}) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(line_id) AS n_rows, count(line_id) FILTER ({MISSING_CELL}) AS n_missing
FROM header_cells LEFT JOIN csv_cells USING (file_name, column_no) GROUP BY file_name, column_no, name
"""

UPLOAD_STATUS = f"WITH {UPLOAD_VALIDATION} SELECT file_name, status, n_columns, n_rows, missing_features FROM verdicts"

UPLOAD_PREVIEW = f"""
WITH {parse_csv_sql("upload_csv")}
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no)::INT AS row_no, line_id,
       count(*) OVER (PARTITION BY file_name) AS n_rows,
       [if({MISSING_CELL}, NULL, cell) FOR cell IN list_resize(cells, len(header))] AS cells
FROM records QUALIFY row_no <= 10
"""

_COLUMN_RANGE = """
    SELECT '{0}' AS feature, lower(any_value(typeof({0}))) AS source_type, count(*) AS n_rows,
           coalesce(min({0}), 0)::DOUBLE AS low, coalesce(max({0}), 0)::DOUBLE AS high,
           bool_or(isfinite({0}) AND (abs({0} - try_cast({0} AS FLOAT)::DOUBLE) <= 0.0005) IS NOT TRUE) AS moves
    FROM flows
"""

NARROW_TYPES = f"""
WITH widths AS (
    SELECT *, CASE WHEN source_type = 'double' THEN if(moves, 8, 4)
                   WHEN low >= -128 AND high <= 127 THEN 1
                   WHEN low >= -32768 AND high <= 32767 THEN 2
                   WHEN low >= -2147483648 AND high <= 2147483647 THEN 4 ELSE 8 END AS width
    FROM ({format_per_feature(_COLUMN_RANGE, " UNION ALL ")})
)
SELECT feature, source_type,
       CASE WHEN width = 8 THEN source_type WHEN source_type = 'double' THEN 'float'
            WHEN width = 4 THEN 'int' WHEN width = 2 THEN 'smallint' ELSE 'tinyint' END AS narrow_type,
       8 * n_rows AS bytes_before, width * n_rows AS bytes_after
FROM widths
"""

MODEL_SNAPSHOTS = """
WITH documents AS (
    SELECT run_id, if(json_type(try_cast(metadata_json AS JSON)) = 'OBJECT', metadata_json, NULL)::JSON AS document,
           (document -> '$.validation_metrics') AS metrics, ['DOUBLE', 'BIGINT', 'UBIGINT'] AS numbers
    FROM training_runs
)
SELECT run_id, document IS NOT NULL AS available,
       CASE WHEN json_type(document, 'best_model_name') = 'VARCHAR' THEN document ->> 'best_model_name'
            WHEN available THEN 'Unknown' END AS model_name,
       if(json_type(metrics, 'accuracy') IN numbers, metrics ->> 'accuracy', NULL)::DOUBLE AS accuracy,
       if(json_type(metrics, 'f1_weighted') IN numbers, metrics ->> 'f1_weighted', NULL)::DOUBLE AS f1_weighted,
       if(json_type(document, 'trained_at') = 'VARCHAR', nullif(document ->> 'trained_at', ''), NULL) AS trained_at
FROM documents
"""
