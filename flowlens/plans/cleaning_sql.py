"""The cleaning queries in DuckDB SQL."""

from flowlens.plans.inputs_sql import (
    FILLED_FLOWS_CTE,
    FLOW_CELLS,
    LABEL,
    NAN_AS_NULL,
    format_per_feature,
)

_FEATURES = format_per_feature("{0}")

DIRTY_CELL_COUNTS = f"""
WITH {FLOW_CELLS}
SELECT feature, count(*) FILTER (value IS NULL) AS n_null, count(*) FILTER (isnan(value)) AS n_nan,
       count(*) FILTER (value = 'inf') AS n_pos_inf, count(*) FILTER (value = '-inf') AS n_neg_inf,
       n_null + n_nan + n_pos_inf + n_neg_inf AS n_dirty, count(*) - n_dirty AS n_finite,
       median(value) FILTER (isfinite(value)) AS fill_value
FROM cells GROUP BY feature
"""

IMPUTED_FLOWS = (
    f"WITH {FILLED_FLOWS_CTE} SELECT record_id, n_imputed, {_FEATURES} FROM filled"
)

DUPLICATE_SETS = f"""
SELECT min(record_id) AS record_id, attack_type, count(*) AS n_copies
FROM flows GROUP BY protocol, attack_type, {NAN_AS_NULL}
"""

CLEAN_FLOWS = f"""
WITH {FILLED_FLOWS_CTE}
SELECT min(record_id) AS record_id, protocol, {LABEL} AS label, {_FEATURES}
FROM filled WHERE protocol IS NOT NULL AND attack_type IS NOT NULL
GROUP BY protocol, attack_type, {_FEATURES}
"""

CLEANING_LOSSES = f"""
WITH {FILLED_FLOWS_CTE},
judged AS (
    SELECT *, protocol IS NOT NULL AND attack_type IS NOT NULL AS complete,
           row_number() OVER (PARTITION BY protocol, attack_type, {_FEATURES}) AS copy_no
    FROM filled
)
SELECT {LABEL} AS label, count(*) AS n_raw, count(*) FILTER (n_imputed > 0) AS n_repaired,
       count(*) FILTER (NOT complete) AS n_incomplete, count(*) FILTER (complete AND copy_no > 1) AS n_duplicate,
       count(*) FILTER (complete AND copy_no = 1) AS n_kept
FROM judged GROUP BY 1
"""

FLOW_RATIOS = """
SELECT record_id,
       if(total_length_of_fwd_packets = 0, 0, total_length_of_bwd_packets / total_length_of_fwd_packets)
           AS reply_byte_ratio,
       if(init_win_bytes_forward = 0, 0, init_win_bytes_backward / init_win_bytes_forward) AS window_ratio,
       if(flow_duration = 0, 0, total_fwd_packets * 1e6 / flow_duration) AS fwd_packets_per_second
FROM flows
"""
