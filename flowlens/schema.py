"""The columns of flow records and the role that each of them plays."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from flowlens.errors import DataError
from flowlens.operators.columns import numeric_columns, require_columns, resolve_column

RECORD_KEY = "record_id"
LABEL_COLUMN = "attack_type"

# Columns that say whose flow a record is. A model that saw them would learn hosts instead of behaviour.
IDENTIFIER_COLUMNS = (
    "flow_id",
    "source_ip",
    "src_ip",
    "destination_ip",
    "dst_ip",
    "timestamp",
    "captured_at",
    "similar_http",
    "simillarhttp",
    "unnamed_0",
)

# The measurements that the sensors export for each flow, with their storage types.
FEATURE_TYPES = {
    "destination_port": "bigint",
    "flow_duration": "bigint",
    "total_fwd_packets": "bigint",
    "total_backward_packets": "bigint",
    "total_length_of_fwd_packets": "bigint",
    "total_length_of_bwd_packets": "bigint",
    "fwd_packet_length_max": "double",
    "fwd_packet_length_min": "double",
    "fwd_packet_length_mean": "double",
    "fwd_packet_length_std": "double",
    "bwd_packet_length_max": "double",
    "bwd_packet_length_min": "double",
    "bwd_packet_length_mean": "double",
    "bwd_packet_length_std": "double",
    "flow_bytes_s": "double",
    "flow_packets_s": "double",
    "bwd_packets_s": "double",
    "flow_iat_mean": "double",
    "flow_iat_std": "double",
    "flow_iat_max": "double",
    "flow_iat_min": "double",
    "fwd_iat_mean": "double",
    "fwd_iat_std": "double",
    "fwd_iat_max": "double",
    "bwd_iat_mean": "double",
    "bwd_iat_max": "double",
    "fwd_header_length": "bigint",
    "bwd_header_length": "bigint",
    "min_packet_length": "double",
    "max_packet_length": "double",
    "packet_length_mean": "double",
    "packet_length_std": "double",
    "packet_length_variance": "double",
    "average_packet_size": "double",
    "down_up_ratio": "double",
    "fin_flag_count": "bigint",
    "syn_flag_count": "bigint",
    "psh_flag_count": "bigint",
    "ack_flag_count": "bigint",
    "bwd_urg_flags": "bigint",
    "subflow_fwd_bytes": "bigint",
    "init_win_bytes_forward": "bigint",
    "init_win_bytes_backward": "bigint",
    "act_data_pkt_fwd": "bigint",
    "min_seg_size_forward": "bigint",
    "active_mean": "double",
    "idle_max": "double",
    "idle_min": "double",
}
FEATURES = tuple(FEATURE_TYPES)

LIVE_FEED_SCHEMA = (
    "event_id bigint, sensor string, received_at timestamp_ntz, captured_at timestamp_ntz, "
    "source_ip string, destination_ip string, "
) + ", ".join(f"{name} {storage_type}" for name, storage_type in FEATURE_TYPES.items())

PREDICTION_LOG_SCHEMA = (
    "prediction_id bigint, batch_id bigint, record_id bigint, model_name string, "
    "scored_at timestamp_ntz, prediction_label string, confidence double"
)


@dataclass(frozen=True)
class FlowLayout:
    """The roles of a labelled table's columns.

    ``features`` are the numeric measurements. ``attributes`` are the other columns that describe the
    traffic, such as the protocol: they tell duplicates apart but are not fed to models.
    """

    key: str
    label: str
    features: tuple[str, ...]
    attributes: tuple[str, ...] = ()

    @classmethod
    def of(
        cls,
        flows: DataFrame,
        key: str = RECORD_KEY,
        label: str = LABEL_COLUMN,
        identifiers: Collection[str] = IDENTIFIER_COLUMNS,
    ) -> "FlowLayout":
        """Assign roles by name and type. The label column is sought ignoring case and padding."""
        require_columns(flows, [key])
        label = resolve_column(flows, label)
        described = flows.drop(key, label, *identifiers)
        features = numeric_columns(described)
        if not features:
            raise DataError("The table has no numeric feature columns.")
        attributes = [name for name in described.columns if name not in features]
        return cls(key, label, tuple(features), tuple(attributes))

    @property
    def measurements(self) -> tuple[str, ...]:
        """The columns in which two records must agree to be duplicates."""
        return (*self.attributes, *self.features, self.label)
