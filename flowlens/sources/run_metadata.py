"""Parse the JSON metadata of training runs, tolerating malformed documents."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flowlens.functions.sql import to_aliased_columns, quoted
from flowlens.session import default_settings
from flowlens.workspace import stored

_JSON_TYPES = {"string": "^STRING", "double": "^(BIGINT|DECIMAL|DOUBLE)"}


def model_snapshots(runs: DataFrame, column: str = "metadata_json") -> DataFrame:
    """Replace each run's JSON metadata with its model name, validation metrics and training timestamp.

    ``available`` is true if the entire document is a valid JSON object. For duplicate keys, the last value is used.
    """
    # Spark ignores content after the first JSON value. To detect it, wrap the document in an array with a
    # sentinel, which is the second element only if the document has no trailing content.
    document = quoted(column)
    sentinel = uuid.uuid4().hex
    is_fully_parsed = f"try_variant_get({document}, '$[1]', 'string') = '{sentinel}'"
    is_available = f"({is_fully_parsed} AND schema_of_variant(try_variant_get({document}, '$[0]')) LIKE 'OBJECT%') IS TRUE"

    def extract_field_sql(path: str, data_type: str) -> str:
        value = f"try_variant_get({document}, '$[0].{path}')"
        return f"if(available AND schema_of_variant({value}) RLIKE '{_JSON_TYPES[data_type]}', {data_type}({value}), NULL)"

    metadata_columns = to_aliased_columns(
        model_name=f"if(available, coalesce({extract_field_sql('best_model_name', 'string')}, 'Unknown'), NULL)",
        accuracy=extract_field_sql("validation_metrics.accuracy", "double"),
        f1_weighted=extract_field_sql("validation_metrics.f1_weighted", "double"),
        trained_at=f"nullif({extract_field_sql('trained_at', 'string')}, '')",
    )
    with default_settings(
        runs.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        parsed_df = runs.withColumn(
            column,
            expr(f"""try_parse_json(concat('[', {document}, ',"{sentinel}"]'))"""),
        )
        return stored(
            parsed_df.withColumn("available", expr(is_available))
            .select("*", *metadata_columns)
            .drop(column)
        )
