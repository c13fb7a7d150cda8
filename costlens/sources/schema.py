"""The declared billing schema and the schemas of the other tables.

The billing schema is fixed and declared, never inferred. Labels and credits are
arrays of records, not maps: keys may repeat and their order matters.
"""

from pyspark.sql import types as T

_KV = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])

# The thirteen fields of a billing line item, in export order.
BILLING_SCHEMA = T.StructType(
    [
        T.StructField("billing_account_id", T.StringType()),
        T.StructField(
            "service",
            T.StructType([T.StructField("id", T.StringType()), T.StructField("description", T.StringType())]),
        ),
        T.StructField(
            "sku",
            T.StructType([T.StructField("id", T.StringType()), T.StructField("description", T.StringType())]),
        ),
        T.StructField("usage_start_time", T.TimestampType()),
        T.StructField("usage_end_time", T.TimestampType()),
        T.StructField(
            "project",
            T.StructType(
                [
                    T.StructField("id", T.StringType()),
                    T.StructField("name", T.StringType()),
                    T.StructField("labels", T.ArrayType(_KV)),
                ]
            ),
        ),
        T.StructField("labels", T.ArrayType(_KV)),
        T.StructField("cost", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField(
            "usage",
            T.StructType(
                [
                    T.StructField("amount", T.DoubleType()),
                    T.StructField("unit", T.StringType()),
                    T.StructField("pricing_unit", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "credits",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("name", T.StringType()),
                        T.StructField("type", T.StringType()),
                        T.StructField("amount", T.DoubleType()),
                        T.StructField("full_name", T.StringType()),
                    ]
                )
            ),
        ),
        T.StructField("export_time", T.TimestampType()),
        T.StructField("cost_type", T.StringType()),
    ]
)

BILLING_FIELDS = [f.name for f in BILLING_SCHEMA.fields]

# Lines of landed JSON-lines export files, one row per line per delivery.
LANDING_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

# The log of alerts already posted to chat channels.
SENT_ALERTS_SCHEMA = T.StructType(
    [
        T.StructField("alert_id", T.LongType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("channel", T.StringType()),
        T.StructField("usage_date", T.DateType()),
        T.StructField("project_id", T.StringType()),
        T.StructField("project_name", T.StringType()),
        T.StructField("service_description", T.StringType()),
        T.StructField("delivery_status", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
    ]
)

# Export tables of the resource-level family, one per billing account.
RESOURCE_PREFIX = "billing_export_resource_v1_"
# Export tables of the standard (not resource-level) family.
STANDARD_PREFIX = "billing_export_v1_"
