"""Declared schemas for every table the jobs read or write.

Schemas are always declared, never inferred: inference fails on a column that
is NULL in every row of a batch, and it changes types between runs.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields):
    return StructType([StructField(n, t, nullable) for n, t, nullable in fields])


# Raw source tables.
AGENT = _schema(
    ("agent_id", LongType(), False),
    ("first_name", StringType(), True),
    ("middle_initial", StringType(), True),
    ("last_name", StringType(), True),
    ("title", StringType(), True),
    ("agent_type", IntegerType(), False),
    ("remarks", StringType(), True),
    ("modified_at", TimestampType(), False),
)

COLLECTOR = _schema(
    ("collecting_event_id", LongType(), False),
    ("agent_id", LongType(), False),
    ("order_number", IntegerType(), False),
    ("is_primary", BooleanType(), True),
    ("modified_at", TimestampType(), False),
)

REGISTRY_RECORD = _schema(
    ("orcid_id", StringType(), False),
    ("given_names", StringType(), True),
    ("family_names", StringType(), True),
    ("credit_name", StringType(), True),
    ("other_names", ArrayType(StringType(), True), True),
    ("email", ArrayType(StringType(), True), True),
    ("last_modified", TimestampType(), False),
)

LOOKUP_RESPONSE = _schema(
    ("response_id", LongType(), False),
    ("agent_id", LongType(), False),
    ("service", StringType(), False),
    ("searched_name", StringType(), False),
    ("http_status", IntegerType(), True),
    ("body", StringType(), True),
    ("error_code", StringType(), True),
    ("attempt", IntegerType(), False),
    ("fetched_at", TimestampType(), False),
    ("ingested_at", TimestampType(), False),
)

TARGET_LINK = _schema(
    ("agent_id", LongType(), False),
    ("full_name", StringType(), True),
    ("target_name", StringType(), False),
    ("best_match_source_field", StringType(), True),
    ("orcid_id", StringType(), True),
    ("match_confidence", StringType(), True),
)

SOURCE_TABLES = {
    "agent": AGENT,
    "collector": COLLECTOR,
    "registry_record": REGISTRY_RECORD,
    "lookup_response": LOOKUP_RESPONSE,
    "target_link": TARGET_LINK,
}

# Pipeline stages.
AGENTS = _schema(
    ("agent_id", LongType(), False),
    ("first_name", StringType(), True),
    ("middle_name", StringType(), True),
    ("last_name", StringType(), True),
    ("title", StringType(), True),
)

SCREENED = StructType(AGENTS.fields + [StructField("failure_point", StringType(), True)])


MATCHES = _schema(
    ("agent_id", LongType(), False),
    ("full_name", StringType(), True),
    ("target_name", StringType(), True),
    ("best_match_source_field", StringType(), True),
    ("orcid_id", StringType(), True),
    ("match_confidence", IntegerType(), True),
)

MATCH_COLUMNS = [f.name for f in MATCHES.fields]



# Wire format of a registry search answer body.
ORCID_BODY = StructType(
    [
        StructField(
            "expanded-result",
            ArrayType(
                _schema(
                    ("orcid-id", StringType(), True),
                    ("given-names", StringType(), True),
                    ("family-names", StringType(), True),
                    ("credit-name", StringType(), True),
                    ("other-name", ArrayType(StringType(), True), True),
                    ("email", ArrayType(StringType(), True), True),
                )
            ),
            True,
        ),
        StructField("num-found", LongType(), True),
    ]
)

# Wire format of an author-index answer body.
OPENALEX_BODY = StructType(
    [
        StructField("meta", _schema(("count", LongType(), True)), True),
        StructField(
            "results",
            ArrayType(
                _schema(
                    ("id", StringType(), True),
                    ("display_name", StringType(), True),
                    ("works_count", LongType(), True),
                )
            ),
            True,
        ),
    ]
)
