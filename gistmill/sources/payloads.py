"""Strict parsing, deduplication and ingestion of raw JSON poll payloads from a collector."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gistmill.cluster.workspace import materialize
from gistmill.functions import arrays
from gistmill.sources.schemas import TABLE_SCHEMAS
from gistmill.sources.stores import StoredTable

POLL_KEY_COLUMNS = ["feed_id", "poll_seq"]
POLL_FIELDS = {"feed_id": "BIGINT", "poll_seq": "BIGINT", "polled_at": "BIGINT"}
POST_FIELDS = {
    "post_id": "STRING",
    "subreddit": "STRING",
    "title": "STRING",
    "url": "STRING",
    "is_self": "BOOLEAN",
    "created_at": "BIGINT",
}
# Valid timestamp range in Unix epoch seconds: years 1 to 9999 UTC.
FIRST_SECOND = -62_135_596_800
LAST_SECOND = 253_402_300_799
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_unfit",
}


def _variant_fields_ddl(fields: dict[str, str]) -> str:
    return ", ".join(f"{name}: variant" for name in fields)


# Leaf fields are parsed as variants because a typed field would silently coerce 7 to "7".
POLL_SCHEMA = f"struct<{_variant_fields_ddl(POLL_FIELDS)}, posts: array<struct<{_variant_fields_ddl(POST_FIELDS)}>>, _unfit: string>"


def _is_single_json_object(payload: Column) -> Column:
    """Check that a payload is exactly one JSON object with no trailing content. Never returns null.

    Spark stops parsing after the first value, so the payload is wrapped in an array and followed by
    its own hash as a sentinel. The sentinel parses as the second element only if nothing trails the object.
    """
    sentinel = F.md5(payload)
    wrapped_payload = F.concat(
        F.lit("["), payload, F.lit(',{"seal":"'), sentinel, F.lit('"}]')
    )
    return arrays.bind(
        F.from_json(
            wrapped_payload, "array<struct<seal: string>>", STRICT_JSON_OPTIONS
        ),
        lambda values: F.get(values, 0).isNotNull()
        & F.coalesce(F.get(values, 1)["seal"] == sentinel, F.lit(False)),
    )


def _has_expected_types(
    record: Column, fields: dict[str, str], nullable: bool
) -> Column:
    def has_type(name: str, expected_type: str) -> Column:
        actual_type = F.coalesce(F.schema_of_variant(record[name]), F.lit("VOID"))
        return (
            actual_type.isin(expected_type, "VOID")
            if nullable
            else actual_type == expected_type
        )

    return reduce(
        and_, (has_type(name, expected_type) for name, expected_type in fields.items())
    )


def _has_valid_post_types(post: Column, at: Column) -> Column:
    """Validate a post's field types. ``created_at`` may be an integer of any size, so its raw text is also checked."""
    raw_poll = F.from_json(
        "payload",
        "struct<posts: array<struct<created_at: string>>>",
        STRICT_JSON_OPTIONS,
    )
    matches_integer_pattern = F.get(raw_poll["posts"], at)["created_at"].rlike(
        r"^-?\d+\z"
    )
    is_integer = _has_expected_types(post, {"created_at": "BIGINT"}, nullable=True) | (
        ~_has_expected_types(post, {"created_at": "STRING"}, nullable=False)
        & matches_integer_pattern
    )
    other_fields = {
        name: expected_type
        for name, expected_type in POST_FIELDS.items()
        if name != "created_at"
    }
    return _has_expected_types(post, other_fields, nullable=True) & is_integer


def _cast_fields(record: Column, fields: dict[str, str]) -> list[Column]:
    def cast_field(name: str, target_type: str) -> Column:
        value = F.try_variant_get(record[name], "$", target_type)
        if name.endswith("_at"):
            return F.when(
                value.between(FIRST_SECOND, LAST_SECOND), F.timestamp_seconds(value)
            )
        return value

    return [
        cast_field(name, target_type).alias(name)
        for name, target_type in fields.items()
    ]


def parse_payloads(payloads_df: DataFrame) -> DataFrame:
    """Parse each payload into poll columns, with a rejection ``reason`` for those that fail validation.

    A payload is 'malformed' unless it is exactly one JSON object, and 'invalid' when a required field
    is missing or any known field has the wrong type. Unknown fields are ignored.
    """
    poll = F.col("poll")
    has_valid_posts = F.forall(
        F.transform(poll["posts"], _has_valid_post_types),
        lambda is_valid_post: is_valid_post,
    )
    has_valid_timestamp = F.try_variant_get(poll["polled_at"], "$", "bigint").between(
        FIRST_SECOND, LAST_SECOND
    )
    has_valid_fields = (
        poll["_unfit"].isNull()
        & _has_expected_types(poll, POLL_FIELDS, nullable=False)
        & has_valid_timestamp
    )
    is_valid = has_valid_fields & (poll["posts"].isNull() | has_valid_posts)
    reason = F.when(~_is_single_json_object(F.col("payload")), "malformed").when(
        ~is_valid, "invalid"
    )
    posts = F.transform(
        poll["posts"],
        lambda post: F.when(
            post.isNotNull(), F.struct(*_cast_fields(post, POST_FIELDS))
        ),
    )
    parsed_df = payloads_df.withColumn(
        "poll", F.from_json("payload", POLL_SCHEMA, STRICT_JSON_OPTIONS)
    )
    return parsed_df.select(
        *payloads_df.columns,
        reason.alias("reason"),
        *_cast_fields(poll, POLL_FIELDS),
        posts.alias("posts"),
    )


class PollIngestor:
    """Ingests poll payloads into three tables under ``folder``.

    ``feed_polls`` stores the deduplicated polls, ``quarantine`` the rejected payloads with their raw
    text, and ``ledger`` the status of every payload. The ledger is written last, so a run that fails
    midway is completed by the next one.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.polls = StoredTable(
            spark, f"{folder}/feed_polls.parquet", TABLE_SCHEMAS["feed_polls"]
        )
        self.quarantine = StoredTable(
            spark,
            f"{folder}/quarantine",
            f"{TABLE_SCHEMAS['poll_payloads']}, reason string",
        )
        self.ledger = StoredTable(
            spark,
            f"{folder}/ledger",
            "payload_id bigint, status string, feed_id bigint, poll_seq bigint, polled_at timestamp,"
            " post_ids array<string>",
        )

    def load(self, payloads_df: DataFrame) -> None:
        """Ingest unprocessed payloads. Among duplicates of a poll, the lowest ``payload_id`` is accepted."""
        reason = F.col("reason")
        parsed_df = parse_payloads(self.ledger.missing(payloads_df, ["payload_id"]))
        staged_df = materialize(
            parsed_df.withColumn(
                "payload", F.when(reason.isNotNull(), F.col("payload"))
            )
        )
        first_ids_df = (
            staged_df.filter(reason.isNull())
            .groupBy(POLL_KEY_COLUMNS)
            .agg(F.min("payload_id").alias("payload_id"))
        )
        accepted_ids_df = self.ledger.missing(first_ids_df, POLL_KEY_COLUMNS).select(
            "payload_id", F.lit(True).alias("is_accepted")
        )
        flagged_df = staged_df.join(materialize(accepted_ids_df), "payload_id", "left")

        self.polls.append(
            self.polls.missing(flagged_df.filter("is_accepted"), POLL_KEY_COLUMNS)
        )
        self.quarantine.append(
            self.quarantine.missing(
                staged_df.filter(reason.isNotNull()), ["payload_id"]
            )
        )
        is_accepted = F.col("is_accepted")
        poll_columns = {name: F.col(name) for name in POLL_FIELDS} | {
            "post_ids": F.col("posts.post_id")
        }
        self.ledger.append(
            flagged_df.select(
                "payload_id",
                F.when(is_accepted, "accepted")
                .otherwise(F.coalesce(reason, F.lit("duplicate")))
                .alias("status"),
                *(
                    F.when(is_accepted, value).alias(name)
                    for name, value in poll_columns.items()
                ),
            )
        )

    def accepted(self, payloads_df: DataFrame) -> DataFrame:
        """Return the accepted polls among the given, already loaded payloads, each with its ``payload_id``."""
        # IDs increase monotonically, so predicate pushdown on this lower bound skips older ledger data.
        is_recent = F.col("payload_id") >= F.lit(
            payloads_df.agg(F.min("payload_id")).first()[0]
        )
        accepted_ids_df = (
            self.ledger.read()
            .filter(is_recent & (F.col("status") == "accepted"))
            .select("payload_id")
        )
        return parse_payloads(
            payloads_df.join(accepted_ids_df, "payload_id", "left_semi")
        ).drop("payload", "reason")
