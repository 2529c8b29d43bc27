"""Checks on raw JSON input: schema inference, schema drift detection and file audits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmill.functions.json_text import (
    is_white_space,
    is_whole_object,
    object_fields,
    whole_array_size,
)
from logmill.operators.skew import KEY_ROW_COUNT, salted_join
from logmill.record import LOG_FIELDS
from logmill.sources.scratch import materialize


def infer_fields(lines: DataFrame) -> DataFrame:
    """Return the type and non-null count of each top-level field in valid ``payload`` objects.

    A mix of integers and other numbers is inferred as double. Any other mix of types, or an
    all-null field, is inferred as string.
    """
    type_count = F.count("kind")
    field_type = (
        F.when(type_count == 1, F.max("kind"))
        .when(F.bool_and(F.col("kind").isin("bigint", "double")), "double")
        .otherwise("string")
    )
    return (
        lines.select(F.inline(object_fields(F.col("payload"))))
        .groupBy("field", "kind")
        .agg(F.count("kind").alias("filled_rows"))
        .groupBy("field")
        .agg(field_type.alias("field_type"), F.sum("filled_rows").alias("filled_rows"))
    )


def detect_schema_drift(
    lines: DataFrame, expected_fields: Sequence[str] = LOG_FIELDS
) -> DataFrame:
    """Count payload deviations from the expected string fields for each arrival date.

    Fields are reported as ``missing``, ``not_string`` or ``unexpected``, and whole lines as
    ``malformed``. Lines are pre-aggregated by schema, so each schema is checked once per date.
    """
    arrival_date = F.col("received_at").cast("date").alias("date")
    lines_per_date = lines.groupBy(arrival_date).agg(F.count("*").alias("_lines"))
    return (
        lines.groupBy(arrival_date, object_fields(F.col("payload")).alias("_fields"))
        .agg(F.count("*").alias("line_count"))
        .select(
            "date",
            F.inline(_find_schema_issues(F.col("_fields"), expected_fields)),
            "line_count",
        )
        .groupBy("date", "field", "problem")
        .agg(F.sum("line_count").alias("line_count"))
        .join(lines_per_date, "date")
        .withColumn("line_share", F.col("line_count") / F.col("_lines"))
        .drop("_lines")
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Audit archived files for duplicates and for records that a whole-file read would miss.

    ``shape`` is blank, array, object, lines or broken. Contents are read once and never shuffled;
    duplicates are detected by SHA-256 digest.
    """
    content = F.col("content")
    dedup_key = ["snapshot", "_digest"]
    file_metadata = materialize(
        files.select(
            "file_id",
            "snapshot",
            F.sha2(content, 256).alias("_digest"),
            F.inline(F.array(_detect_file_shape(content))),
        ),
        "file-audit",
    )
    duplicates = (
        file_metadata.groupBy(*dedup_key)
        .agg(F.min("file_id").alias("_original"), F.count("*").alias(KEY_ROW_COUNT))
        .filter(F.col(KEY_ROW_COUNT) > 1)
    )
    shape = F.col("shape")
    unread_count = F.when(shape == "lines", F.col("records") - 1).when(
        shape != "broken", 0
    )
    return salted_join(
        file_metadata, duplicates, dedup_key, "left", counts=duplicates
    ).select(
        "file_id",
        "snapshot",
        "shape",
        "records",
        unread_count.alias("unread_records"),
        F.when(F.col("_original") < F.col("file_id"), F.col("_original")).alias(
            "copy_of"
        ),
    )


def _find_schema_issues(fields: Column, expected_fields: Sequence[str]) -> Column:
    def label_fields(names: Column, problem: str) -> Column:
        label = F.lit(problem).alias("problem")
        return F.transform(names, lambda name: F.struct(name.alias("field"), label))

    expected_names = F.lit(list(expected_fields))
    actual_names = fields["field"]
    non_string_names = F.filter(fields, lambda entry: entry["kind"] != "string")[
        "field"
    ]
    return F.when(fields.isNull(), label_fields(F.lit([""]), "malformed")).otherwise(
        F.concat(
            label_fields(F.array_except(expected_names, actual_names), "missing"),
            label_fields(
                F.array_intersect(expected_names, non_string_names), "not_string"
            ),
            label_fields(F.array_except(actual_names, expected_names), "unexpected"),
        )
    )


def _detect_file_shape(content: Column) -> Column:
    """Return the first matching shape and its record count, short-circuiting later checks."""

    def match_shape(shape: str, record_count: Column) -> Column:
        entry = F.struct(
            F.lit(shape).alias("shape"), record_count.cast("long").alias("records")
        )
        return F.get(F.filter(F.array(entry), lambda x: x["records"].isNotNull()), 0)

    lines = F.filter(F.split(content, "\n"), lambda line: ~is_white_space(line))
    return F.coalesce(
        match_shape("blank", F.when(is_white_space(content), 0)),
        match_shape("array", whole_array_size(content)),
        match_shape("object", F.when(is_whole_object(content), 1)),
        match_shape("lines", F.when(F.forall(lines, is_whole_object), F.size(lines))),
        F.struct(
            F.lit("broken").alias("shape"), F.lit(None).cast("long").alias("records")
        ),
    )
