"""Read JSON from files, from whole files archived in a table, and from a column of JSON lines."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logmill.functions.json_text import (
    STRICT_JSON,
    first_value_records,
    is_white_space,
    is_whole_object,
    whole_object,
)
from logmill.session import session_settings
from logmill.sources.folder import Folder
from logmill.sources.scratch import new_scratch_path

# On a mounted disk, Hadoop writes a checksum file per data file, doubling the cost of small files.
# These per-write options disable checksums; other file systems ignore them.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def read_json(
    spark: SparkSession, path: str, schema: StructType | None, *, whole_files: bool
) -> DataFrame:
    """Read JSON files with a fixed schema, or infer one from all records if it is None.

    With ``whole_files``, each file is read in multiline mode as one record or an array of records.
    Only its first JSON value is read, and a malformed file produces one row of nulls. Otherwise
    each line is a record, and large files are split across tasks. The flag has no default,
    because a multiline read of JSON Lines silently drops all but the first record.
    """
    return spark.read.options(**STRICT_JSON).json(path, schema, multiLine=whole_files)


def parse_files(files_df: DataFrame, column: str, schema: StructType) -> DataFrame:
    """Parse ``column`` like ``read_json`` with ``whole_files``, preserving the other columns."""
    content = F.col(column)
    malformed_fallback = F.when(
        ~is_white_space(content), F.array(F.lit(None).cast(schema))
    )
    records = F.coalesce(first_value_records(content, schema), malformed_fallback)
    return files_df.select(*_other_columns(files_df, column), F.inline(records))


def parse_lines(lines_df: DataFrame, column: str, schema: StructType) -> DataFrame:
    """Parse rows where ``column`` is one complete JSON object, preserving the other columns."""
    record = F.array_compact(F.array(whole_object(F.col(column), schema)))
    return lines_df.select(*_other_columns(lines_df, column), F.inline(record))


def parse_lines_inferred(lines_df: DataFrame, column: str) -> DataFrame:
    """Parse rows where ``column`` is one complete JSON object, inferring the schema from them all.

    Spark only infers schemas from files, so the objects are written to scratch space as JSON Lines.
    The other columns are preserved. Spark resolves column names case-insensitively, so conflicting
    field names are suffixed with underscores until they are unique.
    """
    spark = lines_df.sparkSession
    passthrough_columns = _other_columns(lines_df, column)
    path = new_scratch_path(spark, "json-lines")
    valid_df = lines_df.filter(is_whole_object(F.col(column)))
    valid_df.select(F.regexp_replace(column, "[\r\n]", " ")).write.text(path)
    with session_settings(spark, {"spark.sql.caseSensitive": "true"}):
        schema = read_json(spark, path, None, whole_files=False).schema
    record = F.from_json(column, schema, STRICT_JSON)
    parsed_df = valid_df.select(*passthrough_columns, F.inline(F.array(record)))
    return parsed_df.toDF(*_make_unique_names(parsed_df.columns))


def unpack_files(files_df: DataFrame, path: str) -> None:
    """Extract archived files (file_id, snapshot, content) to ``path/snapshot=<name>``."""
    spark = files_df.sparkSession
    Folder(spark, path).create()
    # File creation overhead dominates for small files, so spread the writes across all cores.
    num_partitions = max(
        spark.sparkContext.defaultParallelism, len(files_df.inputFiles())
    )
    contents_df = files_df.repartition(num_partitions, "file_id").select(
        "snapshot", "content"
    )
    writer = contents_df.write.options(maxRecordsPerFile=1, **_NO_CHECKSUM_OPTIONS)
    writer.partitionBy("snapshot").mode("append").text(path)


def _other_columns(df: DataFrame, column: str) -> list[str]:
    return [name for name in df.columns if name != column]


def _make_unique_names(names: Iterable[str]) -> list[str]:
    used_names: dict[str, str] = {}
    for name in names:
        candidate = name
        while candidate.lower() in used_names:
            candidate += "_"
        used_names[candidate.lower()] = candidate
    return list(used_names.values())
