"""Parquet readers: a strict reader that enforces a schema and a lenient reader that handles schema drift."""

from __future__ import annotations

from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    concat,
    concat_ws,
    expr,
    format_string,
    lit,
    raise_error,
    struct,
    when,
)
from pyspark.sql.types import (
    DataType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from meterlake.functions.clock import to_utc_timestamp_ntz
from meterlake.operators.frames import nan_to_null, union_all
from meterlake.sources.files import is_folder, glob_paths

# Spark reads a column missing from a file as null unless the schema sets a default. These sentinel defaults are far
# outside the range of real values, so they identify such files, while footer statistics let Spark skip the others.
_MISSING_COLUMN_SENTINELS = {
    "bigint": "-9223372036854775783L",
    "int": "-2147483629",
    "double": "-1.797693134862E308D",
    "string": "'\\u0001absent'",
    "date": "DATE '0001-01-07'",
    "timestamp_ntz": "TIMESTAMP_NTZ '0001-01-07 00:00:00.000007'",
}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from an input or has the wrong type."""


def require_schema(
    actual_schema: StructType, expected_schema: StructType, source: str
) -> None:
    """Raise :class:`SchemaMismatch` listing every expected column that is missing or has the wrong type."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual_schema
    }
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'absent')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatch(f"{source}: {'; '.join(mismatches)}")


def read_with_schema(
    spark: SparkSession, path: str, schema: StructType, predicate: Column | None = None
) -> DataFrame:
    """Read the declared columns, optionally filtered by ``predicate``, after checking the matching files have them.

    Validation runs on the executors in a single job regardless of file count, and only mismatches are collected.
    """
    require_schema(spark.read.parquet(path).schema, schema, path)
    predicate = lit(True) if predicate is None else predicate
    if is_folder(spark, path):
        partition_columns = {
            subdir.rpartition("/")[2].partition("=")[0]
            for subdir in glob_paths(spark, f"{path}/*=*")
        }
        data_schema = StructType(
            [field for field in schema if field.name not in partition_columns]
        )
        df = (
            spark.read.schema(with_sentinel_defaults(schema))
            .parquet(path)
            .filter(predicate)
        )
        if error_message := _find_missing_columns_error(df, data_schema):
            raise SchemaMismatch(unquote(error_message))
    return spark.read.schema(schema).parquet(path).filter(predicate)


def with_sentinel_defaults(schema: StructType) -> StructType:
    """Return a read schema with the sentinel defaults that :func:`fail_on_missing_columns` relies on."""

    def add_sentinel_default(field: StructField) -> StructField:
        sentinel = _MISSING_COLUMN_SENTINELS.get(field.dataType.simpleString())
        return StructField(
            field.name,
            field.dataType,
            metadata={"EXISTS_DEFAULT": sentinel} if sentinel else None,
        )

    return StructType(list(map(add_sentinel_default, schema)))


def fail_on_missing_columns(df: DataFrame) -> DataFrame:
    """Fail the job on the first row from a file with a missing column. Also works on streaming DataFrames."""
    is_complete = when(
        _has_missing_columns(df.schema),
        raise_error(_missing_columns_message(df.schema)),
    ).otherwise(True)
    # Casting strips the sentinel defaults from the metadata so that downstream tables do not inherit them.
    return df.filter(is_complete).select(
        *(F.col(name).cast(dtype).alias(name) for name, dtype in df.dtypes)
    )


def read_with_schema_drift(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    required_columns: Collection[str] = (),
) -> DataFrame:
    """Recursively read a folder's Parquet files, conform them to ``schema`` and add a ``source_file`` column.

    Files with the same schema share one scan, so the plan grows with the number of distinct schemas, not files.
    Missing columns are filled with nulls, except ``required_columns``, which raise :class:`SchemaMismatch`.
    """
    file_groups = _group_files_by_schema(spark, folder)
    scans = [spark.read.parquet(*paths) for paths in file_groups]
    for scan, (sample_path, *_) in zip(scans, file_groups, strict=True):
        if missing_columns := sorted(
            set(required_columns).difference(map(str.lower, scan.columns))
        ):
            raise SchemaMismatch(f"{sample_path}: {', '.join(missing_columns)} absent")
    return union_all(
        nan_to_null(
            scan.withColumn("source_file", F.col("_metadata.file_name"))
        ).select(
            *(_conform_column(scan.schema, field) for field in schema), "source_file"
        )
        for scan in scans or [spark.read.schema(schema).parquet(folder)]
    )


def _missing_column_predicates(schema: StructType) -> dict[str, str]:
    sentinels = {
        field.name: _MISSING_COLUMN_SENTINELS.get(field.dataType.simpleString())
        for field in schema
    }
    return {
        name: f"{name} = {sentinel}" for name, sentinel in sentinels.items() if sentinel
    }


def _has_missing_columns(schema: StructType) -> Column:
    return expr(" OR ".join(_missing_column_predicates(schema).values()))


def _find_missing_columns_error(df: DataFrame, schema: StructType) -> str | None:
    """Return an error message naming the first incomplete file and its missing columns, or None if there is none.

    Spark does not push TIMESTAMP_NTZ predicates down to footer statistics, and combining one with the other
    predicates would force a full scan of every column. These columns are therefore checked in a separate scan.
    """
    ntz_fields = [
        field for field in schema if isinstance(field.dataType, TimestampNTZType)
    ]
    field_groups = StructType(ntz_fields), StructType(
        [field for field in schema if field not in ntz_fields]
    )
    mismatches_df = union_all(
        df.filter(_has_missing_columns(group)).select(
            lit(scan_id).alias("scan"),
            struct(
                "_metadata.file_path", _missing_column_names(group).alias("names")
            ).alias("gap"),
        )
        for scan_id, group in enumerate(field_groups)
        if _missing_column_predicates(group)
    )
    mismatches = [
        mismatch
        for _, mismatch in mismatches_df.groupBy("scan").agg(F.min("gap")).collect()
    ]
    if not mismatches:
        return None
    first_path = min(mismatch.file_path for mismatch in mismatches)
    missing_columns = {
        name
        for mismatch in mismatches
        if mismatch.file_path == first_path
        for name in mismatch.names
    }
    return f"{first_path}: {', '.join(name for name in schema.names if name in missing_columns)} absent"


def _missing_column_names(schema: StructType) -> Column:
    """Build an array holding each column's name if it is missing from the row's file, and null otherwise."""
    return array(
        *(
            when(expr(predicate), name)
            for name, predicate in _missing_column_predicates(schema).items()
        )
    )


def _missing_columns_message(schema: StructType) -> Column:
    return format_string(
        "%s: %s absent",
        "_metadata.file_path",
        concat_ws(", ", _missing_column_names(schema)),
    )


def _group_files_by_schema(spark: SparkSession, folder: str) -> list[list[str]]:
    """Group the Parquet files under a folder by schema, reading their footers on the executors.

    If pyarrow cannot access the file system, fall back to a second job in which Spark supplies the file contents.
    """

    def read_file_schemas(batches):
        # Self-contained, so that executors need pyarrow but not this package.
        import pyarrow as pa
        from pyarrow import fs, parquet

        def read_footer(path, content=None):
            if content is not None:
                return parquet.read_metadata(pa.BufferReader(content))
            try:
                filesystem, fs_path = fs.FileSystem.from_uri(
                    path.removeprefix("file:").replace("s3a://", "s3://", 1)
                )
                return parquet.read_metadata(fs_path, filesystem=filesystem)
            except (OSError, pa.ArrowException):
                return None

        def get_schema_signature(footer):
            return footer and repr(
                [
                    (col.path, col.physical_type, str(col.logical_type))
                    for col in footer.schema
                ]
            )

        for batch in batches:
            signatures = [
                get_schema_signature(read_footer(**file)) for file in batch.to_pylist()
            ]
            yield pa.record_batch(
                {"path": batch["path"], "form": pa.array(signatures, pa.string())}
            )

    def collect_paths_by_schema(*columns: str) -> dict[str | None, list[str]]:
        files_df = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(folder)
            .select(*columns)
        )
        schemas_df = files_df.mapInArrow(read_file_schemas, "path string, form string")
        return dict(schemas_df.groupBy("form").agg(collect_list("path")).collect())

    paths_by_schema = collect_paths_by_schema("path")
    return list(
        (
            collect_paths_by_schema("path", "content")
            if None in paths_by_schema
            else paths_by_schema
        ).values()
    )


def _conform_column(file_schema: StructType, target_field: StructField) -> Column:
    """Resolve a column case-insensitively and cast it to the target type, or return null if it is missing."""
    matches = [
        field for field in file_schema if field.name.lower() == target_field.name
    ]
    if len(matches) > 1:
        raise SchemaMismatch(
            f"{target_field.name} is spelled in several ways within one file"
        )
    column = (
        _lossless_cast(matches[0], target_field.dataType)
        if matches
        else lit(None).cast(target_field.dataType)
    )
    return column.alias(target_field.name)


def _lossless_cast(field: StructField, target_type: DataType) -> Column:
    """Cast a column, failing the job if the cast would change or lose a value."""
    column = F.col(field.name)
    source_type = field.dataType
    if isinstance(source_type, TimestampType):
        column = to_utc_timestamp_ntz(column)
        source_type = TimestampNTZType()
    if source_type == target_type:
        return column
    converted = column.try_cast(target_type)
    is_lossless = (
        converted.isNotNull()
        if isinstance(source_type, StringType)
        else converted.try_cast(source_type) == column
    )
    error_message = concat(
        lit(f"{field.name}: {target_type.simpleString()} cannot hold "),
        column.cast("string"),
    )
    return when(column.isNull() | is_lossless, converted).otherwise(
        raise_error(error_message)
    )
