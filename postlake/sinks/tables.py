"""Read and append to tables, identified by catalog name or Parquet path (containing a ``/``)."""

import re
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from postlake import filesystem
from postlake.objectstore import REMOTE_THREADS
from postlake.sinks.layout import get_current_folder, get_table_root
from postlake.workspace import write_once

_APPENDS_FOLDER = "_appends"


def is_folder_table(table: str) -> bool:
    """Return whether ``table`` is a folder path rather than a catalog name."""
    return "/" in table


def validate_token(token: str) -> None:
    """Raise ``ValueError`` if the idempotency token is not safe to use in a file name."""
    if not re.fullmatch(r"[A-Za-z0-9_-]+", token):
        raise ValueError(
            f"a token consists of letters, digits, '_' and '-', unlike {token!r}"
        )


def create_unique_database(spark: SparkSession, location: str) -> str:
    """Create a uniquely named database at ``location`` and return its name."""
    name = f"postlake_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION {{location}}", location=location)
    return name


def create_empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that Catalyst can prune from downstream query plans."""
    nulls = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(0).selectExpr(*nulls).limit(0)


def create_table(spark: SparkSession, table: str, schema: StructType) -> None:
    """Create an empty table and its database if they do not exist.

    Without a metastore, catalog entries are lost between sessions, so an existing table folder is
    registered again.
    """
    if is_folder_table(table):
        filesystem.make_folder(spark, table)
    elif not spark.catalog.tableExists(table):
        database, _, name = table.rpartition(".")
        database = database or spark.catalog.currentDatabase()
        spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database})
        folder = f"{spark.catalog.getDatabase(database).locationUri}/{name.lower()}"
        existing_location = folder if filesystem.exists(spark, folder) else None
        spark.catalog.createTable(
            table, existing_location, "parquet", schema.toNullable()
        )
        # createTable caches the empty file listing; appends from a stream's session won't refresh it.
        spark.catalog.refreshTable(table)


def read_table(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """Read a table's current rows, including other jobs' writes. Raise if it cannot be read."""
    if is_folder_table(table):
        return spark.read.schema(schema).parquet(get_current_folder(spark, table))
    spark.catalog.refreshTable(table)
    return spark.table(table).select(*schema.fieldNames())


def append_table(rows: DataFrame, table: str, token: str | None = None) -> None:
    """Create a table if needed and append rows, matching columns by name.

    With an idempotency ``token``, the rows are appended exactly once: a retry with the same token
    only completes an interrupted append.
    """
    spark = rows.sparkSession
    if is_folder_table(table):
        append_files(rows, get_current_folder(spark, table), "parquet", token)
        return
    create_table(spark, table, rows.schema)
    if token is None:
        rows.select(*spark.table(table).columns).write.insertInto(table)
    else:
        append_files(
            rows, get_parquet_folder(spark, table, rows.schema), "parquet", token
        )
        spark.catalog.refreshTable(table)


def get_parquet_folder(spark: SparkSession, table: str, schema: StructType) -> str:
    """Return a catalog table's location, checking that it accepts Parquet files with ``schema``."""
    description = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": table}
    )
    details = {row.col_name: row.data_type for row in description.collect()}
    is_flat = not {"# Partition Information", "Num Buckets"} & details.keys()
    schema_matches = all(
        details.get(field.name) == field.dataType.simpleString() for field in schema
    )
    if (
        details.get("Provider", "").lower() != "parquet"
        or not is_flat
        or not schema_matches
    ):
        raise ValueError(
            f"{table} must be a plain Parquet table with {schema.simpleString()}"
        )
    return details["Location"]


def append_files(
    rows: DataFrame,
    folder: str,
    file_format: str,
    token: str | None = None,
    **options: str,
) -> None:
    """Append files to a folder. With a ``token``, the append is exactly-once across retries.

    In that case, files are staged in a hidden subfolder, marked complete and then moved into place.
    Unlike Spark's streaming file sink, this leaves a plain folder that other jobs can append to.
    """
    spark = rows.sparkSession
    writer = rows.write.format(file_format).options(**options)
    if token is None:
        writer.mode("append").save(folder)
        return
    validate_token(token)
    staging_path = write_once(
        spark, f"{get_table_root(folder)}/{_APPENDS_FOLDER}/{token}", writer.save
    )

    def move_part(name: str) -> None:
        filesystem.move(spark, f"{staging_path}/{name}", f"{folder}/{name}")

    part_files = [
        name
        for name in filesystem.list_names(spark, staging_path)
        if name.startswith("part-")
    ]
    with ThreadPoolExecutor(REMOTE_THREADS) as pool:
        list(pool.map(move_part, part_files))
