"""Reading the raw extracts with their declared schemas.

Extracts arrive either as Parquet (typed) or as comma-separated text with one
header row.  In both cases columns bind by position to the declared schema, so
a renamed source column still lands in the right place, and a file with the
wrong number of columns fails instead of loading shifted data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.schemas import EXTRACTS

FORMATS = ("parquet", "csv")


def extract_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of extract ``name`` inside ``source_dir``."""
    if fmt not in FORMATS:
        raise ValueError(f"unknown extract format {fmt!r}; expected one of {FORMATS}")
    return f"{source_dir.rstrip('/')}/{name}.{fmt}"


def bind_by_position(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename and cast ``df``'s columns, in order, to ``schema``."""
    if len(df.columns) != len(schema.fields):
        raise ValueError(
            f"extract has {len(df.columns)} columns, the declared schema has "
            f"{len(schema.fields)}: {df.columns}"
        )
    return df.select(
        [
            F.col(f"`{source}`").cast(field.dataType).alias(field.name)
            for source, field in zip(df.columns, schema.fields)
        ]
    )


def read_extract(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read one extract exactly as delivered: no row is dropped, trimmed or changed.

    CSV is read with the schema declared up front (never inferred), the header
    skipped, quotes not special, surrounding spaces kept and empty fields as
    NULL; a malformed line fails the read.
    """
    if fmt == "parquet":
        return bind_by_position(spark.read.parquet(path), schema)
    if fmt == "csv":
        return (
            spark.read.schema(schema)
            .option("header", True)
            .option("quote", "\u0000")
            .option("escape", "\u0000")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("mode", "FAILFAST")
            .option("enforceSchema", True)
            .csv(path)
        )
    raise ValueError(f"unknown extract format {fmt!r}; expected one of {FORMATS}")


def read_extracts(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """All six extracts of ``source_dir`` as typed DataFrames, by extract name."""
    return {
        name: read_extract(spark, extract_path(source_dir, name, fmt), schema, fmt) for name, schema in EXTRACTS.items()
    }


def write_csv_extract(df: DataFrame, path: str) -> None:
    """Write ``df`` as a comma-separated extract that ``read_extract`` reads back unchanged."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quote", "\u0000")
        .option("escape", "\u0000")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "")
        .csv(path)
    )
