"""CSV loader for the finance team's manually maintained product sheet."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from flowledger.sources.ledgers import SourceError
from flowledger.sources.schemas import SCHEMAS
from flowledger.storage.table import StoredTable

# Spreadsheet export format: header row, doubled quotes, multiline quoted fields and preserved whitespace.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_STRICT_CSV_OPTIONS = {
    "mode": "FAILFAST",
    "enforceSchema": "false",
    "unescapedQuoteHandling": "RAISE_ERROR",
}


def read_product_sheet(spark: SparkSession, csv_path: str) -> DataFrame:
    """Read the product sheet with its declared schema, eagerly validating every row.

    Types are not inferred, so codes keep their leading zeros. Empty fields become null.
    """
    schema = SCHEMAS["product_mapping"]
    try:
        header = spark.read.options(**CSV_DIALECT).csv(csv_path).columns
        if header != schema.names:
            raise SourceError(
                f"{csv_path} has the header {header} instead of {schema.names}"
            )
        sheet_df = (
            spark.read.options(**CSV_DIALECT, **_STRICT_CSV_OPTIONS)
            .schema(schema)
            .csv(csv_path)
        )
        sheet_df.write.format("noop").mode("overwrite").save()
    except (Py4JJavaError, PySparkException) as error:
        raise SourceError(
            f"{csv_path} is not a well-formed product sheet: {_extract_error_message(error)}"
        ) from error
    return sheet_df


def load_product_sheet(
    spark: SparkSession, csv_path: str, table_path: str
) -> DataFrame:
    """Overwrite the lookup table with the sheet and return it. An invalid sheet leaves the table unchanged."""
    table = StoredTable(spark, table_path, day_column=None)
    table.replace(read_product_sheet(spark, csv_path))
    return table.read()


def _extract_error_message(error: Exception) -> str:
    """Extract Spark's error message for the offending row or file, without the stack traces."""
    lines = str(error).splitlines()
    causes = [
        line.split(": ", 2)[-1] for line in lines if line.startswith("Caused by: ")
    ]
    return " / ".join(dict.fromkeys(causes)) or lines[0]
