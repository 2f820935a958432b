"""Required columns and a reader for the text tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyvault.sources.folders import Location
from tallyvault.sources.schemas import SchemaError
from tallyvault.sources.tables import table_path

COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "toxic"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url"),
    "conversations": ("conv_id", "turn", "role", "text"),
}


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``COLUMNS`` of ``<data_dir>/<name>.parquet``; raise if it or a column is missing."""
    path = table_path(data_dir, name)
    if not Location(spark, path).exists():
        raise FileNotFoundError(f"table {name} is not in {data_dir}")
    df = spark.read.parquet(path)
    if missing := [column for column in COLUMNS[name] if column not in df.columns]:
        raise SchemaError(f"table {name} lacks the columns {', '.join(missing)}")
    return df.select(*COLUMNS[name])
