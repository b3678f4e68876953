"""The data catalog: metadata about a warehouse's published models, read from the Spark catalog."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.plans.build import Build
from stakebook.plans.layers import AREAS, DOCUMENTATION, get_materialization
from stakebook.plans.publishing import counted
from stakebook.settings import DEFAULT_SETTINGS, Settings
from stakebook.sources.tables import read_table
from stakebook.storage.targets import OPERATIONS
from stakebook.storage.warehouse import Warehouse


def data_catalog(warehouse: Warehouse) -> DataFrame:
    """Return one row per column of every seed and model, with the model's sources, row count and description."""
    return reduce(
        DataFrame.union, (_get_column_metadata(warehouse, model) for model in AREAS)
    )


def run_warehouse_catalog(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Publish every model with its description, then write the data catalog."""
    warehouse = warehouse or Warehouse.sandbox(spark)
    Build(warehouse, partial(read_table, spark, data_dir), settings).run(checked=False)
    return warehouse.publish_table(OPERATIONS, "data_catalog", data_catalog(warehouse))


def _get_column_metadata(warehouse: Warehouse, model: str) -> DataFrame:
    area = AREAS[model]
    model_df = warehouse.read(area, model)
    catalog_entry = warehouse.spark.catalog.getTable(warehouse.name(area, model))
    column_names, data_types = (F.lit(list(values)) for values in zip(*model_df.dtypes))
    columns_df = counted(model_df).select(
        "row_count", F.posexplode(column_names).alias("place", "name")
    )
    return columns_df.select(
        F.lit(model).alias("model"),
        F.lit(area.layer).alias("layer"),
        F.lit(get_materialization(model)).alias("kind"),
        F.col("name").alias("column_name"),
        (F.col("place") + 1).alias("position"),
        F.get(data_types, "place").alias("data_type"),
        F.lit(",".join(sorted(DOCUMENTATION[model].sources))).alias("sources"),
        "row_count",
        F.lit(catalog_entry.description).alias("description"),
    )
