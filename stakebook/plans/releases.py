"""Release impact analysis: diff dev and prod builds to see how a settings change would affect the gold tables."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.models.valuations import HOLDING_KEY
from stakebook.operators.joins import repartition_by_keys
from stakebook.plans.build import Build
from stakebook.plans.layers import BASE_TABLES, COMPANY_FACTS, DOCUMENTATION
from stakebook.session import run_concurrently
from stakebook.settings import DEFAULT_SETTINGS, Settings
from stakebook.sources.tables import read_table
from stakebook.storage.files import scratch_scope
from stakebook.storage.targets import GOLD, OPERATIONS
from stakebook.storage.warehouse import Warehouse

EARLIER_CALENDAR_SETTINGS = replace(DEFAULT_SETTINGS, calendar_start=date(2019, 1, 1))

# Each fact's diff is partitioned by the key of the entity it tracks over time.
_DIFF_PARTITION_KEYS = {
    "fact_fund_nav": ["fund_name"],
    **dict.fromkeys(COMPANY_FACTS, HOLDING_KEY),
}


def diff_rows(
    prod: DataFrame, dev: DataFrame, together: Sequence[str] = ()
) -> DataFrame:
    """Return rows that occur more often in one `build`, with the number of extra `copies`. Double columns are ignored.

    `together` lists the columns to repartition by, so rows that share those values are compared in the same task.
    """
    compare_cols = [
        column for column, data_type in prod.dtypes if data_type != "double"
    ]
    signed_dfs = (
        df.select(*compare_cols, F.lit(sign).alias("surplus"))
        for df, sign in ((prod, 1), (dev, -1))
    )
    combined = repartition_by_keys(reduce(DataFrame.union, signed_dfs), together)
    net_counts = combined.groupBy(*compare_cols).agg(F.sum("surplus").alias("surplus"))
    build = F.when(F.col("surplus") > 0, "prod").otherwise("dev").alias("build")
    return net_counts.filter("surplus != 0").select(
        build, F.abs("surplus").alias("copies"), *compare_cols
    )


def impact(
    prod: DataFrame, dev: DataFrame, diff_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return one summary row counting each build's rows, the rows found in only one build, and the changed keys."""
    in_prod = F.col("build") == "prod"
    diffs_by_key = diff_df.groupBy(*key).agg(
        F.sum(F.when(in_prod, F.col("copies"))).alias("only_prod"),
        F.sum(F.when(~in_prod, F.col("copies"))).alias("only_dev"),
    )
    row_counts = (
        df.agg(F.count("*").alias(name))
        for df, name in ((prod, "prod_rows"), (dev, "dev_rows"))
    )
    metrics = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [*row_counts, diffs_by_key],
    )
    changed_key_count = F.count_if(
        F.col("only_prod").isNotNull() & F.col("only_dev").isNotNull()
    )
    totals = (
        F.coalesce(F.sum(metric), F.lit(0)).alias(metric)
        for metric in metrics.drop(*key).columns
    )
    return metrics.agg(
        *totals, F.when(F.lit(bool(key)), changed_key_count).alias("changed_keys")
    )


def run_release_impact_report(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = EARLIER_CALENDAR_SETTINGS,
    warehouse: Warehouse | None = None,
    released: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build 'prod' with the `released` settings and 'dev' with `settings`, and count the gold rows that differ.

    The differing rows are published to 'dev' as `<model>_differences`.
    """
    warehouse = warehouse or Warehouse.sandbox(spark)
    prod, dev = (
        replace(warehouse, target=replace(warehouse.target, name=name))
        for name in ("prod", "dev")
    )
    read_source = partial(read_table, spark, data_dir)
    builds = Build(prod, read_source, released), Build(dev, read_source, settings)
    for build in builds:
        with scratch_scope():
            build.run(checked=False)

    def compare_model(model: str) -> DataFrame:
        tables = prod.read(GOLD, model), dev.read(GOLD, model)
        diff_df = diff_rows(*tables, _DIFF_PARTITION_KEYS.get(model, ()))
        published_diff = dev.publish_table(OPERATIONS, f"{model}_differences", diff_df)
        return impact(*tables, published_diff, DOCUMENTATION[model].key).select(
            F.lit(model).alias("model"), "*"
        )

    # Compare the large tables sequentially, so only one table's shuffle files are on disk at a time.
    base_results = run_concurrently(
        spark, *(partial(compare_model, model) for model in BASE_TABLES)
    )
    return reduce(DataFrame.union, [*base_results, *map(compare_model, COMPANY_FACTS)])
