"""Expose a live warehouse under the snapshot table names, so that queries can read either."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from punctual.operators.aggregates import CARRIERS, ROUTES, GoldModel
from punctual.session import checkpoint_df, get_settings_by_prefix
from punctual.sources.landing import LandingFolder
from punctual.sources.snapshot import Snapshot
from punctual.sources.topics import DEFAULT_TOPIC, FolderTopic, KafkaTopic, Topic
from punctual.sources.warehouse import FLIGHTS, REJECTS, Warehouse

LANDING_SETTING = "spark.punctual.landing.dir"
KAFKA_SERVERS_SETTING = "spark.punctual.kafka.servers"
KAFKA_TOPIC_SETTING = "spark.punctual.kafka.topic"
# Settings under this prefix are passed to the Kafka client, e.g. group.id or security.protocol.
KAFKA_CLIENT_PREFIX = "spark.punctual.kafka.client."


def get_landing_folder(warehouse: Warehouse) -> LandingFolder:
    """Return the folder configured by LANDING_SETTING, defaulting to `<root>/landing`."""
    path = warehouse.spark.conf.get(
        LANDING_SETTING, (warehouse.folder / "landing").path
    )
    return LandingFolder(warehouse.spark, path)


def get_topic(warehouse: Warehouse) -> Topic:
    """Return a KafkaTopic if KAFKA_SERVERS_SETTING is set, else a FolderTopic at `<root>/topic`."""
    spark = warehouse.spark
    if servers := spark.conf.get(KAFKA_SERVERS_SETTING, None):
        client_settings = get_settings_by_prefix(spark, KAFKA_CLIENT_PREFIX)
        options = {f"kafka.{key}": value for key, value in client_settings.items()}
        topic_name = spark.conf.get(KAFKA_TOPIC_SETTING, DEFAULT_TOPIC)
        return KafkaTopic(spark, servers, topic_name, options)
    return FolderTopic(warehouse.folder / "topic")


_READERS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "landing_files": lambda warehouse: get_landing_folder(warehouse).files(),
    "landing_lines": lambda warehouse: get_landing_folder(warehouse).lines(),
    "bronze_flights": lambda warehouse: warehouse.bronze.read(FLIGHTS),
    "silver_flights": lambda warehouse: warehouse.silver.read(FLIGHTS),
    "bronze_files_log": lambda warehouse: warehouse.bronze.log(),
    "silver_files_log": lambda warehouse: warehouse.silver.log(),
    "gold_files_log": lambda warehouse: warehouse.gold_log(),
    "ingest_requests": lambda warehouse: get_topic(warehouse).history(),
    "quarantine": lambda warehouse: warehouse.silver.read(REJECTS),
    "current_flights": lambda warehouse: warehouse.current_flights().read(),
    CARRIERS.name: lambda warehouse: warehouse.gold_table(CARRIERS).read(),
    ROUTES.name: lambda warehouse: warehouse.gold_table(ROUTES).read(),
    CARRIERS.per_file_name: lambda warehouse: warehouse.per_file_gold.read(
        CARRIERS.per_file_name
    ),
    ROUTES.per_file_name: lambda warehouse: warehouse.per_file_gold.read(
        ROUTES.per_file_name
    ),
}


def run_sql(warehouse: Warehouse, statement: str) -> DataFrame:
    """Run a SQL statement, registering temp views only for tables whose names appear in it."""
    for name, reader in _READERS.items():
        if name in statement.lower():
            reader(warehouse).createOrReplaceTempView(name)
    return warehouse.spark.sql(statement)


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read the named tables from the warehouse or snapshot at `folder`."""
    warehouse = Warehouse(spark, folder)
    if warehouse.exists():
        return [_READERS[name](warehouse) for name in names]
    return Snapshot(spark, folder).tables(*names)


def silver_flights(spark: SparkSession, folder: str) -> DataFrame:
    return read_tables(spark, folder, "silver_flights")[0]


def read_or_build_gold(
    spark: SparkSession,
    folder: str,
    model: GoldModel,
    silver_filter: Column | str = "true",
) -> DataFrame:
    """Read the gold table if it exists, else build it from silver rows matching `silver_filter`."""
    table = Warehouse(spark, folder).gold_table(model)
    if table.exists():
        return table.read()
    return model.aggregate(silver_flights(spark, folder).filter(silver_filter))


def read_or_build_per_file(
    spark: SparkSession, folder: str, model: GoldModel
) -> DataFrame:
    """Read the per-file gold table if it exists, else build it from silver."""
    layer = Warehouse(spark, folder).per_file_gold
    if layer.is_in_use():
        return layer.read(model.per_file_name)
    return model.aggregate_per_file(silver_flights(spark, folder))


def read_gold_keys(
    spark: SparkSession, folder: str, model: GoldModel
) -> dict[str, DataFrame]:
    """Return the key columns of a model's keyed and per-file tables, by table name.

    Missing tables are derived from a single shared scan of silver.
    """
    warehouse = Warehouse(spark, folder)
    per_file_df = read_or_build_per_file(spark, folder, model).select(model.keys)
    if warehouse.gold_table(model).exists() or warehouse.per_file_gold.is_in_use():
        keyed_df = read_or_build_gold(spark, folder, model).select(model.keys)
    else:
        per_file_df = checkpoint_df(per_file_df)
        keyed_df = per_file_df.dropna().distinct()
    return {model.name: keyed_df, model.per_file_name: per_file_df}
