"""The layout of a warehouse under one root folder."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from punctual.operators.aggregates import GOLD_MODELS, GoldModel
from punctual.operators.cleaning import VERDICT_EXPRS, RAW_VALUES, accepted_part
from punctual.schemas import BRONZE, FLIGHT_KEY, INT, QUARANTINE, REPORT, SILVER
from punctual.sources.folders import Folder
from punctual.sources.layers import Layer, TableLayout
from punctual.sources.tables import KeyedTable

FLIGHTS = "flights"
REJECTS = "quarantine"


class Warehouse:
    """The bronze, silver and gold layers, with their tables and file logs.

    `base` holds read-only tables to start from, keyed by `<layer>_<table>`, e.g. "bronze_flights"
    or "silver_files_log". All writes go to `root`, so a job can be replayed against a snapshot of
    any size without copying it.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base: Mapping[str, DataFrame] | None = None,
    ):
        def get_base_tables(layer: str) -> dict[str, DataFrame]:
            return {
                name.removeprefix(f"{layer}_"): df
                for name, df in (base or {}).items()
                if name.startswith(f"{layer}_")
            }

        bronze_tables = {FLIGHTS: TableLayout(BRONZE)}
        partition_exprs = VERDICT_EXPRS | {
            "flight_year": "if(_raw IS NULL, year(fl_date), NULL)"
        }
        silver_tables = {
            FLIGHTS: TableLayout(
                SILVER, partition_exprs, hidden=[RAW_VALUES], view=accepted_part
            ),
            REJECTS: TableLayout(QUARANTINE, sparse=True),
        }
        per_file_tables = {
            model.per_file_name: TableLayout(model.per_file_schema)
            for model in GOLD_MODELS
        }
        self.spark = spark
        self.folder = Folder(spark, root)
        self.bronze = Layer(
            self.folder / "bronze", bronze_tables, get_base_tables("bronze")
        )
        self.silver = Layer(
            self.folder / "silver", silver_tables, get_base_tables("silver")
        )
        # Keyed and per-file gold have separate logs, so neither skips files the other processed.
        self.gold = Layer(self.folder / "gold", {}, get_base_tables("gold"))
        self.per_file_gold = Layer(
            self.folder / "gold_per_file", per_file_tables, get_base_tables("gold")
        )
        self._gold_tables: dict[str, KeyedTable] = {}

    def exists(self) -> bool:
        return self.silver.exists()

    def create(self) -> None:
        """Create the layers and their logs if they don't exist."""
        for layer in (self.bronze, self.silver, self.gold, self.per_file_gold):
            layer.create()

    def gold_log(self) -> DataFrame:
        """Return the per-file gold log if that layer is in use, else the keyed gold log."""
        return (
            self.per_file_gold if self.per_file_gold.is_in_use() else self.gold
        ).log()

    def gold_table(self, model: GoldModel) -> KeyedTable:
        table = KeyedTable(
            self.gold.folder / model.name, model.schema, model.keys, "flight_year"
        )
        return self._gold_tables.setdefault(model.name, table)

    def current_flights(self) -> KeyedTable:
        """Return the table with one report per flight, partitioned by month (e.g. 201806)."""
        schema = StructType(list(REPORT)).add("year_month", INT)
        return KeyedTable(
            self.silver.folder / "current_flights", schema, FLIGHT_KEY, "year_month"
        )
