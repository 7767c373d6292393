"""Register tables in the Spark catalog so that SQL clients can query them by name."""

from dataclasses import dataclass

from matchmart.functions.keys import quoted
from matchmart.storage.warehouse import CDC_LAYER, MART_LAYER, RAW_LAYER, Warehouse

SCHEMA_BY_TABLE = dict.fromkeys(RAW_LAYER + CDC_LAYER, "raw") | dict.fromkeys(
    MART_LAYER, "modelled"
)


@dataclass(frozen=True)
class Publication:
    """Names like ``cricket_prod_raw.deliveries`` and ``cricket_dev_modelled.game``."""

    project: str
    target: str | None = None

    def schema(self, table_name: str) -> str:
        return "_".join(
            filter(None, (self.project, self.target, SCHEMA_BY_TABLE[table_name]))
        )

    def name(self, table_name: str) -> str:
        return f"{self.schema(table_name)}.{table_name}"

    def publish(self, warehouse: Warehouse) -> None:
        """Register each existing raw, CDC and mart table, pointing it at its current data."""
        spark = warehouse.spark
        for schema in set(map(self.schema, SCHEMA_BY_TABLE)):
            location = f"{warehouse.root}/catalog/{schema}".replace("'", r"\'")
            spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {quoted(schema)} LOCATION '{location}'"
            )
        for name, table in warehouse.tables().items():
            if name in SCHEMA_BY_TABLE and table.exists():
                table.register(self.name(name))
