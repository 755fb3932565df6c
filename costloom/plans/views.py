"""Temporary views for running ad hoc SQL against a warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from costloom.functions.json_values import parse_strict
from costloom.operators.curation import DIMENSIONS
from costloom.plans import curate, explain
from costloom.plans.export import PRICED_LINES
from costloom.schemas import LINE_ITEMS
from costloom.sources.warehouse import Warehouse

# Views over tables that only exist after their job has run.
_OPTIONAL_VIEWS = {
    **{f"dim_{name}": f"{curate.DIMENSION_FOLDER}/{name}" for name in DIMENSIONS},
    "faulty_records": curate.FAULTY_RECORDS,
    "anomaly_days": explain.ANOMALY_DAYS,
    "top_anomaly": explain.TOP_ANOMALY,
}

_COST_RECORDS = """
CREATE OR REPLACE TEMPORARY VIEW cost_records AS
SELECT struct(
    CAST(usage_date AS STRING) AS usage_date, account_id, cloud_vendor, service, region, resource_id, usage_type,
    usage_qty, unit, cost_usd, currency, struct(team, env, app) AS tags
) AS cost_record
FROM line_items
"""


class Views:
    """Registers warehouse tables as session-scoped temporary views. The views are not materialized.

    ``cost_records`` exposes each row of ``line_items`` as a ``cost_record`` struct. ``raw_records`` exposes each
    loaded record as the variant column ``record``, so fields omitted from the fact table can also be queried:
    ``SELECT record:tags.cost_center::string FROM raw_records``.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self._bind_tables()
        warehouse.spark.sql(_COST_RECORDS)

    def sql(self, statement: str) -> DataFrame:
        """Refresh the views to pick up the latest writes from any job, then run the SQL statement."""
        self._bind_tables()
        return self.warehouse.spark.sql(statement)

    def _bind_tables(self) -> None:
        optional_tables = {
            view: self.warehouse.table(name) for view, name in _OPTIONAL_VIEWS.items()
        }
        views = {
            "job_state": self.warehouse.state.read(),
            "line_items": self.warehouse.table(PRICED_LINES, LINE_ITEMS).read(),
            "raw_records": self.warehouse.raw.read().withColumn(
                "record", parse_strict(col("raw_json"))
            ),
            "fact": self.warehouse.fact.read(),
            **{
                view: table.read()
                for view, table in optional_tables.items()
                if table.exists()
            },
        }
        for view, df in views.items():
            df.createOrReplaceTempView(view)
