"""Register a store's tables as SQL views, along with the analytical views built on them."""

from functools import partial

from pyspark.sql import DataFrame

from skyledger.loads.responses import AUDIT_TABLES
from skyledger.operators.views import VIEWS, define_view, define_views
from skyledger.runtime import files
from skyledger.runtime.threads import run_all
from skyledger.sources.store import MAIN_TABLES, Store
from skyledger.sources.table import Table


def publish(store: Store, temporary: bool = False) -> list[str]:
    """Register the main tables, audit tables and analytical views in the current database and return their names.

    Each table is exposed as a view over its Parquet folder, which is listed again on every query. The views therefore
    reflect later writes from any writer and do not depend on this package. They are visible to all sessions that share
    the catalog, or only to this session if ``temporary`` is set. Existing definitions are replaced.
    """
    tables = [store.table(spec) for spec in (*MAIN_TABLES, *AUDIT_TABLES)]

    def register_view(table: Table) -> None:
        table.settle()
        folder = files.qualify_path(store.spark, table.path).replace("`", "``")
        query = f"SELECT {', '.join(table.spec.schema.names)} FROM parquet.`{folder}`"
        define_view(store.spark, table.spec.name, query, temporary)

    run_all(store.spark, *(partial(register_view, table) for table in tables))
    define_views(store.spark, temporary)
    return [*(table.spec.name for table in tables), *VIEWS]


def run_sql(store: Store, query: str) -> DataFrame:
    """Run a SQL query against a store's tables and views without modifying the persistent catalog."""
    publish(store, temporary=True)
    return store.spark.sql(query)
