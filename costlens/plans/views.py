"""The three cost views over a data folder, and their registration by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costlens.operators.anomalies import detect_anomalies
from costlens.operators.costs import cost_by_project_and_env as _governance
from costlens.operators.costs import daily_cost_by_service as _daily
from costlens.sources.tables import resource_billing

VIEW_NAMES = ("v_daily_cost_by_service", "v_cost_by_project_and_env", "v_cost_anomalies_detection")


def daily_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily gross cost, credits and net cost per service, project and currency."""
    return _daily(resource_billing(spark, data_dir))


def governance_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily cost per project and service allocated to environment, cost centre and tool."""
    return _governance(resource_billing(spark, data_dir))


def anomaly_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every daily row scored against the mean of the seven preceding rows of its series."""
    return detect_anomalies(daily_view(spark, data_dir))


def register_views(billing: DataFrame, namespace: str = "") -> dict[str, str]:
    """Create or replace the daily, governance and anomaly views under the names
    ``global_temp.<namespace>_<view>`` (or ``global_temp.<view>`` without a
    namespace). Every session of the Spark application can query them, so SQL users
    and dashboards that share a cluster see the same views. The anomaly view is
    stacked on the daily one. Returns the registered names."""
    names = {v: f"{namespace}_{v}" if namespace else v for v in VIEW_NAMES}
    daily = _daily(billing)
    for view, table in zip(VIEW_NAMES, (daily, _governance(billing), detect_anomalies(daily))):
        table.createOrReplaceGlobalTempView(names[view])
    return {view: f"global_temp.{name}" for view, name in names.items()}


def publish_cost_views(spark: SparkSession, data_dir: str, namespace: str = "costlens") -> DataFrame:
    """Register the three views under ``namespace`` and report, through SQL over
    the registered names, how many rows and how much net cost each holds."""
    names = register_views(resource_billing(spark, data_dir), namespace)
    parts = [
        f"SELECT '{view}' AS view_name, '{name}' AS registered_as, count(*) AS row_count, "
        f"CAST(sum(CAST(net_cost AS DECIMAL(38,4))) AS DOUBLE) AS net_cost FROM {name}"
        for view, name in names.items()
    ]
    return spark.sql(" UNION ALL ".join(parts))
