"""Connected components of stores that share staff and of likely duplicate employee codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    isnotnull,
    lit,
    struct,
    when,
)

from tillcards.functions.codes import integer_code, phone_text, resolve_alias
from tillcards.functions.dates import month_start
from tillcards.operators.links import find_connected_components, count_neighbours
from tillcards.plans.inputs import Inputs
from tillcards.session import materialize, materialize_temp_table
from tillcards.settings import DEFAULT_SETTINGS, Settings
from tillcards.sources.warehouse import Source, Warehouse


def staff_sharing_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group stores that share staff, directly or transitively.

    Employee period totals combine sales across these stores. Two stores are linked if an employee
    had sales at both within a calendar month; shared logins do not create links.
    """
    employee = integer_code("empcode").alias("employee")
    month = month_start("billdate").alias("month")
    monthly_staff = (
        Inputs(spark, source).sales([]).select("store", employee, month).distinct()
    )
    link_key = when(isnotnull("employee"), struct("employee", "month")).alias("link")
    node_links = materialize(monthly_staff.select(col("store").alias("node"), link_key))
    components = materialize_temp_table(find_connected_components(node_links))
    return components.join(
        count_neighbours(node_links, components), "node", "left"
    ).selectExpr(
        "node AS store",
        "group_id",
        "group_size",
        "coalesce(linked, 0) AS linked_stores",
    )


def employee_identity_groups(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Group employee codes by normalized code or phone number to help deduplicate the master.

    Two codes are linked if they parse to the same integer or have ever had the same phone number.
    Each group is identified by its earliest record.
    """
    employees = Warehouse(spark, source).table("employeedata").filter("empcode != ''")
    code_nodes = materialize(
        employees.groupBy("empcode").agg(F.min("src_order").alias("node"))
    )
    normalized_code = integer_code(
        resolve_alias("empcode", settings.code_aliases)
    ).cast("string")
    link_keys = array(
        concat(lit("code "), normalized_code),
        concat(lit("phone "), phone_text("wtspnumber")),
    )
    code_links = employees.select(
        "empcode", explode(link_keys).alias("link")
    ).distinct()
    node_links = materialize(
        code_links.join(code_nodes, "empcode").select("node", "link")
    )
    return code_nodes.join(find_connected_components(node_links), "node").drop("node")
