"""SQL models over bronze sources: build order, materialization and checks.

A model is a named SELECT with its references; it is stored as a table or a
view. Every model is built after the models it refers to.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkflow.operators.checks import NOT_NULL, UNIQUE, Check, run_checks
from rinkflow.plans.catalog import materialize_table, materialize_view, read_model

TABLE, VIEW = "table", "view"


@dataclass(frozen=True)
class Model:
    name: str
    sql: str
    refs: tuple[str, ...] = ()
    materialized: str | None = None   # None: the project default


@dataclass
class Project:
    models: list[Model]
    default_materialization: str = VIEW


def starter_project(source_schema: str = "bronze") -> Project:
    """The two starter models.

    The first model holds every team-season id plus one null row (a union
    that keeps duplicates); the second keeps the rows of the first whose id
    equals the smallest team-season id, which drops the null row.
    """
    first = Model(
        "my_first_dbt_model",
        f"SELECT team_season_id AS id FROM `{source_schema}`.`teams` UNION ALL SELECT CAST(NULL AS BIGINT)",
        refs=(f"{source_schema}.teams",), materialized=TABLE)
    second = Model(
        "my_second_dbt_model",
        f"""SELECT * FROM my_first_dbt_model
            WHERE id = (SELECT min(team_season_id) FROM `{source_schema}`.`teams`)""",
        refs=("my_first_dbt_model",))
    return Project([first, second], VIEW)


def starter_checks() -> list[Check]:
    return [Check(m, "id", c) for m in ("my_first_dbt_model", "my_second_dbt_model")
            for c in (UNIQUE, NOT_NULL)]


def build_models(spark: SparkSession, project: Project, root: str, schema: str | None = None) -> DataFrame:
    """Build every model in dependency order; report model, kind and rows."""
    models = {m.name: m for m in project.models}
    order = TopologicalSorter({m.name: sorted(set(m.refs) & set(models)) for m in project.models}).static_order()
    reports = []
    for m in map(models.get, order):
        kind = m.materialized or project.default_materialization
        if kind == TABLE:
            df = materialize_table(spark, m.sql, m.name, root, schema)
        else:
            df = materialize_view(spark, m.sql, m.name, schema)
        reports.append(df.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
                       .select(F.lit(m.name).alias("model"), F.lit(kind).alias("materialized"), "n_rows"))
    return reduce(DataFrame.unionByName, reports)


def run_model_checks(spark: SparkSession, checks: list[Check], schema: str | None = None) -> DataFrame:
    """Run checks declared on models, reading each model's stored output."""
    tables = {c.table_name: read_model(spark, c.table_name, schema) for c in checks}
    return run_checks(tables, checks)
