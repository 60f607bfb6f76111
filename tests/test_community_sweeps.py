import re

from pyspark.sql import DataFrameWriter

from sluicebox.operators.graph import communities
from sluicebox.operators.graph.edges import symmetrize_edges
from sluicebox.runtime import materialize
from tests.support import get_executed_plan


def test_sweep_broadcasts_no_node_tables_except_labels(spark, monkeypatch):
    ring = spark.range(60).selectExpr(
        "'ring' AS graph", "id AS src", "(id + 1) % 60 AS dst", "1L AS weight"
    )
    edges = materialize(symmetrize_edges(ring))
    labels = materialize(
        ring.selectExpr("graph", "src AS node", "src div 6 AS community")
    )
    state = communities._compute_best_moves(edges, labels)
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    assert communities._compute_best_moves(edges, labels, state).count() == 60
    assert (
        re.findall(r"BroadcastHashJoin \[graph#\d+, (node|src|dst)#", "".join(plans))
        == []
    )


def test_merge_and_move_steps_broadcast_only_one_row_per_graph(spark, monkeypatch):
    triangles = spark.range(12).selectExpr(
        "'g' AS graph", "id AS src", "id div 3 * 3 + (id + 1) % 3 AS dst"
    )
    edges = materialize(symmetrize_edges(triangles).selectExpr("*", "1L AS weight"))
    components = materialize(
        triangles.selectExpr("graph", "src AS node", "src div 3 * 3 AS component")
    )
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    labels = communities._detect_communities_distributed(edges, components, 14)
    *step_plans, _relabel_plan = plans
    assert step_plans and not re.findall(
        r"BroadcastHashJoin \[graph#\d+, \w+", "".join(step_plans)
    )
    assert sorted(labels.collect()) == sorted(components.collect())
