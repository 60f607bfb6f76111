"""Jobs that analyse the sender-recipient graph and how it changes over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions.dates import is_after_day, is_before_day, whole_months_between
from sluicebox.operators.change_points import change_points
from sluicebox.operators.graph.communities import map_communities
from sluicebox.operators.graph.components import connected_components
from sluicebox.operators.graph.diameter import diameters
from sluicebox.operators.graph.messages import (
    message_participants,
    person_names,
    valid_messages,
    weekly_counts,
)
from sluicebox.operators.joins import join_node_attributes, with_totals
from sluicebox.operators.ordering import row_numbers
from sluicebox.runtime import DEFAULT_SEED, frees_scratch, map_concurrently, materialize
from sluicebox.sources.files import read_csv
from sluicebox.sources.outputs import OutputFolder
from sluicebox.sources.tables import read_table

DEFAULT_SPLIT_DATE = "2001-07-25"

EDGE_SCHEMA = "sent_at timestamp_ntz, from_id long, to_id long, from_node long, to_node long, from_name string, to_name string"


def prepare_network(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export valid messages, enriched with names and consecutive node IDs, as the ``edges`` CSV dataset.

    Node IDs start at 1. Senders are ordered by first message sent, followed by non-senders by first message received.
    """
    log_df = read_table(spark, data_dir, "message_log")
    messages_df = valid_messages(log_df)
    first_sent_at = F.min(F.when(F.col("is_sender"), F.col("sent_at")))
    first_activity = message_participants(messages_df).groupBy("person_id")
    first_activity = first_activity.agg(
        first_sent_at.isNull().alias("is_silent"),
        F.coalesce(first_sent_at, F.min("sent_at")).alias("debut"),
    )
    node_ids_df = row_numbers(
        first_activity, ["is_silent", "debut", "person_id"], "node"
    ).select("person_id", "node")
    nodes_df = materialize(node_ids_df.join(person_names(log_df), "person_id"))
    edges_df = join_node_attributes(
        messages_df, nodes_df, "person_id", {"from_id": "from_{}", "to_id": "to_{}"}
    )
    export_df = edges_df.select(
        *messages_df.columns, "from_node", "to_node", "from_name", "to_name"
    )
    return OutputFolder(spark, output_dir).export_csv("edges", export_df)


def weighted_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each directed edge's message count, monthly rate and plotting weight, min-max scaled to [1, 4]."""
    by_edge = _read_valid_messages(spark, data_dir).groupBy("from_id", "to_id")
    counts_df = by_edge.agg(
        F.count("*").alias("n_messages"),
        F.min("sent_at").alias("first"),
        F.max("sent_at").alias("last"),
    )
    stats_df = with_totals(
        materialize(counts_df),
        months=whole_months_between(F.min("first"), F.max("last")),
        fewest=F.min("n_messages"),
        most=F.max("n_messages"),
    )
    # Round in units of 0.01 so that ties (x.5) are exactly representable in floating point.
    hundredths_sql = "bround(300 * (n_messages - fewest) / greatest(most - fewest, 1))"
    return stats_df.selectExpr(
        "from_id",
        "to_id",
        "n_messages",
        "n_messages / greatest(months, 1) AS per_month",
        f"(100 + {hundredths_sql}) / 100 AS weight",
    )


def person_summaries(
    spark: SparkSession, data_dir: str, day: str = DEFAULT_SPLIT_DATE
) -> DataFrame:
    """Return each person's message and contact counts, last message time, and activity before and after ``day``."""
    sent_at = F.col("sent_at")
    log_df = read_table(spark, data_dir, "message_log")
    activity_df = (
        message_participants(valid_messages(log_df))
        .groupBy("person_id")
        .agg(
            F.count_if("is_sender").alias("n_sent"),
            F.count_if(~F.col("is_sender")).alias("n_received"),
            F.count_distinct("other_id").alias("n_contacts"),
            F.max(sent_at).alias("last_at"),
            F.count_if(is_before_day(sent_at, day)).alias("n_before"),
            F.count_if(is_after_day(sent_at, day)).alias("n_after"),
        )
    )
    enriched_df = activity_df.join(
        person_names(log_df).withColumnRenamed("name", "person_name"), "person_id"
    )
    numbered_df = row_numbers(
        enriched_df, [F.asc_nulls_last("person_name"), "person_id"], "node_no", start=0
    )
    return numbered_df.select(
        "person_id", "person_name", "node_no", *activity_df.columns[1:]
    )


def ego_networks(
    spark: SparkSession, data_dir: str, day: str = DEFAULT_SPLIT_DATE
) -> DataFrame:
    """Count messages per person and contact before and after ``day``, and label each edge as kept, lost or new."""
    sent_at = F.col("sent_at")
    is_active_before = F.col("n_before") > 0
    is_active_after = F.col("n_after") > 0
    contacts_df = (
        message_participants(_read_valid_messages(spark, data_dir))
        .groupBy("person_id", F.col("other_id").alias("contact_id"))
        .agg(
            F.count_if(is_before_day(sent_at, day)).alias("n_before"),
            F.count_if(is_after_day(sent_at, day)).alias("n_after"),
            F.max(sent_at).alias("last_at"),
        )
    )
    return contacts_df.withColumn(
        "fate",
        F.when(is_active_before & is_active_after, "kept")
        .when(is_active_before, "lost")
        .when(is_active_after, "new"),
    )


@frees_scratch
def weekly_topology(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    edges_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute weekly graph size, mean degree, diameter, and component and community counts; report change points.

    If ``edges_dir`` is set, read the edges exported by :func:`prepare_network` instead of the raw log.
    """
    messages_df = (
        read_csv(spark, edges_dir, EDGE_SCHEMA)
        if edges_dir
        else _read_valid_messages(spark, data_dir)
    )
    edges_df, components_df, metrics_df = _build_weekly_graphs(messages_df)
    tasks = (
        lambda: map_communities(edges_df, components_df, seed),
        lambda: materialize(metrics_df),
    )
    membership_df, materialized_metrics_df = map_concurrently(
        spark, lambda task: task(), tasks
    )
    community_counts_df = membership_df.groupBy(F.col("graph").alias("week_end")).agg(
        F.expr("count_if(node = community) n_communities")
    )
    weekly_df = materialize(
        materialized_metrics_df.join(community_counts_df, "week_end")
    )
    OutputFolder(spark, output_dir).report(
        change_points=_detect_metric_change_points(
            weekly_df, ["mean_degree", "diameter", "n_communities"]
        )
    )
    return weekly_df


@frees_scratch
def network_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect change points in the network's weekly mean degree and diameter."""
    *_, metrics_df = _build_weekly_graphs(_read_valid_messages(spark, data_dir))
    return _detect_metric_change_points(
        materialize(metrics_df), ["mean_degree", "diameter"]
    )


def sender_change_points(
    spark: SparkSession, data_dir: str, penalty: float = 4.0
) -> DataFrame:
    """Detect change points in each sender's weekly message volume."""
    by_sender_week = weekly_counts(_read_valid_messages(spark, data_dir)).groupBy(
        "from_id", "week_end"
    )
    return change_points(
        materialize(by_sender_week.agg(F.sum("n_messages").alias("value"))),
        "from_id",
        "week_end",
        penalty,
    )


def community_migration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: str = DEFAULT_SPLIT_DATE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each person's community in the full graph and in the subgraph of messages sent after ``day``."""
    by_edge = _read_valid_messages(spark, data_dir).groupBy(
        F.col("from_id").alias("src"), F.col("to_id").alias("dst")
    )
    graph_names = F.array_compact(
        F.array(F.lit("overall"), F.when(is_after_day(F.max("sent_at"), day), "later"))
    )
    edges_df = materialize(
        by_edge.agg(graph_names.alias("graphs")).select(
            F.explode("graphs").alias("graph"), "src", "dst"
        )
    )
    membership_df = map_communities(
        edges_df, connected_components(edges_df, ["graph"]), seed=seed
    )
    OutputFolder(spark, output_dir).report(
        communities=membership_df.filter("node = community")
        .groupBy("graph")
        .agg(F.count("*").alias("n_communities"))
    )
    pivoted_df = (
        membership_df.groupBy("node")
        .pivot("graph", ["overall", "later"])
        .max("community")
    )
    return pivoted_df.selectExpr(
        "node AS person_id",
        "overall AS community_id",
        "later IS NOT NULL AS is_present_later",
        "later AS later_community_id",
    )


def community_flows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: str = DEFAULT_SPLIT_DATE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Aggregate member transitions from each overall community to each community after ``day``.

    A null ``later_community_id`` means the members have no messages after ``day``.
    """
    by_transition = community_migration(spark, data_dir, output_dir, day, seed).groupBy(
        "community_id", "later_community_id"
    )
    flows_df = materialize(
        by_transition.agg(
            F.expr("count(*) n_people"),
            F.expr("sort_array(collect_list(person_id)) members"),
        )
    )
    flows_df = with_totals(flows_df, ["community_id"], community_size=F.sum("n_people"))
    later_size = F.sum(F.when(F.isnotnull("later_community_id"), F.col("n_people")))
    return with_totals(
        flows_df, ["later_community_id"], later_size=later_size
    ).selectExpr(
        "community_id",
        "later_community_id",
        "n_people",
        "community_size",
        "later_size",
        "n_people / community_size AS share",
        "members",
    )


def _read_valid_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_messages(read_table(spark, data_dir, "message_log"))


def _build_weekly_graphs(
    messages_df: DataFrame,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the edges and connected components of the weekly graphs, plus one row of exact metrics per week."""
    edges_df = materialize(
        weekly_counts(messages_df).selectExpr(
            "week_end AS graph", "from_id AS src", "to_id AS dst"
        )
    )
    components_df = connected_components(edges_df, ["graph"])
    sizes_df = components_df.groupBy("graph").agg(
        F.expr("count(*) n_people"), F.expr("count_if(node = component) n_components")
    )
    metrics_df = sizes_df.join(edges_df.groupBy("graph").count(), "graph").join(
        diameters(edges_df, components_df), "graph"
    )
    metric_exprs = [
        "n_people",
        "count AS n_edges",
        "2 * count / n_people AS mean_degree",
        "n_components",
        "diameter",
    ]
    return (
        edges_df,
        components_df,
        metrics_df.selectExpr("graph AS week_end", *metric_exprs),
    )


def _detect_metric_change_points(
    weekly_df: DataFrame, metric_cols: list[str]
) -> DataFrame:
    return change_points(
        weekly_df.unpivot("week_end", metric_cols, "metric", "value"),
        "metric",
        "week_end",
    )
