"""Load listens, friend lists and artist names into a persisted graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.operators.graph.edges import to_undirected_edges
from sluicebox.operators.joins import union_all
from sluicebox.operators.recommend.listening import listen_edges
from sluicebox.plans import check_data
from sluicebox.runtime import frees_scratch, map_concurrently, materialize
from sluicebox.sources.files import read_delimited
from sluicebox.sources.outputs import OutputFolder
from sluicebox.sources.stored import DEFAULT_BUCKETS, MergeOnReadTable
from sluicebox.sources.tables import SCHEMAS, read_table

INPUT_TABLES = ("listens", "friendships", "artists")


class MusicGraph:
    """A graph stored in one directory as node tables (``user``, ``artist``) and edge tables (``listen``, ``friend``)."""

    def __init__(
        self, spark: SparkSession, graph_dir: str, n_buckets: int = DEFAULT_BUCKETS
    ):
        self.spark = spark
        table_specs = {
            "user": ("user_id long", ["user_id"]),
            "friend": (SCHEMAS["friendships"], ["user_id", "friend_id"]),
            "listen": (SCHEMAS["listens"], ["user_id", "artist_id", "weight"]),
            "artist": (SCHEMAS["artists"], ["artist_id"]),
        }
        self.tables = {
            kind: MergeOnReadTable(spark, f"{graph_dir}/{kind}", *spec, n_buckets)
            for kind, spec in table_specs.items()
        }
        self._names = MergeOnReadTable(
            spark, f"{graph_dir}/known_names", *table_specs["artist"], n_buckets
        )

    @frees_scratch
    def load(
        self, listens: DataFrame, friendships: DataFrame, artists: DataFrame
    ) -> None:
        """Upsert one batch. Nodes are written first, so an interrupted load leaves no dangling edges.

        An artist name alone does not create a node, but is stored in case the artist's first listen arrives later.
        """
        valid_listens = materialize(listen_edges(listens))
        friend_edges = materialize(
            to_undirected_edges(friendships, "user_id", "friend_id").toDF(
                "user_id", "friend_id"
            )
        )
        check_data(
            artists.groupBy("artist_id").count().filter("count > 1").dropna().isEmpty(),
            "an artist is listed twice",
        )
        self._names.merge(artists.dropna(subset=["artist_id"]))

        existing_artists = self.tables["artist"].history(artists.select("artist_id"))
        artist_ids = (
            valid_listens.select("artist_id")
            .union(existing_artists.select("artist_id"))
            .distinct()
        )
        self._merge(
            user=valid_listens.select("user_id").union(
                friend_edges.selectExpr("explode(array(user_id, friend_id))")
            ),
            artist=artist_ids.join(self._names.read(artist_ids), "artist_id", "left"),
        )
        self._merge(listen=valid_listens, friend=friend_edges)

    def check_keys(self) -> None:
        """Fail if any version of the user or artist table has conflicting rows for the same key."""
        for kind in ("user", "artist"):
            table = self.tables[kind]
            duplicate_keys = (
                table.history()
                .distinct()
                .groupBy(*table.key, "version")
                .count()
                .filter("count > 1")
            )
            check_data(duplicate_keys.isEmpty(), f"{kind} keys are not unique")

    def rows(self) -> DataFrame:
        """Return the union of all nodes and edges, tagged with a ``kind`` column."""
        return union_all(
            [
                table.read().select(F.lit(kind).alias("kind"), "*")
                for kind, table in self.tables.items()
            ]
        )

    def _merge(self, **updates: DataFrame) -> None:
        map_concurrently(
            self.spark, lambda kind: self.tables[kind].merge(updates[kind]), updates
        )


def load_graph(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    from_tsv: bool = False,
    n_buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Upsert ``data_dir`` as one batch into the graph under ``output_dir`` and return the full graph.

    Loads are idempotent and independent of batching. With ``from_tsv``, the inputs are ``NAME.tsv`` files with
    headers. Rows that cannot form an edge are quarantined in ``rejected_rows``. ``n_buckets`` is the number of
    partitions per table and must be the same for every load of a graph; allow one per gigabyte.
    """
    listens, friendships, artists = (
        (
            read_delimited(
                spark, f"{data_dir}/{name}.tsv", SCHEMAS[name], sep="\t", quoted=False
            )
            if from_tsv
            else read_table(spark, data_dir, name)
        )
        for name in INPUT_TABLES
    )
    output = OutputFolder(spark, output_dir)
    rejected_by_source = {
        "listens": listens.filter(
            "user_id IS NULL OR artist_id IS NULL OR weight IS NULL"
        ),
        "friendships": friendships.filter(
            "user_id IS NULL OR friend_id IS NULL OR user_id = friend_id"
        ),
    }
    rejected_rows = union_all(
        [
            df.withColumn("source", F.lit(source))
            for source, df in rejected_by_source.items()
        ]
    )
    output.write_parquet("rejected_rows", rejected_rows)
    output.report(
        rejected=rejected_rows.groupBy("source").agg(F.count("*").alias("n_rows"))
    )

    graph = MusicGraph(spark, f"{output.root}/graph", n_buckets)
    graph.load(listens, friendships, artists)
    graph.check_keys()
    return graph.rows()
