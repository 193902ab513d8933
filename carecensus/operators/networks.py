"""Graph analysis of the registry: shared practice sites, NPI replacements and physician moves."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecensus.distributed.graphs import connected_components, follow_links, page_rank
from carecensus.distributed.joins import spread_join
from carecensus.functions.addresses import address
from carecensus.functions.identifiers import clean_phone
from carecensus.functions.text import digest
from carecensus.operators.history import physician_moves
from carecensus.sources.workspace import materialize


def build_physician_networks(physicians: DataFrame) -> DataFrame:
    """Return ``(npi, network_id, network_size)``, linking physicians by shared address or phone.

    Addresses and phones are nodes, and each physician is an edge between the two. An address with
    many physicians is therefore a single node, which avoids a self-join on physicians.
    """
    address_hash = F.when(F.col("address_line1").isNotNull(), digest(address()))
    phone = clean_phone(F.col("phone")).cast("binary")
    node_id = F.coalesce(address_hash, phone, digest(F.col("npi")))
    physician_nodes = materialize(
        physicians.select("npi", node_id.alias("node"), phone.alias("phone"))
    )
    edges = (
        physician_nodes.where(F.col("node") != F.col("phone"))
        .select("node", "phone")
        .distinct()
    )

    components = connected_components(materialize(edges.toDF("src", "dst")))
    physician_components = materialize(
        spread_join(physician_nodes, components, ["node"], "left").select(
            "npi", F.coalesce("component", "node").alias("component")
        )
    )
    networks = physician_components.groupBy("component").agg(
        F.min("npi").alias("network_id"), F.count("*").alias("network_size")
    )
    return spread_join(physician_components, networks, ["component"]).drop("component")


def resolve_replacements(providers: DataFrame) -> DataFrame:
    """Return ``(npi, final_npi, hops, status)`` for every provider whose NPI was replaced."""
    links = providers.select("npi", "replacement_npi").toDF("node", "target").dropna()
    registry = providers.select(
        F.col("npi").alias("target"), F.lit(True).alias("known")
    )
    status = (
        F.when(F.col("target").isNull(), "cycle")
        .when(F.col("known"), "resolved")
        .otherwise("dangling")
    )
    return spread_join(follow_links(links), registry, ["target"], "left").select(
        F.col("node").alias("npi"),
        F.col("target").alias("final_npi"),
        F.col("hops").cast("int"),
        status.alias("status"),
    )


def rank_practices_by_moves(
    providers: DataFrame, updates: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return move counts and a PageRank ``score`` for each address physicians moved to or from."""
    practice_address = F.when(F.col("address_line1").isNotNull(), address())
    move_counts = materialize(
        physician_moves(providers, updates, practice_address)
        .groupBy("origin", "destination")
        .agg(F.count("*").alias("weight"))
    )
    endpoints = F.posexplode(F.array("origin", "destination")).alias(
        "arriving", "address"
    )
    practices = materialize(
        move_counts.select("weight", endpoints)
        .groupBy("address")
        .agg(
            F.sum(F.col("weight") * F.col("arriving")).alias("moves_in"),
            F.sum(F.col("weight") * (1 - F.col("arriving"))).alias("moves_out"),
        )
        .withColumn("node", digest(F.col("address")))
    )
    edges = move_counts.select(
        digest(F.col("origin")).alias("src"),
        digest(F.col("destination")).alias("dst"),
        "weight",
    )
    ranked = page_rank(practices, edges, iterations, damping)
    return ranked.select("address.*", "moves_in", "moves_out", "score")
