"""Record linkage: entity resolution for providers and sites, and practice network analysis."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecensus.distributed.similarity import find_similar_pairs
from carecensus.operators import networks, people, practices, sites
from carecensus.plans.inputs import read_physicians, read_tables
from carecensus.sources.output import Output
from carecensus.sources.tables import read_table
from carecensus.sources.workspace import materialize


def duplicate_provider_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people with multiple NPIs, allowing for initials, case differences and misspellings.

    Returns one row per individual provider. Count distinct ``person_id`` for a deduplicated total.
    Colleagues with similar names are distinguished by credentials, specialties, phone and suite.
    """
    resolved = people.resolve_people(read_table(spark, data_dir, "providers"))
    return resolved.select(
        "npi", "last_name", "first_name", "person_id", "registrations"
    )


def practice_site_resolution(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Resolve address variants to sites and count the physicians at each site.

    Merges misspelled, incomplete and differently suffixed addresses. Returns one row per site
    with its most frequent spelling; sizes sum to the number of physicians. Also writes
    ``address_sites``, which maps each raw address to its ``site_id``.
    """
    address_sites = sites.assign_sites(
        practices.sizes(read_physicians(spark, data_dir))
    )
    output = Output.for_job(spark, "practice_site_resolution", output_dir)
    return sites.compute_site_sizes(
        output.publish(address_sites=address_sites)["address_sites"]
    )


def practice_definition_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare practice size distributions across address matching strategies.

    Returns one row per ``definition``: ``exact`` text, ``normalized`` spelling and resolved
    ``site``.
    """
    exact = materialize(practices.sizes(read_physicians(spark, data_dir)))
    normalized = sites.resolve_sites(exact)
    by_site = normalized.groupBy("site_id").agg(
        F.sum("practice_size").alias("practice_size")
    )
    definitions = {"exact": exact, "normalized": normalized, "site": by_site}
    practice_count = F.count("*").alias("practice_count")
    summaries = (
        practices.summarize_sizes(
            sizes.groupBy("practice_size").agg(practice_count)
        ).select(F.lit(name).alias("definition"), "*")
        for name, sizes in definitions.items()
    )
    return reduce(DataFrame.union, summaries)


def similar_address_pairs(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.7
) -> DataFrame:
    """Find near-duplicate street addresses within a city that may refer to the same practice.

    ``similarity`` is the Jaccard similarity of the two lines' trigram sets. The search is
    exact: it finds every pair at or above the threshold.
    """
    physicians = read_physicians(spark, data_dir)
    pairs = find_similar_pairs(
        physicians, ["state", "city"], "address_line1", threshold
    )
    return pairs.withColumnsRenamed({"text_a": "line_a", "text_b": "line_b"})


def practice_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group physicians into networks linked by shared addresses and phone numbers.

    Each network is a connected component identified by its lowest NPI. A physician with no links
    forms a single-member network.
    """
    return networks.build_physician_networks(read_physicians(spark, data_dir))


def replacement_npi_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each replaced NPI to the current NPI by following its replacement chain.

    ``status`` is ``resolved``, ``dangling`` if the final NPI is not in the registry, or ``cycle``.
    """
    return networks.resolve_replacements(read_table(spark, data_dir, "providers"))


def practice_move_rank(
    spark: SparkSession, data_dir: str, *, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Rank practices by PageRank over the physician address changes in the update feed.

    A practice scores higher when physicians move to it from other high-scoring practices.
    """
    providers, updates = read_tables(spark, data_dir, "providers", "provider_updates")
    return networks.rank_practices_by_moves(providers, updates, iterations, damping)
