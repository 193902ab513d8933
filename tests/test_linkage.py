"""Tests for practice networks, PageRank, and provider and site resolution on synthetic data."""

import random
import re
from collections import Counter
from contextlib import suppress
from itertools import cycle, product
from pathlib import Path
from string import ascii_uppercase

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from carecensus.distributed import spelling
from carecensus.functions.addresses import normalized_address
from carecensus.plans import inputs_sql as sql
from carecensus.plans import linkage
from carecensus.schema import ADDRESS_COLUMNS
from carecensus.session import session_conf
from carecensus.sources.output import Output
from carecensus.sources.workspace import shared_dir
from tests.support import (
    assert_same_rows,
    find_connected_components,
    sort_rows,
    provider,
    read_rows,
    rows,
    run_sql,
    write_tables,
)


def brute_force_connected_components(data_dir: str) -> list[tuple]:
    _, physicians = run_sql(
        data_dir, f"SELECT npi, phone, {sql.ADDRESS} FROM {sql.PHYSICIANS}"
    )
    edges = []
    for npi, phone, *address in physicians:
        digits = tuple(re.findall("[0-9]", phone or ""))
        edges.append((npi, tuple(address) if address[0] is not None else npi))
        edges.append(
            (npi, digits if len(digits) == 10 and len(set(digits)) > 1 else npi)
        )
    networks = (
        [node for node in component if isinstance(node, str)]
        for component in find_connected_components(edges)
    )
    return sort_rows((npi, min(npis), len(npis)) for npis in networks for npi in npis)


def brute_force_pagerank(data_dir: str, iterations: int) -> list[tuple]:
    _, moves = run_sql(
        data_dir,
        f"""WITH located AS (SELECT npi, n, [{sql.ADDRESS}] AS place FROM {sql.VERSIONS}
                             WHERE {sql.IS_PHYSICIAN} AND address_line1 IS NOT NULL)
            SELECT a.place, b.place FROM located AS a JOIN located AS b USING (npi)
            WHERE b.n = a.n + 1""",
    )
    moves = [(tuple(src), tuple(dst)) for src, dst in moves if src != dst]
    out_degree = Counter(src for src, _ in moves)
    in_degree = Counter(dst for _, dst in moves)
    nodes = {*out_degree, *in_degree}
    ranks = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations):
        dangling_mass = sum(ranks[node] for node in nodes if not out_degree[node])
        next_ranks = {
            node: (0.15 + 0.85 * dangling_mass) / len(nodes) for node in nodes
        }
        for src, dst in moves:
            next_ranks[dst] += 0.85 * ranks[src] / out_degree[src]
        ranks = next_ranks
    return [(*node, in_degree[node], out_degree[node], ranks[node]) for node in nodes]


def test_networks_match_brute_force_components(spark, any_dir):
    assert rows(
        linkage.practice_networks(spark, any_dir)
    ) == brute_force_connected_components(any_dir)


def test_move_rank_matches_brute_force_pagerank(spark, any_dir):
    ranks = linkage.practice_move_rank(spark, any_dir)
    assert_same_rows(rows(ranks), brute_force_pagerank(any_dir, 20))


def test_graph_jobs_handle_hot_keys(spark, awkward_dir, as_if_large):
    assert rows(
        linkage.practice_networks(spark, awkward_dir)
    ) == brute_force_connected_components(awkward_dir)
    ranks = linkage.practice_move_rank(spark, awkward_dir, iterations=7)
    assert_same_rows(rows(ranks), brute_force_pagerank(awkward_dir, 7))


def person(npi, first, last, street="1 ELM ST", **fields):
    defaults = {"address_line1": street, "city": "ALDER", "entity_type": "1"}
    return provider(npi, first_name=first, last_name=last, **{**defaults, **fields})


def find_duplicate_clusters(spark, data_dir) -> set[frozenset]:
    resolved = rows(linkage.duplicate_provider_resolution(spark, data_dir))
    clusters = find_connected_components(
        (npi, person_id) for npi, _, _, person_id, _ in resolved
    )
    expected = {(npi, min(npis), len(npis)) for npis in clusters for npi in npis}
    assert [(row[0], *row[3:]) for row in resolved] == sorted(expected)
    return {npis for npis in clusters if len(npis) > 1}


def test_clusters_duplicate_registrations(spark, tmp_path):
    registry = [
        person("a1", "JORVIN", "VELMORA", phone="0100000001"),
        person("a2", "Jorvín", "Vélmöra", "1 Elm Street"),
        person("a3", "J.", "VELMORA"),
        person("a4", "JORVIN", "VELMRA"),
        person("a5", "JORIVN", "VELMORA", "9 FAR RD", phone="(010) 000-0001"),
        person("b1", "MELKA", "O'TANNIK"),
        person("b2", "MELKA", "OTANNIK"),
        person("relative", "MARTOK", "O'TANNIK"),
        person("either of two", "M", "O'TANNIK"),
        person(
            "namesake elsewhere", "JORVIN", "VELMORA", "2 OAK ST", phone="0000000000"
        ),
        person("namesake nowhere", "JORVIN", "VELMORA", None, phone="0000000000"),
        person("short name", "TAM", "RIX"),
        person("other short name", "TOM", "RIX"),
        person("company", "JORVIN", "VELMORA", entity_type="2"),
        person("blank 1", None, None),
        person("blank 2", None, None),
    ]
    assert find_duplicate_clusters(
        spark, write_tables(tmp_path, providers=registry)
    ) == {
        frozenset({"a1", "a2", "a3", "a4", "a5"}),
        frozenset({"b1", "b2"}),
    }


def test_secondary_attributes_confirm_or_reject_name_matches(spark, tmp_path):
    doctor = {"credential": "MD", "code_1": "207R"}
    nurse = {"credential": "RN", "code_1": "163W"}
    registry = [
        person("swap 1", "JOHN", "VELMORA"),
        person("swap 2", "JONH", "VELMORA"),
        person("short 1", "ANA", "LI", **doctor),
        person("short 2", "ANA", "LY", credential="m.d.", code_2="207R"),
        person("initial and typo 1", "PETRA", "TANNIKER", **nurse),
        person("initial and typo 2", "P.", "TANIKER", **nurse),
        person("fits the initial less", "PAVEL", "TANNIKER", **doctor),
        person("new specialty 1", "OSKAR", "BRELIN", **doctor),
        person(
            "new specialty 2", "OSKAR", "BRELLIN", credential="MD, PhD", code_1="208D"
        ),
        person("spouse 1", "DARIO", "QUELL", **doctor),
        person("spouse 2", "DARIA", "QUELL", credential="MD", code_1="208D"),
        person("family 1", "MARIO", "ROSSINI", **doctor),
        person("family 2", "MARIA", "ROSSINI", **nurse),
        person("family 3", "MARTA", "ROSSINI", credential="DDS", code_1="1223"),
        person("other profession 1", "ILSA", "NORDEN", **doctor),
        person("other profession 2", "ILSA", "NORDEN", **nurse),
        person(
            "other office 1", "EGON", "WIRT", credential="MD", address_line2="STE 1"
        ),
        person("other office 2", "EGON", "WIRT", code_1="207R", address_line2="STE 9"),
    ]
    pairs = ("swap", "short", "initial and typo", "new specialty")
    expected = {frozenset({f"{pair} 1", f"{pair} 2"}) for pair in pairs}
    assert (
        find_duplicate_clusters(spark, write_tables(tmp_path, providers=registry))
        == expected
    )


def test_distinguishes_duplicates_from_name_collisions_at_shared_address(
    spark, tmp_path
):
    same_name = [
        person(n, "JORVIN", "VELMORA", credential="MD", code_1=f"20{n}")
        for n in range(500)
    ]
    duplicates = [person(npi, "MELKA", "TANNIK") for npi in ("x", "y")]
    duplicates.append({**same_name[7], "npi": "z", "last_name": "VELMOAR"})
    data = write_tables(tmp_path, providers=same_name + duplicates)
    assert find_duplicate_clusters(spark, data) == {
        frozenset({"x", "y"}),
        frozenset({"7", "z"}),
    }


def test_only_compatible_candidates_make_match_ambiguous(spark, tmp_path):
    doctor = {"credential": "MD", "code_1": "207R"}
    new_specialty = {"credential": "MD, PhD", "code_1": "208D"}
    registry = [
        person("a1", "OSKAR", "BRELIN", **doctor),
        person("a2", "OSKAR", "BRELIN", **doctor),
        person("a3", "OSKAR", "BRELLIN", **new_specialty),
        person("same first name", "OSKAR", "TANNIK", **doctor),
        person("same surname", "MELKA", "BRELIN", **doctor),
        person("other profession", "OSKAR", "BRELIN", credential="RN", code_1="163W"),
        person("either of two", "JORVIN", "VELMORA", credential="MD, RN"),
        person("rival 1", "JORVIN", "VELMRA", **doctor),
        person("rival 2", "JORVIN", "VELMORRA", credential="RN", code_1="163W"),
    ]
    clusters = find_duplicate_clusters(
        spark, write_tables(tmp_path, providers=registry)
    )
    assert clusters == {frozenset({"a1", "a2", "a3"})}


def test_finds_duplicates_with_extra_credential_at_most_common_address(
    spark, sample_root, tmp_path
):
    registry = read_rows(sample_root / "sf0.01", "providers")
    eligible = [
        row
        for row in registry
        if len(row["first_name"] or "") > 2 and row["address_line1"]
    ]
    ((top_address, _),) = Counter(row["address_line1"] for row in eligible).most_common(
        1
    )
    name_counts = Counter(
        (row["first_name"], row["last_name"], row["address_line1"]) for row in eligible
    )
    candidates = [
        row
        for row in eligible
        if row["address_line1"] == top_address and row["credential"]
    ]
    unique_rows = [
        row
        for row in candidates
        if name_counts[row["first_name"], row["last_name"], top_address] == 1
    ]
    duplicates = [
        row
        | {"npi": f"x{row['npi']}", "credential": f"{row['credential']}, MBA"}
        | {"last_name": row["last_name"] + row["last_name"][-1]}
        for row in random.Random(0).sample(unique_rows, 60)
    ]
    clusters = find_duplicate_clusters(
        spark, write_tables(tmp_path, providers=registry + duplicates)
    )
    assert sum(f"x{npi}" in npis for npis in clusters for npi in npis) >= 0.95 * 60


@pytest.mark.parametrize("least_shared", [0.0, spelling.DEFAULT_MIN_OVERLAP])
def test_similar_words_match_self_join_on_spelling_pattern(spark, least_shared):
    words = [
        "".join(letters)
        for size in range(1, 6)
        for letters in product("ABЖ", repeat=size)
    ]
    words_df = spark.createDataFrame(
        [*product([0, 0], words), (1, "AB")], "block int, word string"
    )
    patterns = spelling.spelling_patterns(F.col("word"), F.lit(least_shared))
    exploded = words_df.withColumn("pattern", F.explode(patterns))
    pairs = exploded.join(
        exploded.withColumnRenamed("word", "other"), ["block", "pattern"]
    )
    expected = pairs.where("word != other").select("block", "word", "other").distinct()
    actual = spelling.find_similar_words(words_df).where(
        F.col("shared") >= least_shared
    )
    assert rows(actual.select(expected.columns)) == rows(expected)


def test_provider_resolution_disk_usage_per_record_is_bounded(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(0)
    names = [
        ["".join(rng.choices(ascii_uppercase, k=9)) for _ in "fl"]
        for _ in range(10_000)
    ]
    registry = [
        person(n, *name, f"{n % 50} ELM ST", phone=f"01000000{n % 50:02}")
        for n, name in enumerate(names)
    ]
    data = write_tables(tmp_path, providers=[*registry, registry[7] | {"npi": "copy"}])
    block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    scratch_dirs = [
        Path(shared_dir(spark).removeprefix("file:")),
        *map(Path, block_manager.localDirsString()),
    ]

    def get_file_sizes() -> dict[Path, int]:
        sizes = {}
        for path in (
            path for directory in scratch_dirs for path in directory.rglob("*.*")
        ):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
        return sizes

    baseline = get_file_sizes()
    disk_usage = []
    original_write = DataFrameWriter.parquet

    def write_and_measure(writer, path):
        original_write(writer, path)
        disk_usage.append(
            sum(size for path, size in get_file_sizes().items() if path not in baseline)
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_measure)
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert find_duplicate_clusters(spark, data) == {frozenset({"7", "copy"})}
    assert max(disk_usage) < 400 * len(registry)


NAME_PERTURBATIONS = {
    "same": lambda first, last: (first, last.title()),
    "initial": lambda first, last: (f"{first[0]}.", last),
    "dropped letter": lambda first, last: (first, last[:2] + last[3:]),
    "changed letter": lambda first, last: (f"{first[0]}X{first[2:]}", last),
}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_finds_injected_duplicates_at_large_and_small_practices(
    spark, sample_root, tmp_path, scale
):
    registry = read_rows(sample_root / scale, "providers")
    rng = random.Random(0)
    eligible = [
        row
        for row in registry
        if len(row["first_name"] or "") > 1 and row["address_line1"]
    ]
    address_counts = Counter(row["address_line1"] for row in eligible)
    size_groups = {
        "head office": [
            row
            for row in eligible
            if address_counts[row["address_line1"]] > len(eligible) / 20
        ],
        "small": [row for row in eligible if address_counts[row["address_line1"]] < 10],
    }
    duplicates, injected_cases = [], []
    for size_group, members in size_groups.items():
        for row, perturbation in zip(
            rng.sample(members, 60 * len(NAME_PERTURBATIONS)), cycle(NAME_PERTURBATIONS)
        ):
            first, last = NAME_PERTURBATIONS[perturbation](
                row["first_name"], row["last_name"]
            )
            duplicates.append(
                {**row, "first_name": first, "last_name": last, "npi": f"x{row['npi']}"}
            )
            injected_cases.append((row["npi"], (size_group, perturbation)))

    clusters = find_duplicate_clusters(
        spark, write_tables(tmp_path, providers=registry + duplicates)
    )
    matched_npis = {npi for npis in clusters for npi in npis if f"x{npi}" in npis}
    false_negatives = Counter(
        case for npi, case in injected_cases if npi not in matched_npis
    )
    assert max(false_negatives.values(), default=0) <= 0.05 * 60, false_negatives
    assert sum(len(npis) - 1 for npis in clusters) <= len(duplicates) + 0.01 * len(
        eligible
    )


def test_clusters_address_variants_into_sites(spark, tmp_path):
    sites = [
        [
            ("12 N VELMORA AVE", "STE 4", "ALDER", "FL", "01234", None),
            (
                "12 North Velmora Avenue.",
                "# Suite 4",
                " Alder",
                "FL",
                "01234-5678",
                "US",
            ),
            ("12 N VELMRA AVE", None, "ALDER", "FL", None, None),
            ("12  N VELMORRA", 'STE 4, "EAST" WING', None, "??", "1234", None),
            ("12 N VELMORA ST", "", "ALDER", "FLORIDA", "12345678", None),
        ],
        [("12 S VELMORA AVE", "STE 4", "ALDER", "FL", "01234", None)],
        [("13 N VELMORA AVE", "STE 4", "ALDER", "FL", "01234", None)],
        [("12 N VELMORA AVE", "STE 4", "ALDER", "NY", "55555", None)],
        [("12 N TANNIK AVE", "STE 4", "ALDER", "FL", "01234", None)],
        [
            ("7 ELM RD", unit, "ALDER", "FL", "01234", None)
            for unit in ("STE 1", "suite 1")
        ],
        [("7 ELM RD", "STE 2", "ALDER", "FL", "01234", None)],
        [("7 ELM RD", None, "ALDER", "FL", "01234", None)],
        [("7 ELK RD", None, "ALDER", "FL", "01234", None)],
        [("7 41ST ST", None, "ALDER", "FL", "01234", None)],
        [("7 41ST AVE", None, "ALDER", "FL", "01234", None)],
        [("7 51ST ST", None, "ALDER", "FL", "01234", None)],
        [("7 41ST RD", None, "ALDER", "FL", "01234", None)],
        [("7 41ST DR", None, "ALDER", "FL", "01234", None)],
        [
            ("7 41ST", None, "ALDER", "FL", "01234", None),
            ("7 41st", None, "ALDER", "FL", "01234-5678", None),
        ],
        [
            ("14 VELMORA ST", "STE 4", "ALDER", "FL", "01234", None),
            ("14 VELMORA ST STE 4", None, "ALDER", "FL", "01234", None),
        ],
        [("14 Velmora Street, Suite 5", None, "ALDER", "FL", "01234", None)],
        [("9 MARKET ST", None, "NEW YORK", "NY", "10115", None)],
        [("9 MARKET ST", None, "BERLIN", None, "10115", "DE")],
        [
            ("5 OAK LN", unit, "ALDER", "FL", "01234", None)
            for unit in ("FLOOR 2", "2nd Fl.")
        ],
        [("5 OAK LN", "BLDG 2", "ALDER", "FL", "01234", None)],
        [
            (line, None, "ALDER", "FL", "01234", None)
            for line in ("3 MAIN ST", "3 MIAN ST")
        ],
        [(None, None, "ALDER", "FL", "01234", None)],
        [(None,) * 6],
    ]
    addresses = [
        dict(zip(ADDRESS_COLUMNS, a)) for site in sites for a in (site[0], *site)
    ]
    registry = [provider(n, "207R", **address) for n, address in enumerate(addresses)]
    data = write_tables(tmp_path, providers=registry)
    output = Output(spark, tmp_path / "out")

    site_sizes = linkage.practice_site_resolution(spark, data, output_dir=output.root)
    assert rows(site_sizes.drop("site_id")) == sort_rows(
        (*s[0], len(s) + 1, len(s)) for s in sites
    )
    mapping = rows(output.read("address_sites").select("site_id", *ADDRESS_COLUMNS))
    clusters = {
        frozenset(row[1:] for row in mapping if row[0] == site[0]) for site in mapping
    }
    assert clusters == set(map(frozenset, sites))


def test_looser_definitions_give_fewer_and_larger_practices(spark, tmp_path):
    streets = ["1 VELMORA ST", "1 Velmora Street", "1 VELMRA ST"]
    registry = [
        provider(line, "207R", address_line1=line, postal_code="01234")
        for line in streets
    ]
    data = write_tables(tmp_path, providers=registry)
    assert rows(linkage.practice_definition_comparison(spark, data)) == [
        ("exact", 3, 0, 3, 0, 0, 0),
        ("normalized", 2, 0, 1, 1, 0, 0),
        ("site", 1, 1, 0, 1, 0, 0),
    ]


def test_site_resolution_preserves_physician_and_address_counts(spark, any_dir):
    sites = linkage.practice_site_resolution(spark, any_dir).collect()
    _, practices = run_sql(any_dir, f"SELECT practice_size FROM {sql.PRACTICES}")
    assert sum(site.practice_size for site in sites) == sum(
        size for (size,) in practices
    )
    assert sum(site.spelling_count for site in sites) == len(practices)


def test_each_normalized_address_maps_to_one_site(spark, any_dir, tmp_path):
    linkage.practice_site_resolution(spark, any_dir, output_dir=str(tmp_path))
    mapping = (
        Output(spark, tmp_path).read("address_sites").withColumns(normalized_address())
    )
    site_counts = mapping.groupBy(*ADDRESS_COLUMNS).agg(
        F.count_distinct("site_id").alias("sites")
    )
    assert site_counts.where("sites > 1").isEmpty()


@pytest.mark.parametrize(
    "job", [linkage.duplicate_provider_resolution, linkage.practice_site_resolution]
)
def test_resolution_is_unchanged_with_hot_keys(spark, awkward_dir, request, job):
    expected = rows(job(spark, awkward_dir))
    request.getfixturevalue("as_if_large")
    assert rows(job(spark, awkward_dir)) == expected
