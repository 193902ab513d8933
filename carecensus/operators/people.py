"""Entity resolution for individuals registered under multiple NPIs.

Two registrations can match only if they share a workplace, by street address or by phone. Name
comparison ignores case, accents and punctuation. Three matching rules apply, regardless of the
size of the workplace:

1. The records have the same profile (credentials and specialty codes), and their names differ by
   at most one typo, in either the first or the last name.
2. Their profiles differ, but their names are equally similar and no third colleague matches either
   record on name and fields. Records linked by rule 1 count as one colleague. A substituted letter
   in the first name is not treated as a typo here, since relatives' names often differ that way.
3. One record has only a first initial, and its best candidate matches all share one first name.

Matches from rules 2 and 3 must also pass a consistency check on the records' other fields.

Most records have no colleague with a similar name, so name hashes are used to select candidates
and only those are compared. Each step frees its shuffle files before the next begins.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carecensus.distributed.graphs import connected_components
from carecensus.distributed.joins import spread_join
from carecensus.distributed.spelling import DEFAULT_MIN_OVERLAP, find_similar_words
from carecensus.functions.addresses import normalize_field
from carecensus.functions.identifiers import clean_phone
from carecensus.functions.text import ascii_upper, normalize_alphanumeric
from carecensus.schema import CODE_COLUMNS, ORGANISATION_ENTITY_TYPE
from carecensus.sources.workspace import materialize, release, store, stores_result

# Length of the specialty code prefix that identifies the profession.
_PROFESSION_PREFIX_LENGTH = 2

_NAME_COLUMNS = ["first", "last"]
_COMPARISON_COLUMNS = ["credentials", "professions", "phone", "suite"]


def resolve_people(providers: DataFrame) -> DataFrame:
    """Return individual providers with ``person_id`` and that person's ``registrations`` count.

    ``person_id`` is the person's lowest NPI. Records missing a first or last name are never linked.
    """
    individuals = providers.where(
        ~F.col("entity_type").eqNullSafe(ORGANISATION_ENTITY_TYPE)
    )
    linked = _link_registrations(individuals)
    persons = linked.groupBy("component").agg(
        F.min("npi").alias("person_id"), F.count("*").alias("registrations")
    )
    return individuals.join(
        spread_join(linked, persons, ["component"]), "npi", "left"
    ).select(
        *providers.columns,
        F.coalesce("person_id", "npi").alias("person_id"),
        F.coalesce("registrations", F.lit(1)).alias("registrations"),
    )


@stores_result
def _link_registrations(individuals: DataFrame) -> DataFrame:
    features = materialize(_extract_match_features(individuals))
    named_records = features.dropna(subset=_NAME_COLUMNS)
    similar_names = _find_similar_names(_explode_workplaces(named_records), "place")
    initials_keys = _build_initials_lookup_keys(_explode_workplaces(named_records))
    people = _filter_match_candidates(named_records, similar_names, initials_keys)
    release(features)

    profile_components = connected_components(
        _link_by_profile(_explode_workplaces(people))
    )
    labelled = store(people.join(profile_components, "node", "left"))
    colleagues = _explode_workplaces(labelled).withColumn(
        "person", F.coalesce("component", "node")
    )
    edges = _link_by_initials(people, initials_keys).union(
        _link_unique_pairs(colleagues, similar_names)
    )
    edges = edges.union(profile_components.select("node", "component"))
    return store(
        connected_components(edges).join(people, "node").select("npi", "component")
    )


def _extract_match_features(individuals: DataFrame) -> DataFrame:
    line = normalize_field(F.col("address_line1"))
    city = normalize_alphanumeric(F.col("city"))
    credential_text = ascii_upper(
        F.translate(F.coalesce("credential", F.lit("")), ".", "")
    )
    credentials = F.sort_array(
        F.array_distinct(F.regexp_extract_all(credential_text, F.lit(r"\w+"), 0))
    )
    codes = (F.nullif(F.upper(F.trim(column)), F.lit("")) for column in CODE_COLUMNS)
    codes = F.sort_array(F.array_distinct(F.array_compact(F.array(*codes))))
    has_profile = F.size("credentials") + F.size("codes") > 0
    return individuals.withColumns({"credentials": credentials, "codes": codes}).select(
        F.monotonically_increasing_id().alias("node"),
        "npi",
        normalize_alphanumeric(F.col("last_name")).alias("last"),
        normalize_alphanumeric(F.col("first_name")).alias("first"),
        F.concat(line, F.lit(","), city).alias("street"),
        normalize_field(F.col("address_line2")).alias("suite"),
        clean_phone(F.col("phone")).alias("phone"),
        "credentials",
        F.transform(
            "codes", lambda code: code.substr(1, _PROFESSION_PREFIX_LENGTH)
        ).alias("professions"),
        F.xxhash64("credentials", F.size("credentials"), "codes").alias("profile"),
        # Two empty profiles are not evidence of a match, so require a minimum name overlap.
        F.when(has_profile, 0.0).otherwise(DEFAULT_MIN_OVERLAP).alias("least_shared"),
    )


def _is_initial(name: Column) -> Column:
    return F.length(name) == 1


def _explode_workplaces(people: DataFrame) -> DataFrame:
    """Return one row per record and non-null ``place`` (street address or phone)."""
    return people.withColumn("place", F.explode(F.array("street", "phone"))).dropna(
        subset="place"
    )


def _part_hash(part: str, value: Column | str) -> Column:
    return F.xxhash64(F.lit(part), value)


def _name_hash(
    *scope: str, first: Column | str = "first", last: Column | str = "last"
) -> Column:
    """Hash a name within a scope, using XOR so that either name part can be removed later."""
    name_hash = _part_hash("first", first).bitwiseXOR(_part_hash("last", last))
    return name_hash.bitwiseXOR(F.xxhash64(*scope))


def _abbreviated_name_hash(*scope: str, last: str = "last") -> Column:
    return _name_hash(*scope, first=F.substring("first", 1, 1), last=last)


def _find_similar_names(staff: DataFrame, *scope: str) -> DataFrame:
    """Pair each ``name`` with every ``other`` in its scope that differs by one typo in one part."""

    def find_variants(part: str) -> DataFrame:
        blocking_key = _name_hash(*scope).bitwiseXOR(_part_hash(part, part))
        return find_similar_words(
            staff.select(blocking_key.alias("block"), F.col(part).alias("word"))
        ).select(
            F.col("block").bitwiseXOR(_part_hash(part, "word")).alias("name"),
            F.col("block").bitwiseXOR(_part_hash(part, "other")).alias("other"),
            "shared",
            (_is_initial(F.col("word")) | _is_initial(F.col("other"))).alias(
                "in_initial"
            ),
            (F.col("changed_letter") & F.lit(part == "first")).alias("like_relatives"),
        )

    return store(find_variants("first")).union(store(find_variants("last")))


@stores_result
def _filter_match_candidates(
    people: DataFrame, close: DataFrame, sought: DataFrame
) -> DataFrame:
    """Keep the records that could match under any rule, based on name and workplace only."""

    def key_nodes_by(name_hash: Column) -> DataFrame:
        return _explode_workplaces(people).select("node", name_hash.alias("name"))

    def filter_nodes(df: DataFrame, names: DataFrame) -> DataFrame:
        return store(
            spread_join(df, names.distinct(), ["name"], "left_semi").select("node")
        )

    full_names = key_nodes_by(_name_hash("place"))
    duplicate_names = store(
        full_names.groupBy("name").count().where("count > 1").select("name")
    )
    nodes = filter_nodes(full_names, duplicate_names.union(close.select("name")))
    nodes = nodes.union(
        filter_nodes(
            key_nodes_by(_abbreviated_name_hash("place")), sought.select("name")
        )
    )
    return store(people.join(nodes, "node", "left_semi"))


@stores_result
def _link_by_profile(staff: DataFrame) -> DataFrame:
    """Build the edges for rule 1, using each name's lowest node ID as its representative."""
    scope = ("place", "profile")
    similar_names = _find_similar_names(staff, *scope).where(
        "name < other AND NOT in_initial"
    )
    nodes = staff.select("node", "least_shared", _name_hash(*scope).alias("name"))
    duplicate_names = nodes.groupBy("name").count().where("count > 1").select("name")
    names = duplicate_names.union(
        similar_names.select(F.explode(F.array("name", "other")))
    ).distinct()
    nodes = store(spread_join(nodes, names, ["name"], "left_semi"))
    representatives = nodes.groupBy("name").agg(
        F.min("node").alias("dst"), F.max("least_shared").alias("least")
    )
    exact_matches = (
        spread_join(nodes, representatives, ["name"])
        .where("node != dst")
        .select("node", "dst")
    )
    fuzzy_matches = (
        similar_names.join(
            representatives.select(
                F.col("name").alias("other"), F.col("dst").alias("src")
            ),
            "other",
        )
        .join(representatives, "name")
        .where("shared >= least")
    )
    return store(fuzzy_matches.select("src", "dst").union(exact_matches))


@stores_result
def _link_unique_pairs(colleagues: DataFrame, close: DataFrame) -> DataFrame:
    """Build the edges for rule 2, linking persons who are each other's only match at a workplace.

    Records that are identical in all compared fields share a ``kind`` hash and are compared once
    as a group.
    """
    records = materialize(
        colleagues.select(
            F.xxhash64("place").alias("place"),
            "person",
            _name_hash("place").alias("name"),
            F.xxhash64(
                F.to_json(F.struct("place", *_NAME_COLUMNS, *_COMPARISON_COLUMNS))
            ).alias("kind"),
            F.struct(*_COMPARISON_COLUMNS).alias("fields"),
        )
    )
    close = close.where(
        (F.col("shared") >= DEFAULT_MIN_OVERLAP) & ~F.col("like_relatives")
    )
    return store(
        spread_join(
            records.select("place", "person", "kind"),
            _find_matches(records, close),
            ["kind"],
        )
        .select("place", "person", F.explode("matches").alias("match"))
        .where(F.col("match") != F.col("person"))
        .groupBy("place", "person")
        .agg(F.min("match").alias("match"), F.max("match").alias("rival"))
        .where(F.col("match") == F.col("rival"))
        .withColumns(
            {"src": F.least("person", "match"), "dst": F.greatest("person", "match")}
        )
        .groupBy("place", "src", "dst")
        .agg((F.min("person") != F.max("person")).alias("mutual"))
        .where("mutual")
        .select("src", "dst")
    )


@stores_result
def _find_matches(records: DataFrame, close: DataFrame) -> DataFrame:
    """Return up to three ``matches`` for each ``kind`` that matches multiple persons.

    Three persons already make a match ambiguous, so a kind with three exact-name matches skips
    fuzzy name matching.
    """
    record_groups = store(
        records.groupBy("name", "kind", "fields").agg(
            _first_three_persons("person").alias("persons")
        )
    )
    candidates = record_groups.select(
        F.col("name").alias("other"), F.col("fields").alias("theirs"), "persons"
    )

    def match_candidates(queries: DataFrame) -> DataFrame:
        pairs = spread_join(
            queries.select("kind", "fields", "other"), candidates, ["other"]
        )
        return pairs.where(_is_consistent(F.col("fields"), F.col("theirs"))).select(
            "kind", "persons"
        )

    def aggregate_by_kind(matches: DataFrame) -> DataFrame:
        persons = matches.select("kind", F.explode("persons").alias("person"))
        return persons.groupBy("kind").agg(
            _first_three_persons("person").alias("matches")
        )

    exact_matches = store(
        aggregate_by_kind(
            match_candidates(record_groups.withColumn("other", F.col("name")))
        )
    )
    unresolved = store(
        record_groups.join(
            exact_matches.where(F.size("matches") == 3), "kind", "left_anti"
        )
    )
    queries = spread_join(unresolved, close, ["name"]).select("kind", "fields", "other")
    return store(
        aggregate_by_kind(match_candidates(store(queries)).union(exact_matches)).where(
            F.size("matches") > 1
        )
    )


def _first_three_persons(person_column: str) -> Column:
    """Collect up to three persons, enough to tell if one has zero, one or several other matches."""
    return F.slice(F.sort_array(F.collect_set(person_column)), 1, 3)


@stores_result
def _build_initials_lookup_keys(staff: DataFrame) -> DataFrame:
    """Build ranked lookup keys for records whose first name is only an initial.

    ``fit`` is the join key: the abbreviated ``name``, plus the profile if that must match too.
    Same-profile matches take priority (lower ``rank``), even with a misspelled surname.
    """
    staff = staff.withColumn(
        "block", F.xxhash64("place", F.substring("first", 1, 1), "profile")
    )
    staff = staff.withColumn("word", F.col("last"))
    initials = staff.where(_is_initial(F.col("first")))
    blocking_keys = initials.select("block").distinct()
    surnames = spread_join(
        staff.select("block", "word"), blocking_keys, ["block"], "left_semi"
    )
    fuzzy_matches = spread_join(
        initials, find_similar_words(surnames), ["block", "word"]
    )

    def build_key(rank: int, last: str, *match_columns: str) -> Column:
        return F.struct(
            F.lit(rank).alias("rank"),
            _abbreviated_name_hash("place", last=last).alias("name"),
            _abbreviated_name_hash("place", *match_columns, last=last).alias("fit"),
        )

    exact_keys = F.inline(
        F.array(build_key(0, "last", "profile"), build_key(2, "last"))
    )
    fuzzy_keys = F.inline(F.array(build_key(1, "other", "profile")))
    fuzzy_matches = fuzzy_matches.where("shared >= least_shared")
    return store(
        initials.select("node", exact_keys).union(
            fuzzy_matches.select("node", fuzzy_keys)
        )
    )


def _link_by_initials(people: DataFrame, sought: DataFrame) -> DataFrame:
    """Build the edges for rule 3, linking an initial to an unambiguous full first name."""
    join_key = F.explode(
        F.array(
            _abbreviated_name_hash("place", "profile"), _abbreviated_name_hash("place")
        )
    )
    full_names = _explode_workplaces(people).where(~_is_initial(F.col("first")))
    full_names = full_names.select("first", "npi", "node", join_key.alias("fit"))
    name_bounds = (
        spread_join(full_names, sought.select("fit").distinct(), ["fit"], "left_semi")
        .groupBy("fit")
        .agg(
            F.min(F.struct("first", "npi", "node")).alias("lowest"),
            F.max("first").alias("highest"),
        )
    )
    candidates = store(
        spread_join(sought, name_bounds, ["fit"])
        .groupBy("node", "rank")
        .agg(F.min("lowest").alias("lowest"), F.max("highest").alias("highest"))
        .groupBy(F.col("node").alias("src"))
        .agg(F.min(F.struct("rank", "lowest", "highest")).alias("best"))
        .where(F.col("best.lowest.first") == F.col("best.highest"))
        .select("src", F.col("best.lowest.node").alias("dst"))
    )
    for side in ("src", "dst"):
        records = people.select(
            F.col("node").alias(side),
            F.struct(*_COMPARISON_COLUMNS).alias(f"{side}_record"),
        )
        candidates = candidates.join(records, side)
    confirmed = candidates.where(
        _is_consistent(F.col("src_record"), F.col("dst_record"))
    )
    return store(confirmed.select("src", "dst"))


def _is_consistent(left: Column, right: Column) -> Column:
    """Check that at least as many fields agree as conflict, both in the profile and overall."""

    def score_field(is_match: Column) -> Column:
        return F.when(is_match, 1).when(~is_match, -1).otherwise(0)

    def has_overlap(field: str) -> Column:
        both_present = (F.size(left[field]) > 0) & (F.size(right[field]) > 0)
        return F.when(both_present, F.arrays_overlap(left[field], right[field]))

    profile_score = score_field(has_overlap("credentials")) + score_field(
        has_overlap("professions")
    )
    contact_score = score_field(left["phone"] == right["phone"]) + score_field(
        left["suite"] == right["suite"]
    )
    return (profile_score >= 0) & (profile_score + contact_score >= 0)
